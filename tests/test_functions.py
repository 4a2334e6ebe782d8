"""Tests for column expressions, using synthetic edge cases and malformed input."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from enrichlake.functions import csv_text, json_text, outcomes, text, times, values
from tests.support import INF, NAN, assert_rows, parse_utc, create_df


def assert_column_function(
    spark, column_fn, expected: dict, input_type: str = "string"
):
    input_df = create_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert_rows(input_df.select("given", column_fn(F.col("given"))), expected.items())


def test_tidy_lowercases_unicode_and_trims_only_spaces(spark):
    cases = {
        " ÉPÉE ": "épée",
        "a\t": "a\t",
        " A": " a",
        "A  B": "a  b",
        "  ": "",
        None: None,
    }
    assert_column_function(spark, text.tidy, cases)


def test_safe_partition_values_are_ascii_short_and_unique(spark):
    names = ["", " ", "a/b", "a-b", "épée", "x" * 1000]
    partitions = (
        create_df(spark, "name string", zip(names))
        .select(text.safe_partition_value("name"))
        .collect()
    )
    assert len(set(partitions)) == len(names)
    assert all(
        p.isascii() and p.replace("-", "").isalnum() and len(p) < 80
        for (p,) in partitions
    )


def test_as_double(spark):
    valid = {
        "180": 180.0,
        " 174 ": 174.0,
        "+70": 70.0,
        ".5": 0.5,
        "1.8e2": 180.0,
        "185d": 185.0,
    }
    invalid = dict.fromkeys(["", "n/a", "170-175", "74,1", "180 cm", None])
    assert_column_function(
        spark, values.as_double, valid | invalid | {"nan": NAN, "-Infinity": -INF}
    )


def test_as_finite(spark):
    assert_column_function(
        spark,
        values.as_finite,
        {"-1": -1.0, "NaN": None, "Infinity": None, "1e999": None},
    )


def test_as_integer(spark):
    valid = {" 7 ": 7, "-7": -7, "007": 7, str(2**63 - 1): 2**63 - 1}
    assert_column_function(
        spark,
        values.as_integer,
        valid | dict.fromkeys([str(2**63), "5.0", "7\t", "", "1e2"]),
    )


def test_as_boolean(spark):
    assert_column_function(
        spark, values.as_boolean, {"True": True, "FALSE": False, "1": None, "yes": None}
    )


def test_as_instant_requires_timezone(spark):
    valid = [
        "2024-07-14T09:30:00Z",
        "2024-07-14T11:30:00.000+02:00",
        "2024-07-14T08:30-0100",
    ]
    invalid = [
        "2024-07-14T09:30:00",
        "2024-07-14",
        "14.07.2024 09:30",
        "2024-02-30T00:00:00Z",
    ]
    cases = dict.fromkeys(valid, parse_utc("2024-07-14T09:30")) | dict.fromkeys(invalid)
    assert_column_function(spark, values.as_instant, cases)


def test_as_timestamp_defaults_to_utc(spark):
    cases = {
        value: parse_utc(value) for value in ("2024-07-14T09:30", "2024-07-14")
    } | {"2024": None}
    assert_column_function(spark, values.as_timestamp, cases)


def test_day_and_year_are_extracted_in_utc(spark):
    year_end = parse_utc("2024-12-31T23:59:59.999999")
    before_epoch = parse_utc("1969-12-31T23:59:59.5")
    days = {year_end: date(2024, 12, 31), before_epoch: date(1969, 12, 31)}
    assert_column_function(spark, times.utc_day, days, "timestamp")
    assert_column_function(
        spark,
        times.utc_year,
        {year_end: 2024, parse_utc("2025-01-01"): 2025},
        "timestamp",
    )


def test_place_number(spark):
    invalid = dict.fromkeys(["DNF", "= 7", "7\n", "1234567890", "", "٧", None])
    assert_column_function(spark, outcomes.place_number, {"7": 7, " =07 ": 7} | invalid)


def test_is_medal_is_never_null(spark):
    assert_column_function(
        spark,
        outcomes.is_medal,
        {" GOLD": True, "gold\t": False, "NA": False, None: False},
    )


def test_strip_escapes(spark):
    cases = {
        r'"{\"a\":1}"': '{"a":1}',
        r"a\tb": "atb",
        '""x""': '"x"',
        '"': "",
        'x"\n': 'x"\n',
    }
    assert_column_function(spark, json_text.strip_escapes, cases)


def test_parse_json_object_keeps_fields_matching_schema(spark):
    wrong_type_values = ['"1"', "1.0", "1e2", str(2**63), "[1]", '{"id":1}', "true"]
    cases = {f'{{"id":{value},"name":"x"}}': (None, "x") for value in wrong_type_values}
    cases |= {
        ' {"name": "x", "more": {"id": 2}, "id": 1} ': (1, "x"),
        '{"ID":1}': (None, None),
    }
    input_df = create_df(spark, "given string", zip(cases))
    parsed = json_text.parse_json_object(
        F.col("given"), {"id": "bigint", "name": "string"}
    )
    assert dict(input_df.select("given", parsed).collect()) == cases


def test_json_parsing_returns_null_unless_input_is_single_valid_object(spark):
    malformed = [
        '{"id":1,"na',
        '{"id":1} x',
        '{"id":1},{"id":2}',
        "{'id':1}",
        '{"id":1,"x":NaN}',
    ]
    non_objects = ['[{"id":1}]', "[]", "null", "5", "", None]
    unbalanced = [
        '{"id":1}]',
        '{"id":1}] junk',
        '{"id":1},null]',
        '{"id":1},{}]',
        '{"id":1}],[',
    ]
    cases = dict.fromkeys(
        malformed + non_objects + unbalanced + ['{"id":1},{"x":[1', '{"id":1},']
    )
    assert_column_function(
        spark, lambda col: json_text.parse_json_object(col, {"id": "bigint"}), cases
    )
    assert_column_function(spark, json_text.json_fields, cases)


def test_json_type(spark):
    types = {
        '"1"': "string",
        "true": "boolean",
        '{"a":1}': "object",
        "[]": "array",
        "null": "null",
    }
    types |= dict.fromkeys(["-0", "7", str(2**63 - 1)], "integer")
    types |= dict.fromkeys(["7.0", "7e0", "1e999", str(2**63), "9" * 50], "number")
    cases = {f'{{"x":{value}}}': type_name for value, type_name in types.items()}
    assert_column_function(
        spark, lambda col: json_text.json_type(json_text.json_fields(col)["x"]), cases
    )


def test_json_string(spark):
    invalid = dict.fromkeys(
        ['"a" x', '"a","b"', '"a"]', '"a","b"]', '"a', "{}", "5", None]
    )
    assert_column_function(
        spark, json_text.json_string, {r' "a\"é"': 'a"é', '""': ""} | invalid
    )


def test_quote_numbers_modifies_only_specified_fields(spark):
    cases = {'{"a": 1.50e2,"b":2}': '{"a": "1.50e2","b":2}', '{"a":"3"}': '{"a":"3"}'}
    assert_column_function(
        spark, lambda col: json_text.quote_numbers(col, {"a": "double"}), cases
    )


@pytest.mark.parametrize("n_fields", [1, 2, 3, 4])
def test_has_field_count(spark, n_fields):
    field_counts = {
        "a,,": 3,
        'a,"b,\\",c",d': 3,
        '"' + 'x\\",' * 50_000 + '"': 1,
        'a,"b': None,
    }
    cases = {line: count == n_fields for line, count in field_counts.items()}
    assert_column_function(
        spark, lambda line: csv_text.has_field_count(line, n_fields), cases
    )


def test_has_open_quote(spark):
    cases = {
        'a,"b': True,
        '"a\\"': True,
        'a,"b"': False,
        'a,5"': False,
        "," * 50_000: False,
    }
    assert_column_function(spark, csv_text.has_open_quote, cases)


def test_begins_with_integers(spark):
    invalid = dict.fromkeys(
        ["1", "1,,3", "1,2.0", '1,"2,3"', '"1,2"', f"1,{2**63}"], False
    )
    cases = invalid | {"1,2": True, ' -1 ,"2",x': True}
    assert_column_function(
        spark, lambda line: csv_text.begins_with_integers(line, 2), cases
    )
