"""Parse and serialize JSON message payloads."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrichlake.schemas import Columns, to_ddl

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

# End-of-message sentinel for the parser, randomized so that producers cannot predict it.
_END_SENTINEL = f"_{uuid.uuid4().hex[:12]}"


def strip_escapes(text: Column) -> Column:
    """Remove every backslash, then one leading and one trailing double quote.

    This unwraps double-encoded JSON without parsing twice, but it is lossy: a value containing
    a quote becomes malformed, and an escaped tab becomes the letter ``t``. Use `json_string`
    for lossless decoding.
    """
    stripped = F.replace(text, F.lit("\\"), F.lit(""))
    has_leading_quote = stripped.startswith('"')
    has_trailing_quote = stripped.endswith('"')
    n_leading = has_leading_quote.cast("int")
    n_trailing = has_trailing_quote.cast("int")
    unquoted = F.substr(
        stripped, n_leading + 1, F.length(stripped) - n_leading - n_trailing
    )
    return F.when(has_leading_quote | has_trailing_quote, unquoted).otherwise(stripped)


def parse_json_object(
    text: Column, fields: Columns, *, allow_nan: bool = False
) -> Column:
    """Parse the text into a struct, or return null unless it is a single valid JSON object.

    Missing fields and fields with a mismatched type are null; the others are kept. ``allow_nan``
    accepts the NaN and Infinity values that `to_json_object` writes for non-finite doubles.
    """
    data_type = f"struct<{to_ddl({**fields, _END_SENTINEL: 'int'})}>"
    return _parse_json_value(text, data_type, allow_nan).dropFields(_END_SENTINEL)


def json_fields(text: Column) -> Column:
    """Parse the text into a map of variants, or return null unless it is one valid JSON object."""
    return _parse_json_value(text, "map<string, variant>", allow_nan=False)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type. An ``integer`` has no fraction or exponent and fits 64 bits."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(value.isNull() | F.is_variant_null(value), "null")
        .when(
            spark_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(spark_type)
        )
        .when(spark_type == "BIGINT", "integer")
        .otherwise("number")
    )


def json_string(text: Column) -> Column:
    """Decode the text if it is a single valid JSON string, otherwise return null."""
    return F.when(
        text.rlike(r'\A\s*"'), _parse_json_value(text, "string", allow_nan=False)
    )


def quote_numbers(text: Column, fields: Columns) -> Column:
    """Quote the numeric values of the given fields. The JSON text must not contain escapes.

    Spark reformats numbers that it reads into string fields; quoting preserves the original digits.
    """
    return F.regexp_replace(
        text, rf'("(?:{"|".join(fields)})"\s*:\s*)({_NUMBER_PATTERN})', '$1"$2"'
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns to a compact JSON object, omitting nulls, with millisecond UTC timestamps."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
        "ignoreNullFields": "true",
    }
    return F.to_json(F.struct(*columns), options)


def _parse_json_value(text: Column, data_type: str, allow_nan: bool) -> Column:
    # from_json ignores trailing content and returns a struct of nulls for malformed input. To detect
    # both, wrap the text in an array and require the sentinel to be the second element.
    sentinel = (
        f'"{_END_SENTINEL}"' if data_type == "string" else f'{{"{_END_SENTINEL}":0}}'
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        f"array<{data_type}>",
        options,
    )
    second = F.get(values, 1)
    is_valid = (
        second == _END_SENTINEL
        if data_type == "string"
        else second[_END_SENTINEL].isNotNull()
    )
    # Both references to the array are unconditional, so subexpression elimination parses it once.
    return F.get(values, F.when(is_valid, 0))
