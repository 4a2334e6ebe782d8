"""Hand-computed tests for the data quality checks. Invalid values and messages are synthetic."""

import math
from enrichlake.quality.contests import find_corrected_entries, find_contest_violations
from enrichlake.quality.layers import find_duplicate_rows
from enrichlake.quality.measures import repair_measures
from enrichlake.quality.message_schemas import detect_schema_drift
from enrichlake.quality.topics import count_late_messages, check_snapshot_completeness
from tests.streams import entry
from tests.support import (
    assert_rows,
    parse_utc,
    bios,
    create_df,
    make_message,
    create_messages_df,
    results,
)


def test_each_height_format_is_parsed_by_the_expected_rule(spark):
    expected = [
        (" 174 ", 174.0, "as_given"),
        ("174,5", 174.5, "decimal_comma"),
        ("180 CM", 180.0, "unit_suffix"),
        ("170-175", 172.5, "range_middle"),
        ("1800", 180.0, "tenfold"),
        ("1.75", 175.0, "metres"),
        *(
            (text, None, "unreadable")
            for text in ("0", "-1", "NaN", "n/a", "180 kg", "17-18")
        ),
        *((text, None, "missing") for text in ("", " ", None)),
    ]
    repaired_df = repair_measures(
        bios(spark, *({"height": text} for text, _, _ in expected))
    )
    assert_rows(repaired_df.select("height", "height_cm", "height_rule"), expected)


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # Spark's hash skips nulls, so the first two rows collide.
    df = create_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("Y", ""), ("y ", "")]
    )
    assert_rows(find_duplicate_rows(df), [("y", "", 2, 2)])


def test_valid_contest_passes_and_invalid_contest_violates_every_rule(spark):
    valid_rows = [
        {"place": "=1", "medal": " GOLD"},
        {"place": "4", "medal": "NA"},
        {"place": "DNF"},
    ]
    valid_rows += [
        {"place": "2", "medal": "Silver\t"},
        {"place": "\u00a03", "medal": "Bronze"},
    ]
    invalid_rows = [
        {
            "place": "2",
            "edition_id": 1,
            "is_team": True,
            "held_at": parse_utc("2024-01-01"),
        },
        {
            "medal": "Gold",
            "edition_id": 2,
            "is_team": False,
            "held_at": parse_utc("2024-01-02"),
        },
    ]
    violations_df = find_contest_violations(
        results(spark, *valid_rows, *(row | {"result_id": 2} for row in invalid_rows))
    )
    assert_rows(
        violations_df.distinct().groupBy("result_id", "n_rows").count(), [(2, 2, 6)]
    )


def test_only_changed_outcomes_are_reported_as_corrections(spark):
    payloads = [
        entry(1, 7, place="1", medal="Gold"),
        entry(1, 7, place="DQ"),
        entry(1, 8, place="2", medal="Silver"),
        entry(1, 8, place=" =2", medal="SILVER "),
        entry(1, 9, place="13"),
        entry(1, 9),
        entry(1, 10, place=" ", medal="Bronze\t"),
        entry(1, 10, place="3", medal="Bronze"),
        entry(1, 1, place="5", athlete_name="Ana"),
        entry(1, 1, place="6", athlete_name='Cy "Do" Eff'),
        entry(1, 1, place="4", athlete_name="ANA"),
    ]
    corrections_df = find_corrected_entries(
        create_messages_df(
            spark, *(make_message(*pair) for pair in enumerate(payloads))
        )
    )
    assert_rows(
        corrections_df.drop("result_id", "first_time", "last_time"),
        [(7, None, 1, None, "gold", None), (1, "ana", 5, 4, None, None)],
    )


def test_schema_drift_checks_each_field_against_declared_schema(spark):
    double_encoded = r'"{\"id\": 3, \"new\": {\"id\": true}}"'
    payloads = [
        {"id": 1, "ID": 2},
        double_encoded,
        {"id": 1.0},
        {"id": None},
        '{"id":1}]',
        "{}",
        None,
    ]
    messages_df = create_messages_df(
        spark, *(make_message(*pair) for pair in enumerate(payloads))
    )
    assert_rows(
        detect_schema_drift(messages_df, {"id": ["integer"]}).drop(
            "first_seen", "last_seen"
        ),
        [
            ("id", "integer", "ok", 2),
            ("id", "null", "ok", 1),
            ("id", "number", "wrong_type", 1),
            ("ID", "integer", "wrong_case", 1),
            ("new", "object", "undeclared", 1),
        ],
    )


def test_message_exactly_at_lateness_threshold_is_not_late(spark):
    timestamped_entry = entry(1, 1, timestamp="2024-01-01T00:00:00Z")
    messages_df = create_messages_df(
        spark,
        make_message(0, timestamped_entry, "2024-01-01T00:10"),
        make_message(1, timestamped_entry, "2024-01-01T00:10:00.000001"),
        make_message(2, entry(1, 1, sport="Undated")),
    )
    assert_rows(
        count_late_messages(messages_df, [1, 10]),
        [("judo", 1, 2, 2, 1.0), ("judo", 10, 2, 1, 0.5)],
    )


def test_incomplete_snapshot_reports_previously_seen_groups_as_missing(spark):
    snapshot_rows = [
        (1, "a", 1),
        (1, "b", 1),
        (1, "b", 1),
        (2, "a", 1),
        (2, "a", 2),
        (2, "c", 1),
    ]
    payloads = (
        {"timestamp": f"2024-01-0{day}T00:00:00Z", "sport": sport, "avg_height": height}
        for day, sport, height in snapshot_rows
    )
    assert_rows(
        check_snapshot_completeness(
            create_messages_df(
                spark, *(make_message(*pair) for pair in enumerate(payloads))
            )
        ),
        [
            (parse_utc("2024-01-01"), 3, 2, 2, 0, 0),
            (parse_utc("2024-01-02"), 3, 2, 1, 1, 1),
        ],
    )
