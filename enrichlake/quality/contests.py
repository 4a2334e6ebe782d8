"""Data quality checks for inconsistent or corrected contest results that affect bet settlement."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.functions.outcomes import (
    normalize_medal,
    place_number,
    unregistered_name,
)
from enrichlake.functions.text import normalize_text_strict
from enrichlake.operators.messages import decode
from enrichlake.schemas import (
    MEDALS,
    MESSAGE_ORDER,
    RESULT_FIELDS,
    RESULT_MESSAGES,
    RESULTS,
    select_columns,
)
from enrichlake.sources.tables import read_table
from enrichlake.sources.topics import read_messages


def find_contest_violations(results: DataFrame) -> DataFrame:
    """Return one row per contest and failed check (``fault``), with the contest's ``n_rows``.

    Every check uses a fixed-size aggregation buffer, so memory use does not grow with contest size.
    """
    place, medal = F.col("place"), F.col("medal")
    expected_medal = F.get(F.lit(list(MEDALS)), place - 1)
    checks = {
        "no_winner": F.count_if(place == 1) == 0,
        "medal_not_earned": F.bool_or(
            medal.isNotNull() & ~medal.eqNullSafe(expected_medal)
        ),
        "medal_withheld": F.bool_or(medal.isNull() & expected_medal.isNotNull()),
        "several_editions": _has_multiple_values("edition_id"),
        "several_times": _has_multiple_values("held_at"),
        "teams_and_individuals": _has_multiple_values("is_team"),
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in checks.items()))
    )
    return (
        results.withColumns({"place": _parse_place(), "medal": _parse_medal()})
        .groupBy("result_id")
        .agg(violations.alias("faults"), F.count("*").alias("n_rows"))
        .select("result_id", F.explode("faults").alias("fault"), "n_rows")
    )


def _parse_place() -> Column:
    return place_number(normalize_text_strict("place"))


def _parse_medal() -> Column:
    return normalize_medal(normalize_text_strict("medal"))


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def find_corrected_entries(messages: DataFrame) -> DataFrame:
    """Return the entries whose place or medal differs between their first and last message.

    Unregistered entrants share an ID, so they are distinguished by ``unregistered_name``. Formatting
    differences are ignored: places are compared as numbers, and unrecognized medals become null.
    Messages without a place are skipped when comparing places; statuses such as ``DQ`` set it to null.
    """
    entry_keys = ("result_id", "athlete_id")
    decoded = decode(
        messages,
        select_columns(RESULT_FIELDS, *entry_keys, "athlete_name", "place", "medal"),
    )
    message_order = F.struct(*MESSAGE_ORDER)
    fields = {
        "place": (
            _parse_place(),
            F.when(normalize_text_strict("place") != "", message_order),
        ),
        "medal": (_parse_medal(), message_order),
        "time": (F.col("msg_time"), message_order),
    }
    first_last_aggs = (
        agg_fn(value, sort_key).alias(f"{prefix}_{field}")
        for field, (value, sort_key) in fields.items()
        for prefix, agg_fn in (("first", F.min_by), ("last", F.max_by))
    )
    return (
        decoded.dropna(subset=entry_keys)
        .groupBy(*entry_keys, unregistered_name())
        .agg(*first_last_aggs)
        .where("NOT (first_place <=> last_place AND first_medal <=> last_medal)")
    )


def contest_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contests with inconsistent places, medals or dates."""
    return find_contest_violations(read_table(spark, data_dir, RESULTS))


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries whose place or medal was corrected, so their bets can be resettled."""
    return find_corrected_entries(read_messages(spark, data_dir, RESULT_MESSAGES))
