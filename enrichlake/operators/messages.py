"""JSON message serialization and parsing for batch and streaming DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlake.functions.json_text import (
    parse_json_object,
    json_string,
    strip_escapes,
    to_json_object,
)
from enrichlake.functions.values import as_instant
from enrichlake.schemas import (
    AVERAGE_COLUMNS,
    GROUP_COLUMNS,
    MESSAGE_ID,
    RESULT_FIELDS,
    STATS_FIELDS,
    Columns,
    select_columns,
)

PAYLOAD = "payload"

MessageParser = Callable[[DataFrame, Columns], DataFrame]
"""Adds the given fields of each message as columns, as `parse` and `decode` do."""


def encode(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """Serialize each row to a JSON ``value`` with a ``key`` from ``key_col``, or null if omitted."""
    return df.select(
        (F.col(key_col) if key_col else F.lit(None)).cast("string").alias("key"),
        to_json_object("*").alias("value"),
    )


def parse_stripped_payload(fields: Columns) -> Column:
    """Strip escapes from ``msg_value`` and parse it. Return null if it is not a JSON object."""
    return parse_json_object(strip_escapes(F.col("msg_value")), fields)


def with_payload(messages: DataFrame, payload: Column) -> DataFrame:
    """Add a parsed struct as the ``payload`` column, parsing each message only once.

    The generator acts as an optimization barrier. With a plain alias, the optimizer would inline
    the parse expression into every downstream filter on a payload field.
    """
    parsed = messages.withColumn(PAYLOAD, payload)
    return parsed.withColumn(PAYLOAD, F.explode_outer(F.array(PAYLOAD)))


def flatten_payload(messages: DataFrame, payload: Column) -> DataFrame:
    """Add the fields of a parsed struct as columns."""
    return with_payload(messages, payload).select(*messages.columns, f"{PAYLOAD}.*")


def parse(messages: DataFrame, fields: Columns) -> DataFrame:
    """Add the `parse_stripped_payload` fields as columns. All are null for a malformed message."""
    return flatten_payload(messages, parse_stripped_payload(fields))


def parse_results(messages: DataFrame, *field_names: str) -> DataFrame:
    """Add the named fields of result messages as columns."""
    return parse(messages, select_columns(RESULT_FIELDS, *field_names))


def parse_stats(messages: DataFrame) -> DataFrame:
    """Parse published averages, dropping those without a valid ``snapshot_at`` timestamp."""
    snapshot_at = as_instant(F.col("timestamp")).alias("snapshot_at")
    stats = parse(messages, STATS_FIELDS).select(
        *GROUP_COLUMNS, *AVERAGE_COLUMNS, snapshot_at, *MESSAGE_ID
    )
    return stats.where(F.col("snapshot_at").isNotNull())


def decode(
    messages: DataFrame, fields: Columns, *, allow_nan: bool = False
) -> DataFrame:
    """Add the fields with all escapes decoded, and flag double-encoded values in ``was_wrapped``."""
    unwrapped = messages.withColumn("_content", json_string(F.col("msg_value")))
    payload = parse_json_object(
        F.coalesce("_content", "msg_value"), fields, allow_nan=allow_nan
    )
    flagged = unwrapped.withColumn("was_wrapped", F.col("_content").isNotNull())
    return flatten_payload(flagged, payload).drop("_content")
