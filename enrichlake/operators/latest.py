"""Operators for selecting the latest records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order_cols``, with nulls sorting lowest.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_cols), F.struct(*order_cols)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def filter_to_max(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the maximum value of ``column``, without shuffling the rows."""
    return df.where(F.col(column) == df.agg(F.max(column)).scalar())
