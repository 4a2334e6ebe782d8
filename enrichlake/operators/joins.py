"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.operators.cleaning import text_columns
from enrichlake.scratch import materialize

_BYTES_PER_FIELD = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality.

    Also use this when one side was just aggregated by the join keys. A plain join would reuse the
    aggregation's partitioning and run in the same stage, which prevents adaptive query execution
    (AQE) from splitting skewed partitions. Here each side gets its own exchange, so AQE can.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `null_safe_join` against a summary that is likely small, such as one row per sport.

    The summary is materialized first so the planner knows its size before any shuffle. If it
    is within Spark's broadcast threshold, ``df`` is not shuffled.
    """
    return null_safe_join(df, materialize(summary, "summary"), keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the measured size is within the broadcast threshold. Assumes scalar columns."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns))
    for column in text_columns(df).values():
        row_bytes += F.coalesce(F.octet_length(column), F.lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= settings.max_broadcast_bytes(df.sparkSession)


def is_estimated_large(df: DataFrame) -> bool:
    """Check whether the planner's size estimate exceeds the broadcast threshold. Runs no job."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) > settings.max_broadcast_bytes(df.sparkSession)


def prefilter_dimension(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Filter the dimension to the fact keys if they can be broadcast; otherwise return it as is.

    For a small batch of facts, this lets a large dimension be scanned without being shuffled.
    """
    fact_keys = facts.select(key).distinct()
    if not fits_broadcast(fact_keys):
        return dimension
    return dimension.join(F.broadcast(fact_keys), key, "left_semi")
