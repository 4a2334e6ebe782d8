"""Skew-tolerant row numbering and lag/lead for groups of any size and any sort order.

A window function would sort an entire group in one task. Instead, rows are range-partitioned and
sorted, so a large group spans many partitions. Windows that cross partitions process only one
summary row per group and partition. Results do not depend on the partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichlake.operators.joins import join_summary
from enrichlake.scratch import materialize

_RANGE_ID = "_stretch"
_POSITION = "_place"
_TIEBREAKER = "_tie"


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive, zero-based row numbers within each group. Tied rows are numbered in
    arbitrary order and are distributed across tasks like any other rows.
    """
    materialized = materialize(
        df.withColumn(_TIEBREAKER, F.monotonically_increasing_id()), "unnumbered"
    )
    sorted_df = _materialize_sorted_ranges(
        materialized, [*group_cols, *sort_cols, _TIEBREAKER]
    )
    range_stats = sorted_df.groupBy(*group_cols, _RANGE_ID).agg(
        F.count("*").alias("_n_rows"), F.min(_POSITION).alias("_first")
    )
    running_count = F.sum("_n_rows").over(
        Window.partitionBy(*group_cols).orderBy(_RANGE_ID)
    )
    offset = (running_count - F.col("_n_rows") - F.col("_first")).alias("_shift")
    joined = join_summary(
        sorted_df,
        range_stats.select(*group_cols, _RANGE_ID, offset),
        [*group_cols, _RANGE_ID],
    )
    return joined.select(
        *df.columns, (F.col(_POSITION) + F.col("_shift")).alias(output_col)
    )


def get_adjacent_values(
    df: DataFrame, group_col: str, sort_col: str, value: Column
) -> DataFrame:
    """Return the lag and lead of ``value`` within each group as ``before`` and ``after``.

    ``group_col`` and ``sort_col`` must form a unique, non-null key. ``before`` is null for a
    group's first row, and ``after`` is null for its last.
    """
    sorted_df = _materialize_sorted_ranges(df, [group_col, sort_col])
    endpoints = sorted_df.groupBy(group_col, _RANGE_ID).agg(
        F.min_by(value, _POSITION).alias("_first"),
        F.max_by(value, _POSITION).alias("_last"),
    )
    group_window = Window.partitionBy(group_col).orderBy(_RANGE_ID)
    boundary_values = endpoints.select(
        group_col,
        _RANGE_ID,
        F.lag("_last").over(group_window).alias("_before"),
        F.lead("_first").over(group_window).alias("_after"),
    )
    local_window = Window.partitionBy(group_col, _RANGE_ID).orderBy(_POSITION)
    return sorted_df.join(boundary_values, [group_col, _RANGE_ID]).select(
        group_col,
        sort_col,
        F.coalesce(F.lag(value).over(local_window), "_before").alias("before"),
        F.coalesce(F.lead(value).over(local_window), "_after").alias("after"),
    )


def _materialize_sorted_ranges(
    df: DataFrame, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Materialize sorted range partitions, as their sampled boundaries can vary between actions."""
    sorted_df = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(_TIEBREAKER)
    )
    position_cols = {
        _RANGE_ID: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols), "stretches")
