"""Exact quantiles from histograms.

Spark's built-in exact percentile buffers all values of a group in one task's memory. Here each
group is a histogram of any size, with one row per ``amount`` and its frequency ``n``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlake.operators.ordered import OrderedGroups, Scan, sum_aggregate
from enrichlake.scratch import materialize


def rank_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n_below``, the count of smaller values in the group, and ``n_values``, the total count.

    The result is the input to `median` and `percentile`. Null amounts are not counted.
    """
    frequency = F.when(F.col("amount").isNotNull(), F.col("n"))
    rank_scan = Scan(
        F.coalesce("amount", F.lit(float("inf"))),
        before={"n_below": sum_aggregate(frequency)},
        after={"_n_above": sum_aggregate(frequency)},
        unique=True,
    )
    ranked = (
        OrderedGroups.of(materialize(histogram, "histogram"), keys)
        .scan(rank_scan)
        .rows()
    )
    n_values = F.col("n_below") + F.coalesce(frequency, F.lit(0)) + F.col("_n_above")
    return ranked.withColumn("n_values", n_values).drop("_n_above")


def median() -> Column:
    """Return the median of a ranked histogram, averaging the middle two values for an even count."""
    half = F.col("n_values") / 2
    lower = F.max(F.when(F.col("n_below") < half, F.col("amount")))
    upper = F.max(F.when(F.col("n_below") <= half, F.col("amount")))
    return lower / 2 + upper / 2


def percentile(pct: int) -> Column:
    """Return the ``pct``-th percentile of a ranked histogram using the nearest-rank method."""
    return F.max(
        F.when(
            F.col("n_below") * 100.0 < F.col("n_values") * float(pct), F.col("amount")
        )
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return one row per group with the exact median of ``value`` in ``output_col``."""
    histogram = df.groupBy(*keys, value.alias("amount")).agg(F.count("*").alias("n"))
    return (
        rank_histogram(histogram, keys).groupBy(*keys).agg(median().alias(output_col))
    )
