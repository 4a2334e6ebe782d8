"""Skew-tolerant aggregates over the preceding and following rows of each row in a group.

A window sorts a whole group in one task, which is the cheapest approach for ordinary keys. Hot
keys are instead range-partitioned at quantiles of the sort position. Each range is aggregated
to one row, a small window over those rows computes the aggregates before and after each range,
and the ranges are then scanned in parallel, each seeded with those offsets.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.operators.joins import null_safe_join
from enrichlake.operators.skew import find_hot_keys
from enrichlake.scratch import materialize

_POSITION = "_position"
_RANGE_ID = "_stretch"
_RANGES_PER_TASK = 8
_MAX_RANGES = 20_000


@dataclass(frozen=True)
class Aggregate:
    """An aggregate whose partial results can be merged with the same function."""

    function: Callable[[Column | str], Column]
    value: Column
    of_nothing: int | None = None


def sum_aggregate(value: Column) -> Aggregate:
    """Build a sum aggregate that is 0 for empty input."""
    return Aggregate(F.sum, value, of_nothing=0)


def max_aggregate(value: Column) -> Aggregate:
    """Build a max aggregate that is null for empty input."""
    return Aggregate(F.max, value)


def min_aggregate(value: Column) -> Aggregate:
    """Build a min aggregate that is null for empty input."""
    return Aggregate(F.min, value)


@dataclass(frozen=True)
class Scan:
    """A sort order within each group and the aggregate columns to compute over it.

    Attributes:
        position: a non-null numeric expression to order the rows by.
        before: output columns that aggregate rows with a strictly smaller position.
        tied: output columns that aggregate rows with an equal position, including the current row.
        after: output columns that aggregate rows with a strictly greater position.
        unique: assume positions are unique within each group, which skips a join for hot keys.
    """

    position: Column
    before: Mapping[str, Aggregate] = field(default_factory=dict)
    tied: Mapping[str, Aggregate] = field(default_factory=dict)
    after: Mapping[str, Aggregate] = field(default_factory=dict)
    unique: bool = False

    @property
    def aggregates(self) -> dict[str, Aggregate]:
        """All aggregates, keyed by output column name."""
        return {**self.before, **self.tied, **self.after}


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, split once into ordinary and hot keys for reuse across scans."""

    keys: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None
    hot_is_stored: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], origin: DataFrame | None = None
    ) -> "OrderedGroups":
        """Group a materialized table, or rows derived from the materialized table ``origin``.

        Hot keys are detected on the materialized table, which only needs a scan of the key columns.
        """
        hot_keys = find_hot_keys(df if origin is None else origin, keys)
        if hot_keys.isEmpty():
            return cls(keys, df, None)
        ordinary_df, hot_df = (
            null_safe_join(df, hot_keys, keys, how) for how in ("anti", "semi")
        )
        return cls(keys, ordinary_df, hot_df, hot_is_stored=origin is None)

    def scan(self, scan: Scan) -> "OrderedGroups":
        """Add the scan's output columns. Ordinary keys are shuffled only once across all scans."""
        hot_df = self.hot
        if hot_df is not None:
            materialized = (
                hot_df if self.hot_is_stored else materialize(hot_df, "hot-rows")
            )
            hot_df = _scan_by_range(materialized, self.keys, scan)
        return OrderedGroups(
            self.keys, _scan_whole_groups(self.ordinary, self.keys, scan), hot_df
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by the given condition."""
        hot_df = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot_df)

    def rows(self) -> DataFrame:
        """Return the rows of all groups as one DataFrame."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def _scan_whole_groups(df: DataFrame, keys: Sequence[str], scan: Scan) -> DataFrame:
    window = Window.partitionBy(*keys)
    positioned = df.withColumn(_POSITION, scan.position)
    if dict(positioned.dtypes)[_POSITION] not in ("int", "bigint"):
        # A range frame ending at -1 excludes exactly the ties only if positions are integers.
        positioned = positioned.withColumn(
            _POSITION, F.dense_rank().over(window.orderBy(_POSITION))
        )
    preceding = window.rangeBetween(Window.unboundedPreceding, -1)
    frames = (
        (scan.before, preceding.orderBy(F.asc(_POSITION))),
        (scan.tied, Window.partitionBy(*keys, _POSITION)),
        (scan.after, preceding.orderBy(F.desc(_POSITION))),
    )
    columns = {
        name: aggregate.function(aggregate.value).over(frame)
        for aggregates, frame in frames
        for name, aggregate in aggregates.items()
    }
    return _finalize_scan(positioned.withColumns(columns), scan)


def _scan_by_range(df: DataFrame, keys: Sequence[str], scan: Scan) -> DataFrame:
    positioned = df.withColumn(_POSITION, scan.position)
    partials = positioned.withColumns(
        {name: agg.value for name, agg in scan.aggregates.items()}
    )
    agg_exprs = [
        agg.function(name).alias(name) for name, agg in scan.aggregates.items()
    ]
    if not scan.unique:
        partials = partials.groupBy(*keys, _POSITION).agg(*agg_exprs)
    partials = _build_range_bucketizer(positioned).transform(partials)

    offsets = _with_running_aggregates(
        partials.groupBy(*keys, _RANGE_ID).agg(*agg_exprs), keys, _RANGE_ID, scan
    )
    # An offset row has a null position, so it sorts first in its range in both directions.
    seeded = partials.unionByName(offsets, allowMissingColumns=True)
    scanned = _with_running_aggregates(seeded, [*keys, _RANGE_ID], _POSITION, scan)
    scanned = scanned.where(F.col(_POSITION).isNotNull()).drop(_RANGE_ID)
    if not scan.unique:
        scanned = null_safe_join(positioned, scanned, [*keys, _POSITION])
    return _finalize_scan(scanned, scan)


def _build_range_bucketizer(df: DataFrame) -> Bucketizer:
    """Build a Bucketizer for ranges of roughly equal row count, even if positions are skewed."""
    n_tasks = settings.parallelism(df.sparkSession)
    n_ranges = min(_RANGES_PER_TASK * n_tasks, _MAX_RANGES)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = df.approxQuantile(_POSITION, probabilities, relativeError=1 / n_ranges)
    # An extra split at zero is harmless and guarantees the two buckets that Bucketizer requires.
    splits = sorted({-inf, 0.0, *boundaries, inf})
    return Bucketizer(splits=splits, inputCol=_POSITION, outputCol=_RANGE_ID)


def _with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_col: str, scan: Scan
) -> DataFrame:
    preceding = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    frames = (
        (scan.before, preceding.orderBy(F.asc_nulls_first(order_col))),
        (scan.after, preceding.orderBy(F.desc_nulls_first(order_col))),
    )
    return df.withColumns(
        {
            name: aggregate.function(name).over(frame)
            for aggregates, frame in frames
            for name, aggregate in aggregates.items()
        }
    )


def _finalize_scan(df: DataFrame, scan: Scan) -> DataFrame:
    filled = {
        name: F.coalesce(name, F.lit(aggregate.of_nothing))
        for name, aggregate in scan.aggregates.items()
        if aggregate.of_nothing is not None
    }
    return df.withColumns(filled).drop(_POSITION)
