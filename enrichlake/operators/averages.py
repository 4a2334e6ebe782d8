"""Grouped means of dimension measures over a fact-to-dimension join.

The row-level join is never computed. Each side is pre-aggregated to counts and sums per key, which
are then multiplied, so even a heavily skewed key contributes only a few rows to the join. Totals
are additive, which lets the incremental and streaming jobs merge them.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlake.functions.values import as_double, as_finite
from enrichlake.operators.cleaning import all_numeric
from enrichlake.schemas import GROUP_COLUMNS, MEASURES


@dataclass(frozen=True)
class PairAverages:
    """Specification of the grouped means to compute and their validation rules.

    Attributes:
        groups: the columns to group by. Null forms its own group.
        from_dimension: the ``groups`` columns from the dimension; the rest come from the facts.
        key: the join key between facts and dimension. Null keys never match.
        measures: the dimension columns to average, either numeric or string.
        require_all: drop a dimension row unless all its measures are numeric. Otherwise each
            mean uses the numeric values of its own measure.
        finite: treat NaN and infinite values as non-numeric.
    """

    groups: Sequence[str]
    from_dimension: Sequence[str]
    key: str = "athlete_id"
    measures: Sequence[str] = MEASURES
    require_all: bool = False
    finite: bool = False

    @property
    def from_facts(self) -> list[str]:
        """The grouping columns that come from the fact table."""
        return [name for name in self.groups if name not in self.from_dimension]

    @property
    def total_columns(self) -> dict[str, str]:
        """The schema of the additive columns: the pair count and each measure's count and sum."""
        columns = {"n_pairs": "bigint"}
        for measure in self.measures:
            columns |= {f"n_{measure}": "bigint", f"sum_{measure}": "double"}
        return columns

    def by(self, *groups: str) -> "PairAverages":
        """Return a copy with new grouping columns, which must include ``from_dimension``."""
        return replace(self, groups=groups)

    def profiles(self, dimension: DataFrame) -> DataFrame:
        """Pre-aggregate the dimension by key and group into the totals one fact row contributes."""
        if self.require_all:
            dimension = dimension.where(all_numeric(self.measures, finite=self.finite))
        parse = as_finite if self.finite else as_double
        aggs = [F.count("*").alias("n_pairs")]
        for measure in self.measures:
            value = parse(F.col(measure))
            aggs += [
                F.count(value).alias(f"n_{measure}"),
                F.sum(value).alias(f"sum_{measure}"),
            ]
        return dimension.groupBy(self.key, *self.from_dimension).agg(*aggs)

    def totals_per_key(self, facts: DataFrame, dimension: DataFrame) -> DataFrame:
        """Return one row of totals per join key and group."""
        fact_counts = facts.groupBy(self.key, *self.from_facts).agg(
            F.count("*").alias("_n_facts")
        )
        return fact_counts.join(self.profiles(dimension), self.key).select(
            self.key,
            *self.groups,
            *(
                (F.col(name) * F.col("_n_facts")).alias(name)
                for name in self.total_columns
            ),
        )

    def totals(self, facts: DataFrame, dimension: DataFrame) -> DataFrame:
        """Return one row of totals for each group with at least one matched pair."""
        return self.add_up(self.totals_per_key(facts, dimension))

    def sums(self) -> list[Column]:
        """Return a sum expression for each of the total columns."""
        return [F.sum(name).alias(name) for name in self.total_columns]

    def add_up(self, totals: DataFrame, other: DataFrame | None = None) -> DataFrame:
        """Merge partial totals into one row per group. On a stream, these are running totals."""
        combined = (
            totals
            if other is None
            else totals.unionByName(other, allowMissingColumns=True)
        )
        return combined.groupBy(*self.groups).agg(*self.sums())

    def with_means(self, totals: DataFrame) -> DataFrame:
        """Add an ``avg_<measure>`` column for each measure, null if it has no values."""
        return totals.withColumns(
            {f"avg_{m}": F.try_divide(f"sum_{m}", f"n_{m}") for m in self.measures}
        )

    def means(self, totals: DataFrame) -> DataFrame:
        """Replace each measure's count and sum with its mean."""
        return self.with_means(totals).drop(*(self.total_columns.keys() - {"n_pairs"}))


# The stream groups by home country and requires both measures. The gold layer groups by the
# country represented and includes all athletes.
STREAM_RULES = PairAverages(
    GROUP_COLUMNS, from_dimension=("sex", "country_noc"), require_all=True
)
GOLD_RULES = PairAverages(GROUP_COLUMNS, from_dimension=("sex",))
FINITE_GOLD_RULES = replace(GOLD_RULES, finite=True)


def with_processing_time(df: DataFrame) -> DataFrame:
    """Add the processing time as ``timestamp``, constant within a job or micro-batch."""
    return df.withColumn("timestamp", F.current_timestamp())
