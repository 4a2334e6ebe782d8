"""A persisted table of grouped averages that supports incremental updates."""

from contextlib import ExitStack
from dataclasses import replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.operators.averages import PairAverages, with_processing_time
from enrichlake.operators.joins import (
    null_safe_join,
    is_estimated_large,
    prefilter_dimension,
)
from enrichlake.schemas import Columns
from enrichlake.scratch import cached, materialize
from enrichlake.sources.keyed_table import KeyedTable, WriteLabel

JoinInputs = tuple[DataFrame, DataFrame]
"""A fact DataFrame and the dimension DataFrame it joins to."""

_SIGN = "_sign"

# Catastrophic cancellation: a sum has too few significant digits left once the retracted amount
# exceeds this multiple of the remainder.
_MAX_CANCELLATION_RATIO = 1e4
_OVERFLOW_THRESHOLD = 1e300


def build_signed_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Build signed rows for `AveragesTable.revise`: retract ``before_df`` and add ``after_df``."""
    return before_df.withColumn(_SIGN, F.lit(-1)).unionByName(
        after_df.withColumn(_SIGN, F.lit(1))
    )


class AveragesTable:
    """A table with one row per group, holding its averages, running totals and last update time.

    Group columns are strings unless overridden by ``group_types``. Passing a ``label`` makes a
    write idempotent, as in `KeyedTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: PairAverages,
        group_types: Columns | None = None,
    ):
        self.rules = rules
        columns = {
            **dict.fromkeys(rules.groups, "string"),
            **(group_types or {}),
            **{f"avg_{measure}": "double" for measure in rules.measures},
            **rules.total_columns,
            "timestamp": "timestamp",
        }
        self._table = KeyedTable(spark, path, columns, rules.groups)

    def read(self) -> DataFrame:
        """Return the current row for every group."""
        return self._table.read()

    def rebuild(
        self, facts_df: DataFrame, dimension_df: DataFrame, label: WriteLabel = None
    ) -> None:
        """Overwrite the table with aggregates computed from the given inputs."""
        self._table.overwrite(
            self._rows(self.rules.totals(facts_df, dimension_df)), label
        )

    def add(
        self, facts_df: DataFrame, dimension_df: DataFrame, label: WriteLabel = None
    ) -> None:
        """Merge new facts into the aggregates. Groups with no new joined rows are unchanged."""
        if self._table.has_applied(label):
            return
        rules = self.rules
        with ExitStack() as stack:
            if is_estimated_large(dimension_df):
                facts_df = stack.enter_context(
                    cached(facts_df.select(rules.key, *rules.from_facts))
                )
                dimension_df = prefilter_dimension(dimension_df, facts_df, rules.key)
            totals_df = rules.totals(facts_df, dimension_df)
            self._table.merge(
                totals_df,
                lambda old_df, new_df: self._rows(rules.add_up(old_df, new_df)),
                label,
            )

    def revise(
        self, changes: JoinInputs, snapshot: JoinInputs, label: WriteLabel = None
    ) -> None:
        """Apply retractions and additions, and delete groups that become empty.

        One side of ``changes`` comes from `build_signed_changes`. NaN and extreme values cannot be
        reliably subtracted from a sum, so the rare groups that retract one are recomputed from
        ``snapshot``, the full tables after the change.
        """
        self._table.merge(
            self._difference(*changes), partial(self._adjust, snapshot), label
        )

    def _difference(self, facts_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
        rules, sign = self.rules, F.col(_SIGN)
        signed_rules = rules.by(*rules.groups, _SIGN)
        if _SIGN in dimension_df.columns:
            signed_rules = replace(
                signed_rules, from_dimension=(*rules.from_dimension, _SIGN)
            )
        net_totals = (
            F.sum(sign * F.col(name)).alias(name) for name in rules.total_columns
        )
        retracted_sums = (
            F.sum(F.when(sign < 0, F.abs(f"sum_{measure}"))).alias(f"lost_{measure}")
            for measure in rules.measures
        )
        return (
            signed_rules.totals_per_key(facts_df, dimension_df)
            .groupBy(*rules.groups)
            .agg(*net_totals, *retracted_sums)
        )

    def _adjust(
        self, snapshot: JoinInputs, existing_df: DataFrame, delta_df: DataFrame
    ) -> DataFrame:
        rules = self.rules
        needs_recompute = reduce(or_, map(_has_precision_loss, rules.measures)).alias(
            "is_spoilt"
        )
        combined_df = existing_df.unionByName(delta_df, allowMissingColumns=True)
        adjusted_df = materialize(
            combined_df.groupBy(*rules.groups).agg(*rules.sums(), needs_recompute),
            "totals",
        )
        totals_df = adjusted_df.where("n_pairs > 0 AND NOT is_spoilt").withColumns(
            {
                f"sum_{m}": F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}"))
                for m in rules.measures
            }
        )
        imprecise_groups_df = adjusted_df.where("is_spoilt").select(*rules.groups)
        if not imprecise_groups_df.isEmpty():
            totals_df = totals_df.drop("is_spoilt").unionByName(
                self._recount(imprecise_groups_df, *snapshot)
            )
        return self._rows(totals_df)

    def _recount(
        self, groups_df: DataFrame, facts_df: DataFrame, dimension_df: DataFrame
    ) -> DataFrame:
        rules = self.rules
        fact_groups_df = groups_df.select(*rules.from_facts).distinct()
        matched_facts_df = null_safe_join(
            facts_df, fact_groups_df, rules.from_facts, "left_semi"
        )
        return null_safe_join(
            rules.totals(matched_facts_df, dimension_df),
            groups_df,
            rules.groups,
            "left_semi",
        )

    def _rows(self, totals_df: DataFrame) -> DataFrame:
        return with_processing_time(self.rules.with_means(totals_df))


def _has_precision_loss(measure: str) -> Column:
    # Spark orders NaN above all numbers, so a retracted NaN or infinity always exceeds the limit.
    limit = F.least(
        F.abs(F.sum(f"sum_{measure}")) * _MAX_CANCELLATION_RATIO,
        F.lit(_OVERFLOW_THRESHOLD),
    )
    exceeds_limit = F.coalesce(F.sum(f"lost_{measure}") > limit, F.lit(False))
    return (F.sum(f"n_{measure}") > 0) & exceeds_limit
