"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame functions.

A source's target implies a fractional number of copies of each of its documents. Rounding these
independently would add random error to the total. The pivotal method (Deville and Tillé, 1998)
instead randomly transfers fractional word allocations between two documents, without bias, until
one has a full copy or none. The total word count is preserved, and the other document's residual
is paired with the next. Each node of an aggregation tree rounds a few documents this way and
passes one residual to its parent.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlake.llm.columns import WORD, doc_id
from enrichlake.llm.ordering import add_row_numbers
from enrichlake.llm.selection import ROW_KEY, apply_decisions, content_hash
from enrichlake.operators.joins import null_safe_join
from enrichlake.scratch import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a weighted mixture of sources.

    Attributes:
        weights: a mapping of source to weight, where missing sources default to 0; or a sequence
            assigned round-robin to the sources in code point order, nulls last.
        budget: the output word count, as a multiple of the total input word count.
        max_copies: the maximum number of copies per document. This caps each source's target, and
            the excess is redistributed by weight among the other sources.
        seed: the random seed for sampling.
        fan_in: the number of documents or residuals combined at each tree node.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_copies) < 0
            or self.fan_in < 2
        ):
            raise ValueError(
                "A mixture needs weights, nothing negative and a fan-in of 2 or more"
            )


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the number of copies to sample for each row of ``doc_id``, ``text``, ``source``.

    Returns one row per input row: ``doc_id``, ``content`` (a hash), ``source``, ``size`` (word
    count), ``source_size``, the source's ``target`` and ``copies``. Each source's sampled word
    count is within half a document of its target, and the plan is independent of partitioning.

    A null source is treated as a separate source. Null, empty and blank texts have size 0 and are
    never sampled. Long texts are not truncated. Duplicate rows and rows with null or duplicate ids
    each count as a separate document. Empty input produces empty output.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    source = F.col("source").cast("string")
    doc_sizes = docs.select(
        doc_id(), content_hash("source"), source, size.alias("size")
    )
    # Pair similarly sized documents first to preserve each source's length distribution.
    sort_cols = [F.desc("size"), F.xxhash64(F.lit(config.seed), *ROW_KEY), *ROW_KEY]
    numbered = add_row_numbers(doc_sizes, ["source"], sort_cols, "position")
    sources = numbered.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    targets = materialize(compute_source_targets(sources, config), "targets")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    doc_rates = null_safe_join(numbered, targets, ["source"]).withColumn("rate", rate)

    max_source_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    rounded_up = _round_in_tree(doc_rates, max_source_docs, config).withColumn(
        "extra", F.lit(1)
    )
    copies = F.floor("rate") + F.coalesce("extra", F.lit(0))
    return null_safe_join(doc_rates, rounded_up, ["source", "position"], "left").select(
        *ROW_KEY, "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Resample rows to the copy counts computed by `plan_mix`, preserving all columns."""
    decisions = (
        plan_mix(docs, config)
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("n_rows"), F.sum("copies").alias("n_wanted"))
    )
    return apply_decisions(docs, content_hash("source"), decisions)


def compute_source_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a ``target`` word count to rows of ``source`` and ``source_size``.

    Uses water-filling: words per unit of weight increase until uncapped sources fill the budget.
    """
    weighted = _with_weights(sources, config.weights)
    cap = F.col("source_size") * config.max_copies
    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        remaining = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = weighted.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        )
        next_scale = next_scale.first()[0]
        if next_scale is None or next_scale <= scale:
            return weighted.withColumn("target", F.least(cap, F.col("weight") * scale))
        scale = next_scale


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        weights_json = json.dumps(
            {name: weight for name, weight in weights.items() if name is not None}
        )
        weight = F.coalesce(
            F.from_json(F.lit(weights_json), "map<string, double>")[source], F.lit(0.0)
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(weight)
    else:
        sources = add_row_numbers(sources, [], [source.asc_nulls_last()], "turn")
        weight = F.lit([float(weight) for weight in weights])[
            F.col("turn") % len(weights)
        ]
    return materialize(sources.withColumn("weight", weight).drop("turn"), "sources")


def _round_in_tree(
    doc_rates: DataFrame, max_source_docs: int, config: MixtureConfig
) -> DataFrame:
    """Return the ``source`` and ``position`` of documents whose copy count is rounded up."""
    words = F.col("size") * (F.col("rate") % 1)
    allocation = F.struct("position", "size", words.alias("words")).alias("stake")
    allocations = doc_rates.where(words > 0).select(
        "source", F.col("position").alias("node"), allocation
    )
    selected_dfs = []
    while not selected_dfs or config.fan_in ** len(selected_dfs) < max_source_docs:
        salt = F.xxhash64(F.lit(config.seed), F.lit(len(selected_dfs)), "source")
        nodes = (
            allocations.groupBy(
                "source", F.expr(f"node div {config.fan_in}").alias("node")
            )
            .agg(F.sort_array(F.collect_list("stake")).alias("stakes"))
            .select("source", "node", _settle(F.col("stakes"), salt).alias("outcome"))
        )
        nodes = materialize(nodes, "rounding")
        selected_dfs.append(
            nodes.select("source", F.explode("outcome.winners").alias("position"))
        )
        allocations = nodes.select(
            "source", "node", F.col("outcome.residual").alias("stake")
        )
    # Each source's final residual cannot be paired, so round it to the nearest whole copy.
    rounded_up = allocations.where(2 * F.col("stake.words") >= F.col("stake.size"))
    return reduce(
        DataFrame.union, selected_dfs, rounded_up.select("source", "stake.position")
    )


def _settle(allocations: Column, salt: Column) -> Column:
    """Round allocations pairwise into ``winners`` (rounded-up positions) and one ``residual``."""

    def make_state(selected: Column, residual: Column) -> Column:
        return F.struct(selected.alias("winners"), residual.alias("residual"))

    def round_pair(acc: Column, current: Column) -> Column:
        selected = acc["winners"]
        residual = acc["residual"]
        total = residual["words"] + current["words"]

        def transfer(recipient: Column, donor: Column) -> Column:
            recipient_rounded_up = make_state(
                F.array_append(selected, recipient["position"]),
                donor.withField("words", total - recipient["size"]),
            )
            donor_rounded_down = make_state(
                selected, recipient.withField("words", total)
            )
            return F.when(total >= recipient["size"], recipient_rounded_up).otherwise(
                donor_rounded_down
            )

        # Move the residual to its upper or lower bound, at odds that preserve its expected value.
        upper = F.least(total, residual["size"])
        lower = F.greatest(total - current["size"], F.lit(0.0))
        uniform = (
            F.shiftrightunsigned(F.xxhash64(salt, current["position"]), 11) / 2**53
        )
        use_upper = uniform * (upper - lower) < residual["words"] - lower
        return F.when(use_upper, transfer(residual, current)).otherwise(
            transfer(current, residual)
        )

    initial_state = make_state(F.array().cast("array<bigint>"), allocations[0])
    return F.aggregate(
        F.slice(allocations, 2, F.size(allocations)), initial_state, round_pair
    )
