"""Test mixture targets against a reference implementation and check dependent rounding guarantees."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from enrichlake.llm import queries
from enrichlake.llm.mixing import MixtureConfig, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    collect_without_conflicting_columns,
)
from tests.support import run_sql

WEIGHTS = (5, 2, 1)


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(WEIGHTS))
    )
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_valid_plan(plan, rows) -> None:
    expected_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        expected_sizes
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert abs(row.copies - (target / sizes[source] if row.size else 0)) < 1
            assert 0 <= row.copies <= 3


def test_edge_case_mix_matches_plan_regardless_of_partitioning(spark):
    rng = random.Random(1)
    random_rows = [
        (n, "w " * rng.randint(1, 900), rng.choice("abZé")) for n in range(100, 400)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *random_rows,
        *[(9, "same row", "Z")] * 2500,
        (10, "", "wordless"),
    ]
    docs = create_documents_df(spark, rows)
    plan = plan_mix(docs, MixtureConfig(WEIGHTS)).collect()
    assert_valid_plan(plan, rows)

    repartitioned = create_documents_df(spark, rows[::-1]).repartition(5)
    mixed = collect_without_conflicting_columns(
        mix_sources(repartitioned, MixtureConfig(WEIGHTS)), docs
    )
    planned_copies = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter((doc_id, source) for doc_id, _, source in mixed) == planned_copies


def test_sampling_rate_is_independent_of_document_size(spark):
    docs = spark.range(8000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), (1 + F.col("id") % 20).cast("int")).alias("text"),
        F.expr("id div 40").alias("source"),
    )
    plan = plan_mix(docs, MixtureConfig([1], budget=0.3, fan_in=7))
    rates = plan.groupBy(F.expr("(size - 1) div 4")).agg(F.avg("copies")).collect()
    assert [rate for _, rate in rates] == pytest.approx([0.3] * 5, abs=0.03)


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, "two words", source) for n, source in enumerate(["a", None, "other"] * 10)
    ]
    plan = plan_mix(
        create_documents_df(spark, rows), MixtureConfig({"a": 3, None: 2, "absent": 9})
    )
    assert dict(plan.groupBy("source").sum("copies").collect()) == {
        "a": 18,
        None: 12,
        "other": 0,
    }


@pytest.mark.parametrize("weights", [[], [1, -1], {"a": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixtureConfig(weights)


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(create_documents_df(spark, []), MixtureConfig(WEIGHTS)).collect() == []
    )


def test_sample_documents_produce_valid_plan(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert_valid_plan(
        plan, run_sql(sample_dir, "SELECT doc_id, text, source FROM documents")[1]
    )
    assert all(row.taken == row.size * row.copies for row in plan)
