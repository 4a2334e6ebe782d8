"""Tests for hierarchical hash sharding: row distribution, rebalancing and slot assignment."""

from collections import Counter
from dataclasses import replace
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from enrichlake.llm import queries
from enrichlake.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    with_new_shard,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    NO_COALESCE_CONF,
    create_documents_df,
    collect_without_conflicting_columns,
)
from tests.support import configured, run_sql

LAYOUT = build_uniform_layout(2, 2, 4)
N_KEYS = 100_000


def compute_move_fractions(spark, new_layout) -> dict[tuple[int, int], float]:
    keys_df = spark.range(N_KEYS).toDF("doc_id")
    assignments_df = keys_df.select(
        shard_for_key(LAYOUT), shard_for_key(new_layout)
    ).toDF("old", "new")
    grouped = assignments_df.groupBy("old", "new")
    return {(old, new): n / N_KEYS for old, new, n in grouped.count().collect()}


def reweight_layout(**weights: float) -> list[Shard]:
    return [
        replace(shard, weight=weights.get(f"s{shard.number}", 1.0)) for shard in LAYOUT
    ]


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = reweight_layout(s0=4, s5=0, s15=0.5)
    fractions = Counter()
    for (_, new), fraction in compute_move_fractions(spark, layout).items():
        fractions[new] += fraction
    for shard in layout:
        assert fractions[shard.number] == pytest.approx(shard.weight / 17.5, rel=0.08)


def test_adding_shard_moves_proportional_fraction_to_new_shard_only(spark):
    fractions = compute_move_fractions(spark, with_new_shard(LAYOUT))
    moved = {
        (old, new): fraction for (old, new), fraction in fractions.items() if old != new
    }
    assert moved.keys() == {(old, 16) for old in range(16)}
    assert sum(moved.values()) == pytest.approx(1 / 17, rel=0.05)


def test_reweighting_within_rack_moves_rows_only_within_rack(spark):
    moved = [
        pair
        for pair in compute_move_fractions(spark, reweight_layout(s0=1.5, s1=0.5))
        if len({*pair}) > 1
    ]
    assert moved and all(
        max(old, new) < 4 and (old == 1 or new == 0) for old, new in moved
    )


def test_increasing_shard_weight_moves_rows_only_into_enclosing_subtrees(spark):
    for old, new in compute_move_fractions(spark, reweight_layout(s0=3)):
        subtree_size = next(
            (size for size in (8, 4, 1) if old // size != new // size), None
        )
        assert subtree_size is None or new < subtree_size


def test_edge_case_rows_get_same_contiguous_slots_after_repartition(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(None, "again", "a")] * 300,
        *((n, "", "a") for n in range(100, 400)),
    ]
    docs_df = create_documents_df(spark, rows)
    sharded_df = assign_shards(docs_df, LAYOUT)
    with configured(spark, NO_COALESCE_CONF):
        resharded_rows = assign_shards(sharded_df.repartition(3), LAYOUT).collect()
    assert Counter(
        collect_without_conflicting_columns(sharded_df.drop("shard", "slot"), docs_df)
    ) == Counter(rows)
    assert Counter(resharded_rows) == Counter(sharded_df.collect())
    assert_contiguous_slots(resharded_rows)
    assert len({(row.doc_id, row.shard) for row in resharded_rows}) == len(
        {doc_id for doc_id, _, _ in rows}
    )


def test_writes_rows_in_slot_order(spark, out):
    docs_df = create_documents_df(spark, [(n, f"text {n}", "a") for n in range(200)])
    with configured(spark, NO_COALESCE_CONF):
        write_shards(docs_df, LAYOUT[:3], out)
    part_files = sorted(Path(out).glob("shard=*/*.parquet"))
    written_ids = [
        doc_id
        for path in part_files
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    sharded_df = assign_shards(docs_df, LAYOUT[:3]).orderBy("shard", "slot")
    assert len(part_files) > 3 and written_ids == [
        row.doc_id for row in sharded_df.collect()
    ]


@pytest.mark.parametrize("layout", [[], LAYOUT * 2, reweight_layout(s0=-1)])
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(layout)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), LAYOUT).collect() == []


def test_shards_sample_documents(spark, sample_dir):
    texts = dict(run_sql(sample_dir, "SELECT doc_id, encode(text) FROM documents")[1])
    sharded_rows = queries.document_shards(spark, sample_dir).collect()
    assert_contiguous_slots(sharded_rows)
    assert {row.doc_id: (row.size, row.text_crc32) for row in sharded_rows} == {
        doc_id: (len(text) + 1, crc32(text)) for doc_id, text in texts.items()
    }
    assert all(row.grown_shard in (row.shard, 16) for row in sharded_rows)
