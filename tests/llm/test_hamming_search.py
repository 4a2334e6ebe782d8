"""Test multi-index Hamming search against brute-force search."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrichlake.llm import duckdb_sql, queries
from enrichlake.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    binary_quantize,
)
from tests.llm.support import with_conflicting_columns
from tests.support import NAN, assert_matches_sql, assert_rows, create_df


def codes(spark, rows):
    return with_conflicting_columns(create_df(spark, "id bigint, code binary", rows))


def hamming_distance(a: bytes, b: bytes) -> int:
    return (int.from_bytes(a, "little") ^ int.from_bytes(b, "little")).bit_count()


@pytest.mark.parametrize(
    ("n_codes", "n_bytes"), [(1, 8), (7, 1), (3000, 1), (3000, 8), (500, 33)]
)
def test_index_finds_nearest_codes_and_breaks_ties_by_row(n_codes, n_bytes):
    matrix = np.random.default_rng(1).integers(
        0, 256, (n_codes + 20, n_bytes), np.uint8
    )
    items = matrix[:n_codes]
    query_codes = np.vstack([matrix[-25:], ~matrix[:1]])
    distances, indices = MultiIndex(items).search(query_codes, 10)
    all_distances = np.bitwise_count(query_codes[:, None] ^ items).sum(axis=2)
    assert np.array_equal(indices, np.argsort(all_distances, kind="stable")[:, :10])
    assert np.array_equal(distances, np.sort(all_distances)[:, :10])


def test_search_terminates_early_once_result_is_exact(monkeypatch):
    items = np.random.default_rng(2).integers(0, 256, (50_000, 8), np.uint8)
    index, candidate_counts = MultiIndex(items), []
    probe = index._probe

    def counting_probe(*args):
        candidate_counts.append(len(probe(*args)))
        return probe(*args)

    monkeypatch.setattr(index, "_probe", counting_probe)
    distances, indices = index.search(
        items[[7]] ^ np.uint8([1, 0, 4, 0, 0, 0, 0, 2]), 1
    )
    assert (distances.item(), indices.item()) == (3, 7)
    assert len(candidate_counts) == 4 and sum(candidate_counts) < 30


def test_edge_cases_match_brute_force_across_shards_and_blocks(spark):
    rng = random.Random(3)
    items = [(n, rng.randbytes(2) if n < 150 else b"ab") for n in range(250)]
    items += [
        (None, b"ab"),
        (300, None),
        (301, b""),
        (302, b"\xff" * 40),
        items[0],
        (1, b"\x01"),
    ]
    query_rows = [*items[::25], *items[-6:-1]]
    valid_rows = {row for row in items if None not in row}
    expected = [
        (query_id, rank, item_id, distance)
        for query_id, code in valid_rows.intersection(query_rows)
        for rank, (distance, item_id) in enumerate(
            sorted((hamming_distance(code, c), k) for k, c in valid_rows)[:5], 1
        )
    ]
    actual = find_nearest_codes(
        codes(spark, items), codes(spark, query_rows), 5, shard_rows=40, block_rows=2
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize(("n_items", "n_queries"), [(0, 1), (1, 0), (2, 1)])
def test_returns_all_pairs_when_fewer_than_k_items(spark, n_items, n_queries):
    items_df, queries_df = (
        codes(spark, [(n, b"") for n in range(size)]) for size in (n_items, n_queries)
    )
    assert find_nearest_codes(items_df, queries_df).count() == n_items * n_queries


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, None, NAN, 2.0, 0.0, 0.0, 3.0], [], None]
    quantized = create_df(spark, "v array<float>", zip(vectors)).select(
        binary_quantize(F.col("v"))
    )
    assert [code for (code,) in quantized.collect()] == [b"\x84\x80", b"", None]


def test_sample_embeddings_match_duckdb(spark, sample_dir):
    actual = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(actual, sample_dir, duckdb_sql.NEAREST_EMBEDDINGS)
