"""Tests SimHash fingerprints and clusters against brute force, and the mask coverage guarantee."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from enrichlake.llm import queries
from enrichlake.llm.simhash import (
    SimHashConfig,
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    collect_without_conflicting_columns,
)
from tests.support import assert_rows, create_df, run_sql

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in zip(*hashes)
    )
    return int("".join(majority_bits) or "0", 2)


def find_near_duplicate_pairs(fingerprints) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= 3]


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_deduplicate(rows) -> list[tuple]:
    hashed_docs = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    fingerprints = [fingerprint for _, fingerprint in hashed_docs]
    components = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in hashed_docs
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    other_id
                    for other_id, other in docs_with_id
                    if other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_docs
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_at_least_one_mask_excludes_differing_bits_at_every_depth(max_distance):
    fixed_mask = 0
    for _ in range(4):
        masks = covering_masks(max_distance, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        for diff_mask in map(sum, combinations(free_bits, max_distance)):
            assert any(not mask & diff_mask for mask in masks)
        assert all(mask & fixed_mask == fixed_mask for mask in masks)
        fixed_mask = masks[-1]


@pytest.mark.parametrize(
    "max_bucket", [2048, 60], ids=["roomy buckets", "crowded buckets"]
)
def test_connected_components_match_brute_force(spark, max_bucket):
    rng, fingerprints = random.Random(1), set()
    for cluster_size in (300, 40, 5, 1):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    edges = link_fingerprints(
        fingerprints_df, SimHashConfig(max_bucket=max_bucket)
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_edge_case_rows_match_brute_force(spark):
    assert_rows(
        find_near_duplicates(create_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        brute_force_deduplicate(EDGE_CASE_DOCUMENTS),
    )


def test_keeps_one_row_with_smallest_id_per_cluster(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    id_counts = Counter(
        doc_id
        for doc_id, _, _ in collect_without_conflicting_columns(
            drop_near_duplicates(docs_df), docs_df
        )
    )
    assert id_counts == Counter([1, 4, 5, 6, None, 7, -(2**63), 2**63 - 1])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, sample_dir):
    _, rows = run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    assert_rows(
        queries.near_duplicates(spark, sample_dir), brute_force_deduplicate(rows)
    )
