"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Each LSH table buckets fingerprints by one bit mask. For any ``max_distance`` differing bits, at
least one mask excludes them all, so there are no false negatives. Identical fingerprints collapse
to one node, oversized buckets are split recursively on their unused bits, and each bucket emits a
spanning forest instead of all matching pairs.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from enrichlake.llm.batches import Rows, map_rows
from enrichlake.llm.columns import doc_id
from enrichlake.llm.selection import content_hash, keep_one_per_group
from enrichlake.operators.components import connected_components
from enrichlake.operators.joins import null_safe_join
from enrichlake.scratch import materialize

_SEED = 42
_BITS = 64
_HASH_BATCH_SIZE = 2**16
_BUCKET_KEYS = ["mask", "key"]


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle.
        max_distance: maximum Hamming distance between matching fingerprints. Each increment
            doubles the number of LSH tables.
        max_bucket: maximum number of fingerprints per bucket. Does not affect the results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    max_bucket: int = 2048

    def __post_init__(self):
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                f"Buckets cannot be split below {2**self.max_distance} fingerprints"
            )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingles' XXH64s."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Return a covering family of signed bit masks that extend ``base_mask``.

    Each free bit is labelled with a non-zero binary vector of length ``max_distance + 1``. Each
    such vector also defines a mask of the bits whose labels have an odd dot product with it. For
    any ``max_distance`` free bits, some vector is orthogonal to all their labels, so its mask
    excludes those bits.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    bits = [1 << position for position in range(_BITS - 1)] + [-1 << (_BITS - 1)]
    free_bits = [bit for bit in bits if not bit & base_mask]
    labelled_bits = [
        (bit, vectors[index % len(vectors)]) for index, bit in enumerate(free_bits)
    ]
    return [
        base_mask
        | sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as the full fingerprint match graph."""
    max_distance = config.max_distance

    def generate_edges(buckets: Rows) -> Rows:
        for (members,) in buckets:
            yield from _spanning_edges(
                np.array(sorted(members), np.int64), max_distance
            )

    buckets = (
        _build_bounded_buckets(fingerprints.select("fingerprint").distinct(), config)
        .repartition(*_BUCKET_KEYS)
        .groupBy(*_BUCKET_KEYS)
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    return map_rows(
        buckets.select("members"), generate_edges, "a bigint, b bigint"
    ).distinct()


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group (``doc_id``, ``text``) rows into connected components of similar fingerprints.

    Returns one row per input row: ``doc_id``, the ``fingerprint`` as 16 hex digits and
    ``component_id``, the group's smallest id.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with too few words forms
    a single shingle. Null, empty and blank texts have fingerprint zero and are matched like any
    other. Long texts are not truncated. ``component_id`` is null only if every id in the group is
    null, and duplicate rows get identical results. Empty input returns an empty DataFrame.
    """
    members = _group_members(docs, config)
    groups = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), _BITS // 4, "0")
    return null_safe_join(members, groups, ["group"]).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group, choosing the smallest id."""
    return keep_one_per_group(docs, _group_members(docs, config), largest_id=False)


def _group_members(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    shingle_words = config.shingle_words

    def fingerprint_rows(rows: Rows) -> Rows:
        for *key, text in rows:
            yield *key, compute_fingerprint(text or b"", shingle_words)

    texts = docs.select(doc_id(), content_hash(), F.col("text").cast("binary"))
    schema = "doc_id bigint, content bigint, fingerprint bigint"
    fingerprints = materialize(
        map_rows(texts, fingerprint_rows, schema), "fingerprints"
    )
    edges = materialize(link_fingerprints(fingerprints, config), "links")
    components = connected_components(edges).toDF("fingerprint", "component")
    members = fingerprints.join(components, "fingerprint", "left")
    return members.withColumn("group", F.coalesce("component", "fingerprint"))


def _build_bounded_buckets(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Assign fingerprints to LSH buckets, repeatedly splitting any larger than ``max_bucket``.

    Each iteration halves the bits in which a bucket's members can differ, so few are needed.
    """
    pending = fingerprints.withColumn("mask", F.lit(0))
    masks = [0]
    completed = []
    while True:
        entries = _apply_masks(pending, masks, config.max_distance)
        sizes = entries.groupBy(*_BUCKET_KEYS).count()
        oversized = materialize(
            sizes.where(F.col("count") > config.max_bucket), "crowded-buckets"
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, completed, entries)
        completed.append(entries.join(oversized, _BUCKET_KEYS, "left_anti"))
        pending = materialize(
            entries.join(oversized, _BUCKET_KEYS, "left_semi"), "crowded"
        )


def _apply_masks(
    entries: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    masks_json = json.dumps(
        {mask: covering_masks(max_distance, mask) for mask in masks}
    )
    child_masks = F.from_json(F.lit(masks_json), "map<string, array<bigint>>")
    exploded = entries.withColumn(
        "mask", F.explode(child_masks[F.col("mask").cast("string")])
    )
    key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return exploded.select("mask", key.alias("key"), "fingerprint")


def _spanning_edges(
    unvisited: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            differing_bits = (unvisited ^ frontier.pop()).view(np.uint64)
            is_neighbour = np.bitwise_count(differing_bits) <= max_distance
            neighbours = unvisited[is_neighbour].tolist()
            unvisited = unvisited[~is_neighbour]
            frontier += neighbours
            yield from zip(repeat(root), neighbours)
