"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., CVPR 2012).

Codes are split into segments, with one hash table per segment. A search probes the tables
round-robin at an increasing radius. Any code not found by step ``s`` differs from the query in more
than ``s`` bits, so the search can safely stop once its k-th smallest distance is at most ``s``.

Codes are hash-partitioned into shards and queries into blocks, both of bounded size. For each tile
(a shard-block pair), a task indexes the shard and runs the block's queries against it. The results
are then merged across shards.
"""

from collections.abc import Sequence
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.scratch import materialize

_TILE_KEYS = ["shard", "block"]
_MAX_SEGMENT_BITS = 24
_WAVES = 16


def binary_quantize(vector: Column) -> Column:
    """Encode each component as a bit (1 if positive), padded to whole bytes. Null stays null."""

    def to_bit(component: Column) -> Column:
        return F.when((component > 0) & ~F.isnan(component), "1").otherwise("0")

    def to_hex(bits: Column) -> Column:
        return F.lpad(F.conv(F.rpad(bits, 8, "0"), 2, 16), 2, "0")

    octets = F.regexp_extract_all(
        F.array_join(F.transform(vector, to_bit), ""), F.lit(".{1,8}"), 0
    )
    return F.unhex(F.array_join(F.transform(octets, to_hex), ""))


class MultiIndex:
    """Multi-index hash tables over a byte matrix with one code per row."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        n_codes, n_bits = len(codes), 8 * codes.shape[1]
        # Segments of log2(n) bits give about one code per bucket.
        n_segments = ceil(n_bits / min(n_codes.bit_length(), _MAX_SEGMENT_BITS))
        self.segments = np.array_split(np.arange(n_bits), n_segments)
        self.tables = []
        for segment, keys in zip(self.segments, self._keys(codes)):
            sizes = np.bincount(keys, minlength=2 ** len(segment))
            self.tables.append((np.argsort(keys), np.cumsum(sizes), sizes))
        self.flips = {}

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return distances and row indices of each query's ``k`` nearest codes.

        Ties are broken by the lower row index.
        """
        k = min(k, len(self.codes))
        neighbours = [
            self._nearest(*query, k) for query in zip(queries, self._keys(queries).T)
        ]
        return np.divmod(np.array(neighbours), len(self.codes))

    def _nearest(self, query: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
        n_codes = len(self.codes)
        best = np.empty(0, np.int64)
        for step in count():
            radius, table_idx = divmod(step, len(self.tables))
            rows = self._probe(table_idx, keys[table_idx], radius)
            if len(rows):
                distances = np.bitwise_count(self.codes[rows] ^ query).sum(
                    axis=1, dtype=np.int64
                )
                packed = distances * n_codes + rows
                best = np.union1d(
                    best, packed[packed < best[-1]] if len(best) == k else packed
                )[:k]
            if len(best) == k and best[-1] // n_codes <= step:
                return best

    def _probe(self, table_idx: int, key: int, radius: int) -> np.ndarray:
        """Return the rows whose segment differs from the key in exactly ``radius`` bits."""
        rows, ends, sizes = self.tables[table_idx]
        cache_key = (len(sizes), radius)
        if cache_key not in self.flips:
            self.flips[cache_key] = np.flatnonzero(
                np.bitwise_count(np.arange(len(sizes))) == radius
            )
        buckets = key ^ self.flips[cache_key]
        n_matches = sizes[buckets]
        offsets = np.repeat(ends[buckets] - np.cumsum(n_matches), n_matches)
        return rows[offsets + np.arange(len(offsets))]

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        keys = np.zeros((len(self.segments), len(codes)), np.int32)
        for key, segment in zip(keys, self.segments):
            for bit in segment.tolist():
                key <<= 1
                key |= codes[:, bit // 8] >> bit % 8 & 1
        return keys


def find_nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 2**20,
    block_rows: int = 2**16,
) -> DataFrame:
    """Find the ``k`` nearest items to each query by Hamming distance.

    Both inputs have ``id`` and ``code`` columns. Returns ``query_id``, ``rank`` (1-based),
    ``item_id`` and ``distance``. Ties are broken by the smaller id, and self-matches are included.
    If there are fewer than ``k`` items, all are returned.

    Rows with a null id or code are dropped, and both inputs are deduplicated. An id with multiple
    codes is treated as multiple items or queries. Shorter codes, including empty ones, are
    zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    items = _materialize_codes(items, "codes")
    queries = _materialize_codes(queries, "queries")
    spark = items.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = max(ceil(queries.count() / block_rows), 1)
    n_shards = max(ceil(items.count() / shard_rows), ceil(n_cores / n_blocks))
    # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
    n_tasks = min(2 * n_shards * n_blocks, _WAVES * settings.parallelism(spark))

    def group_by_tile(
        df: DataFrame, hash_col: str, n_buckets: int, copy_col: str, n_copies: int
    ):
        bucketed = df.withColumn(
            hash_col, F.pmod(F.xxhash64("id", "code"), F.lit(n_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            copy_col, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        return replicated.repartition(n_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard.sort_by("id"), block, k)

    candidates = (
        group_by_tile(items, "shard", n_shards, "block", n_blocks)
        .cogroup(group_by_tile(queries, "block", n_blocks, "shard", n_shards))
        .applyInArrow(
            search_shard, "query_id bigint, code binary, item_id bigint, distance int"
        )
    )
    rank_window = Window.partitionBy("query_id", "code").orderBy("distance", "item_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "item_id", "distance"
    )


def _materialize_codes(df: DataFrame, label: str) -> DataFrame:
    return materialize(
        df.select(F.col("id").cast("bigint"), "code").dropna().distinct(), label
    )


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    distances = rows = np.empty((block.num_rows, 0), np.int64)
    if shard.num_rows and block.num_rows:
        codes = shard["code"].to_pylist()
        queries = block["code"].to_pylist()
        n_bytes = max(1, max(map(len, codes)), max(map(len, queries)))
        distances, rows = MultiIndex(_to_byte_matrix(codes, n_bytes)).search(
            _to_byte_matrix(queries, n_bytes), k
        )
    repeated_queries = block.take(np.repeat(np.arange(block.num_rows), rows.shape[1]))
    return pa.table(
        {
            "query_id": repeated_queries["id"],
            "code": repeated_queries["code"],
            "item_id": shard["id"].take(rows.ravel()),
            "distance": distances.ravel().astype(np.int32),
        }
    )


def _to_byte_matrix(codes: Sequence[bytes], n_bytes: int) -> np.ndarray:
    return np.array(codes, f"S{n_bytes}").view(np.uint8).reshape(-1, n_bytes)
