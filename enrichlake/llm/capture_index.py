"""A two-level index that maps URLs to the locations of their captures in web archives.

Captures are sorted by a key that starts with the reversed host, so a site's pages are contiguous,
and entries are stored in compressed blocks. A sparse block index has one line per block. A lookup
binary searches the block index, reads the block by byte range, and binary searches within it. The
block index is split into one part per write task, so it never has to be loaded in full.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.llm.batches import Rows, map_rows
from enrichlake.llm.columns import url_host, url_path, url_port
from enrichlake.llm.gzip_members import read_members, write_members

_LOCATION_SCHEMA = "filename string, offset bigint, length bigint"
_EXTENT_SCHEMA = f"{_LOCATION_SCHEMA}, first_key string, last_key string"
_FIRST_KEY = itemgetter(3)
_LAST_KEY = itemgetter(4)
_MAX_KEY_CHAR = chr(0x10FFFF)


def target_uri(url: Column) -> Column:
    """Escape a URL for use in a header or index line; return ``about:blank`` if null or empty."""
    escaped = F.regexp_replace(F.make_valid_utf8(url), r"[\x00-\x20\x7F]", "%20")
    return F.when(url != "", escaped).otherwise("about:blank")


def url_key(url: Column) -> Column:
    """The sort key: ``https://www.example.org/a?z=1&b=2#top`` gives ``org,example)/a?b=2&z=1``."""
    uri = target_uri(url)
    return F.concat(_reversed_host(uri), url_port(uri), F.lit(")"), url_path(uri))


def url_ranges(urls_df: DataFrame) -> DataFrame:
    """Return the key ranges that match the captures of each ``url``."""
    keys_df = urls_df.select(url_key(F.col("url")).alias("low"))
    return keys_df.withColumn("high", F.col("low"))


def domain_ranges(domains_df: DataFrame) -> DataFrame:
    """Return the key ranges matching all captures of each ``domain``, on any port or subdomain."""
    host = _reversed_host(F.col("domain"))
    prefixes = F.array(*(F.concat(host, F.lit(delimiter)) for delimiter in "),:"))
    lower_bounds_df = domains_df.select(F.explode(prefixes).alias("low"))
    return lower_bounds_df.withColumn("high", F.concat("low", F.lit(_MAX_KEY_CHAR)))


def write_index(entries_df: DataFrame, index_uri: str, lines_per_block: int) -> None:
    """Index single-line ``key`` and ``value`` strings in a new directory at ``index_uri``.

    Equal keys are sorted by value, so a URL with many captures is spread across blocks and tasks.
    """

    def write_partition(rows: Rows) -> Rows:
        blocks = (
            (_encode_lines(map(" ".join, block)), block[0][0], block[-1][0])
            for block in batched(rows, lines_per_block)
        )
        block_index = list(write_members(index_uri, ".cdx.gz", blocks))
        if block_index:
            lines = _encode_lines(map(json.dumps, block_index))
            part = lines, _FIRST_KEY(block_index[0]), _LAST_KEY(block_index[-1])
            yield from write_members(index_uri, ".idx.gz", [part])

    sorted_df = entries_df.repartitionByRange("key", "value").sortWithinPartitions(
        "key", "value"
    )
    parts_df = map_rows(
        sorted_df.select("key", "value"), write_partition, _EXTENT_SCHEMA
    )
    parts_df.repartition(1).write.parquet(_parts_path(index_uri))


def search_index(ranges_df: DataFrame, index_uri: str) -> DataFrame:
    """Return the ``key`` and ``value`` of the entries in each distinct ``low`` to ``high`` range.

    Ranges are sorted first, so each task reads few parts of the block index, and each required
    block is read only once.
    """
    spark = ranges_df.sparkSession
    part_rows = (
        spark.read.schema(_EXTENT_SCHEMA).parquet(_parts_path(index_uri)).collect()
    )
    parts = sorted(map(tuple, part_rows), key=itemgetter(3, 4))

    def find_blocks(rows: Rows) -> Rows:
        @lru_cache(maxsize=4)
        def load_block_index(part: tuple) -> list[list]:
            return [json.loads(line) for line in _read_lines(index_uri, part[:3])]

        for low, high in rows:
            for part in _find_overlapping_extents(parts, low, high):
                for block in _find_overlapping_extents(
                    load_block_index(part), low, high
                ):
                    yield *block[:3], low, high

    def read_blocks(rows: Rows) -> Rows:
        for location, lookups in groupby(rows, itemgetter(0, 1, 2)):
            entries = [
                tuple(line.split(" ", 1)) for line in _read_lines(index_uri, location)
            ]
            keys = [key for key, _ in entries]
            for *_, low, high in lookups:
                yield from entries[bisect_left(keys, low) : bisect_right(keys, high)]

    distinct_ranges_df = ranges_df.select("low", "high").dropna().distinct()
    sorted_df = distinct_ranges_df.repartitionByRange("low").sortWithinPartitions("low")
    block_lookups_df = (
        map_rows(sorted_df, find_blocks, f"{_LOCATION_SCHEMA}, low string, high string")
        .repartition(settings.parallelism(spark), "filename", "offset")
        .sortWithinPartitions("filename", "offset")
    )
    return map_rows(block_lookups_df, read_blocks, "key string, value string")


def _find_overlapping_extents(
    extents: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    start = bisect_left(extents, low, key=_LAST_KEY)
    return extents[start : bisect_right(extents, high, key=_FIRST_KEY)]


def _encode_lines(lines: Iterable[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def _read_lines(index_uri: str, location: Sequence) -> list[str]:
    [(content,)] = read_members(index_uri, [location])
    return content.decode().split("\n")[:-1]


def _parts_path(index_uri: str) -> str:
    return f"{unquote(index_uri)}/parts"


def _reversed_host(url: Column) -> Column:
    return F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
