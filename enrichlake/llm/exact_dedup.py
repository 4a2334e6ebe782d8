"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Each text is split into chunks at content-defined boundaries. Chunks are deduplicated on their full
content, which is the only step that shuffles text, and the distinct chunks are checked for id
collisions. Each text is then represented by its recipe, the ordered list of its chunk ids, and
two texts are equal if and only if their recipes are equal.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlake.llm.columns import ascii_lower, doc_id
from enrichlake.llm.selection import content_hash, keep_one_per_group
from enrichlake.operators.joins import null_safe_join
from enrichlake.scratch import materialize

_DIGEST_BYTES = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk boundaries and chunk ids. They do not affect deduplication results.

    Attributes:
        min_chars: number of characters to consume before searching for a chunk boundary.
        reach: maximum characters to scan for a line end, falling back to a sentence end.
        id_bytes: length of the SHA-256 prefix used as the chunk id; increased on collision.
    """

    min_chars: int = 512
    reach: int = 3584
    id_bytes: int = 16

    def cut(self, text: Column) -> Column:
        """Split text into ordered chunks. Boundaries resynchronize shortly after an edit."""
        line_end = rf"[^\n]{{0,{self.reach}}}+(?:\n|\z)"
        sentence_end = rf"[^.!?]{{0,{self.reach}}}+[.!?]?"
        chunk_pattern = rf"(?s).{{1,{self.min_chars}}}+(?:{line_end}|{sentence_end})"
        return F.regexp_extract_all(text, F.lit(chunk_pattern), 0)


def compute_chunk_recipes(
    docs_df: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Compute each row's ``recipe``: its normalized text's collision-free chunk ids, joined."""
    normalized_text = ascii_lower(F.coalesce("text", F.lit("")))
    texts_df = docs_df.select(doc_id(), content_hash(), normalized_text.alias("text"))
    chunks = config.cut(F.col("text"))
    distinct_chunks_df = texts_df.select(F.explode(chunks).alias("chunk")).distinct()
    id_bytes = find_collision_free_id_bytes(distinct_chunks_df, config.id_bytes)
    chunk_ids = F.transform(chunks, lambda chunk: _chunk_id(chunk, id_bytes))
    recipes_df = texts_df.select(
        "doc_id",
        "content",
        F.sha2("text", 256).alias("text_sha256"),
        F.unhex(F.array_join(chunk_ids, "")).alias("recipe"),
    )
    return materialize(recipes_df, "recipes")


def find_collision_free_id_bytes(distinct_chunks_df: DataFrame, id_bytes: int) -> int:
    """Double ``id_bytes`` until no two distinct chunks share an id, and return that length."""
    while True:
        counts_df = distinct_chunks_df.groupBy(
            F.unhex(_chunk_id(F.col("chunk"), id_bytes))
        ).count()
        if counts_df.where(F.col("count") > 1).isEmpty():
            return id_bytes
        if id_bytes >= _DIGEST_BYTES:
            raise RuntimeError("Two different chunks have the same SHA-256")
        id_bytes *= 2


def find_exact_duplicates(
    docs_df: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group ``doc_id``, ``text`` rows whose texts are equal after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id),
    ``group_size``, ``kept`` and the ``text_sha256`` of the normalized text.

    Null and empty texts form one group. Texts are compared in full, regardless of length. A null
    id is kept only if its group has no other ids. Duplicate rows are each counted, and every row
    whose id equals its group's ``keep_id`` is marked as kept. Empty input returns no rows.
    """
    recipes_df = compute_chunk_recipes(docs_df, config)
    groups_df = recipes_df.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups_df = groups_df.where(F.col("group_size") > 1)
    keep_id = F.coalesce("keep_id", "doc_id")
    return null_safe_join(recipes_df, duplicate_groups_df, ["recipe"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `find_exact_duplicates` group."""
    members_df = compute_chunk_recipes(docs_df, config).withColumnRenamed(
        "recipe", "group"
    )
    return keep_one_per_group(docs_df, members_df, largest_id=True)


def _chunk_id(chunk: Column, id_bytes: int) -> Column:
    return F.substring(F.sha2(chunk, 256), 1, 2 * id_bytes)
