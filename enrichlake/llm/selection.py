"""Apply keep, drop and replicate decisions, computed on narrow rows, to the full documents.

Ids may be null or duplicated, so rows are keyed by ``doc_id`` and a ``content`` hash. Rows with
the same key are interchangeable, and a decision specifies how many of them to return.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlake.llm.columns import doc_id
from enrichlake.operators.joins import fits_broadcast, null_safe_join
from enrichlake.scratch import materialize

ROW_KEY = ["doc_id", "content"]

_COPIES_PER_BLOCK = 1000


def content_hash(*extra_cols: str) -> Column:
    """Return the ``content`` hash of the text and any extra columns that affect the decision."""
    return F.xxhash64("text", *extra_cols).alias("content")


def keep_one_per_group(
    docs: DataFrame, members: DataFrame, largest_id: bool
) -> DataFrame:
    """Deduplicate ``docs`` by the ``group`` in ``members``, which has one row per input row.

    Keeps the row with the largest id if ``largest_id`` is set, otherwise the smallest. Null ids
    rank last in both cases.
    """
    row_key = F.struct(*ROW_KEY)
    priority = F.struct(
        F.col("doc_id") if largest_id else F.bitwise_not("doc_id"), "content"
    )
    survivors = (
        members.groupBy("group")
        .agg(
            F.max_by(row_key, priority).alias("survivor"),
            F.count("*").alias("n_members"),
        )
        .where(F.col("n_members") > 1)
    )
    is_survivor = row_key.eqNullSafe(F.col("survivor")).cast("bigint")
    decisions = (
        null_safe_join(members, survivors, ["group"])
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("n_rows"), F.max(is_survivor).alias("n_wanted"))
    )
    return apply_decisions(docs, content_hash(), decisions)


def apply_decisions(
    docs: DataFrame, hash_col: Column, decisions: DataFrame
) -> DataFrame:
    """Resample each key from ``n_rows`` to ``n_wanted`` rows; keys with no decision pass through.

    No text is shuffled if the decisions that change a row count are small enough to broadcast.
    """
    changes = materialize(
        decisions.where(F.col("n_wanted") != F.col("n_rows")), "decisions"
    )
    if fits_broadcast(changes):
        changes = F.broadcast(changes)
    keyed_docs = docs.select(doc_id(), hash_col, F.struct("*").alias("row"))
    copies_per_row = F.coalesce(F.expr("n_wanted div n_rows"), F.lit(1))
    base_rows = _replicate_rows(
        null_safe_join(keyed_docs, changes, ROW_KEY, "left"), copies_per_row
    )

    remainders = changes.withColumn("n_left", F.col("n_wanted") % F.col("n_rows"))
    remainders = remainders.where(F.col("n_left") > 0)
    if remainders.isEmpty():
        return base_rows
    blocks = (
        null_safe_join(keyed_docs, remainders, ROW_KEY)
        .groupBy(*ROW_KEY, "n_left")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
        .withColumn(
            "n_left",
            F.explode(F.sequence("n_left", F.lit(1), F.lit(-_COPIES_PER_BLOCK))),
        )
        .repartition(*ROW_KEY, "n_left")
    )
    return base_rows.union(
        _replicate_rows(blocks, F.least("n_left", F.lit(_COPIES_PER_BLOCK)))
    )


def _replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    copies = F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
    return df.select("row", copies).select("row.*")
