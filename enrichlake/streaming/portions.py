"""Limit the number of messages per batch for sources that only support a file limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.operators.joins import null_safe_join, join_summary
from enrichlake.operators.ordered import OrderedGroups, Scan, sum_aggregate
from enrichlake.scratch import materialize
from enrichlake.sources import files
from enrichlake.streaming.runner import BatchWriter

OFFSETS_PER_BLOCK = 4096

_BLOCK_KEYS = ("msg_partition", "_block")


def make_chunked_writer(
    write: BatchWriter, limit: int | None, state_dir: str
) -> BatchWriter:
    """Return a writer that passes each batch to ``write`` in chunks of at most ``limit`` messages.

    Chunk IDs start at 0 and are consecutive across batches. Chunks follow offset order within each
    partition. Keep ``state_dir`` with the query's checkpoint: each batch is staged there before
    its first chunk is written, so a retry resumes with the same chunks.
    """
    if limit is not None and limit < 1:
        raise ValueError("A batch must be allowed at least one message")

    def write_chunks(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_dir = f"{state_dir}/{batch_id}"
        was_limited = files.exists(spark, state_dir)
        if was_limited != bool(limit) and (was_limited or batch_id):
            raise ValueError(
                "Setting or lifting the limit in messages needs a new checkpoint"
            )
        if limit is None:
            write(batch, batch_id)
            return
        first_chunk_id = (
            int(files.read_text(spark, f"{state_dir}/{batch_id - 1}/end"))
            if batch_id
            else 0
        )
        if not files.exists(spark, f"{batch_dir}/end"):
            # Source files may be deleted at any time, so read them only once.
            batch.write.mode("overwrite").parquet(f"{batch_dir}/whole")
            staged_batch = spark.read.schema(batch.schema).parquet(f"{batch_dir}/whole")
            chunks = _assign_chunks(staged_batch, limit, first_chunk_id)
            chunks.write.mode("overwrite").partitionBy("portion").parquet(
                f"{batch_dir}/portions"
            )
            n_chunks = len(files.list_names(spark, f"{batch_dir}/portions"))
            files.write_text(spark, f"{batch_dir}/end", str(first_chunk_id + n_chunks))
        for chunk_id in range(
            first_chunk_id, int(files.read_text(spark, f"{batch_dir}/end"))
        ):
            if not files.exists(spark, f"{batch_dir}/done-{chunk_id}"):
                path = f"{batch_dir}/portions/portion={chunk_id}"
                write(spark.read.schema(batch.schema).parquet(path), chunk_id)
                files.write_text(spark, f"{batch_dir}/done-{chunk_id}", "")

    return write_chunks


def _assign_chunks(messages: DataFrame, limit: int, first_chunk_id: int) -> DataFrame:
    """Add the chunk ID as ``portion`` and repartition to one task per chunk, or more if large.

    Offset blocks are assigned to chunks whole. Only blocks that span a chunk boundary are sorted.
    """
    with_block = messages.withColumn(
        "_block", F.expr(f"msg_offset div {OFFSETS_PER_BLOCK}")
    )
    blocks = materialize(
        with_block.groupBy(*_BLOCK_KEYS).agg(F.count("*").alias("_size")), "blocks"
    )
    with_block_rank = join_summary(with_block, _with_rank(blocks), _BLOCK_KEYS)
    spans_chunks = F.col("_rank") % limit + F.col("_size") > limit
    rank_in_block = (
        F.rank().over(Window.partitionBy(*_BLOCK_KEYS).orderBy("msg_offset")) - 1
    )
    boundary_rows = with_block_rank.where(spans_chunks).withColumn(
        "_rank", F.col("_rank") + rank_in_block
    )
    ranked = with_block_rank.where(~spans_chunks).unionByName(boundary_rows)

    n_messages = blocks.agg(F.sum("_size")).first()[0] or 0
    rows_per_task = min(limit, settings.max_group_rows(messages.sparkSession))
    partition_id = F.expr(f"_rank div {rows_per_task}").cast("int")
    repartitioned = ranked.repartitionById(
        n_messages // rows_per_task + 1, partition_id
    )
    chunk_id = F.expr(f"_rank div {limit}") + first_chunk_id
    return repartitioned.select(*messages.columns, chunk_id.alias("portion"))


def _with_rank(blocks: DataFrame) -> DataFrame:
    """Add ``_rank``, the number of messages in all preceding blocks and partitions."""
    prefix_sum = Scan(
        F.col("_block"), before={"_rank": sum_aggregate(F.col("_size"))}, unique=True
    )
    ranked = OrderedGroups.of(blocks, ["msg_partition"]).scan(prefix_sum).rows()
    partition_sizes = blocks.groupBy("msg_partition").agg(F.sum("_size").alias("_size"))
    start_rank = F.sum("_size").over(Window.orderBy("msg_partition")) - F.col("_size")
    partition_starts = partition_sizes.select(
        "msg_partition", start_rank.alias("_start")
    )
    joined = null_safe_join(ranked, partition_starts, ["msg_partition"])
    return joined.select(
        *blocks.columns, (F.col("_start") + F.col("_rank")).alias("_rank")
    )
