"""Rate-limited processing of the input topic's backlog, with a ledger of every message."""

import math
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.schemas import (
    BIOS,
    MESSAGE_COLUMNS,
    MESSAGE_ID,
    RESULT_MESSAGES,
    select_columns,
)
from enrichlake.scratch import cached, new_scratch_path, temporary_folder
from enrichlake.sources.batch_log import BATCH_ID, BatchLog, ParquetLog
from enrichlake.sources.tables import read_table
from enrichlake.sources.topics import Topic, open_archived_topic
from enrichlake.streaming.enrichment import (
    stream_enriched_totals,
    make_running_averages_writer,
)
from enrichlake.streaming.portions import make_chunked_writer
from enrichlake.streaming.runner import BatchWriter, Runner
from enrichlake.streaming.sinks import SnapshotSink

LEDGER_COLUMNS = {**select_columns(MESSAGE_COLUMNS, *MESSAGE_ID), "n_pairs": "bigint"}


def process_backlog(
    topic: Topic,
    bios: DataFrame,
    write: BatchWriter,
    ledger: BatchLog,
    messages_per_batch: int,
    checkpoint: str | None = None,
) -> None:
    """Enrich all pending messages in size-limited batches, and ``write`` a snapshot after each.

    ``ledger`` records every message with its batch id and its number of joined pairs. Without a
    ``checkpoint``, processing starts at the earliest message and uses a temporary checkpoint.
    """
    spark = bios.sparkSession
    with (
        nullcontext(checkpoint) if checkpoint else temporary_folder(spark, "checkpoint")
    ) as checkpoint_dir:
        update_averages = make_running_averages_writer(
            spark, f"{checkpoint_dir}/totals", write
        )

        def update_ledger_and_averages(totals: DataFrame, batch_id: int) -> None:
            with cached(totals):
                n_pairs = F.coalesce(F.sum("n_pairs"), F.lit(0)).alias("n_pairs")
                ledger.write(totals.groupBy(*MESSAGE_ID).agg(n_pairs), batch_id)
                update_averages(totals.where(F.col("n_pairs").isNotNull()), batch_id)

        joined = replace(stream_enriched_totals(topic, bios), how="left")
        enrich_batch = joined.joining(update_ledger_and_averages)
        chunked_writer = make_chunked_writer(
            enrich_batch, messages_per_batch, f"{checkpoint_dir}/taken"
        )
        Runner(checkpoint_dir).on_rows(
            joined.stream.drop("msg_time"), chunked_writer
        ).awaitTermination()


def enrichment_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich about a tenth of the input topic per batch and return each message's batch number."""
    # Archive files are not necessarily in offset order, so read them all in a single trigger.
    topic = replace(
        open_archived_topic(spark, data_dir, RESULT_MESSAGES), files_per_batch=None
    )
    sink = SnapshotSink.under(spark, new_scratch_path(spark, "snapshots"))
    ledger = ParquetLog(spark, new_scratch_path(spark, "ledger"), LEDGER_COLUMNS)
    batch_size = max(math.ceil(topic.read().count() / 10), 5)
    process_backlog(
        topic, read_table(spark, data_dir, BIOS), sink.write, ledger, batch_size
    )
    return ledger.read().select(
        *MESSAGE_ID, F.col(BATCH_ID).alias("batch_no"), "n_pairs"
    )
