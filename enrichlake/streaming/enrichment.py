"""The main streaming job: join result messages with bios and maintain running averages per group."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake.functions.values import as_double
from enrichlake.operators.averages import (
    STREAM_RULES,
    PairAverages,
    with_processing_time,
)
from enrichlake.operators.cleaning import all_numeric
from enrichlake.operators.messages import MessageParser, decode, parse
from enrichlake.plans.enrichment import create_results_topic
from enrichlake.schemas import (
    AVERAGE_COLUMNS,
    BIOS,
    GROUP_COLUMNS,
    MEASURES,
    MESSAGE_ID,
    MESSAGE_ORDER,
    RESULT_MESSAGES,
)
from enrichlake.scratch import cached, new_scratch_path
from enrichlake.sources import files
from enrichlake.sources.averages_table import AveragesTable
from enrichlake.sources.batch_log import ParquetLog
from enrichlake.sources.tables import read_table, read_tables
from enrichlake.sources.topics import Topic, open_archived_topic
from enrichlake.streaming.joined import JoinedStream
from enrichlake.streaming.portions import make_chunked_writer
from enrichlake.streaming.replay import YearlyReplay
from enrichlake.streaming.runner import BatchWriter, Runner
from enrichlake.streaming.sinks import SNAPSHOT_COLUMNS, SnapshotSink, snapshot_columns


def stream_enriched_totals(
    topic: Topic,
    bios: DataFrame,
    rules: PairAverages = STREAM_RULES,
    read: MessageParser = parse,
) -> JoinedStream:
    """Join each streamed message with the pre-aggregated totals of its athlete's valid bios."""
    return JoinedStream(
        _stream_facts(topic, rules, read), rules.profiles(bios), rules.key
    )


def enriched_results(topic: Topic, bios: DataFrame) -> JoinedStream:
    """Stream one row per message and matching valid bio, with the measures cast to double."""
    valid_bios = bios.where(all_numeric()).select(
        "athlete_id",
        "sex",
        "country_noc",
        *(as_double(F.col(m)).alias(m) for m in MEASURES),
    )
    return JoinedStream(
        _stream_facts(topic, STREAM_RULES, parse),
        valid_bios,
        finish=lambda joined: joined.select(
            *MESSAGE_ID, "athlete_id", *GROUP_COLUMNS, *MEASURES
        ),
    )


def make_running_averages_writer(
    spark: SparkSession,
    state_dir: str,
    write: BatchWriter,
    rules: PairAverages = STREAM_RULES,
) -> BatchWriter:
    """Return a batch writer that updates the running totals and passes a full snapshot to ``write``.

    Totals are saved in ``state_dir`` after each batch, so a retried batch gives the same snapshot.
    """
    totals_log = ParquetLog(
        spark, state_dir, {**snapshot_columns(rules), **rules.total_columns}
    )

    def update_averages(batch_totals: DataFrame, batch_id: int) -> None:
        commit_marker = f"{totals_log.folder_of(batch_id)}/_counted"
        if not files.exists(spark, commit_marker):
            running_totals = rules.add_up(
                batch_totals, totals_log.read_batch(batch_id - 1)
            )
            totals_log.write(
                with_processing_time(rules.with_means(running_totals)), batch_id
            )
            files.write_text(spark, commit_marker, "")
        write(
            totals_log.read_batch(batch_id).select(*snapshot_columns(rules)), batch_id
        )

    return update_averages


def start_enrichment(
    topic: Topic,
    bios: DataFrame,
    write: BatchWriter,
    runner: Runner,
    rules: PairAverages = STREAM_RULES,
    read: MessageParser = parse,
    messages_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain running averages under the checkpoint and ``write`` a full snapshot after each batch.

    Messages are joined with the bios as of query start; use `start_refreshing_enrichment` if the
    bios change. ``rules`` defines the join key, grouping columns and measures. ``read`` is either
    `parse`, which strips escapes, or `decode`, which decodes them. ``messages_per_batch`` applies
    regardless of the topic's file sizes. Its value may change between runs, but the limit cannot
    be added or removed.
    """
    joined = stream_enriched_totals(topic, bios, rules, read)
    update_averages = make_running_averages_writer(
        bios.sparkSession, f"{runner.checkpoint}/totals", write, rules
    )
    enrich_batch = joined.joining(update_averages)
    chunked_writer = make_chunked_writer(
        enrich_batch, messages_per_batch, f"{runner.checkpoint}/taken"
    )
    return runner.on_rows(joined.stream, chunked_writer)


def start_refreshing_enrichment(
    topic: Topic,
    read_bios: Callable[[], DataFrame],
    write: BatchWriter,
    runner: Runner,
    rules: PairAverages = STREAM_RULES,
    read: MessageParser = parse,
    messages_per_batch: int | None = None,
) -> StreamingQuery:
    """Variant of `start_enrichment` for a bio table that is rewritten while the stream runs.

    Each batch reloads the bios with ``read_bios`` and plans the join for their current size.
    Earlier messages keep the values they were joined with. The running totals are stored in a
    table alongside the checkpoint.
    """
    results = _stream_facts(topic, rules, read)
    averages = AveragesTable(results.sparkSession, f"{runner.checkpoint}/totals", rules)

    def update_averages(batch: DataFrame, batch_id: int) -> None:
        averages.add(batch, read_bios(), batch_id)
        with cached(
            with_processing_time(averages.read()).select(*snapshot_columns(rules))
        ) as snapshot:
            write(snapshot, batch_id)

    chunked_writer = make_chunked_writer(
        update_averages, messages_per_batch, f"{runner.checkpoint}/taken"
    )
    return runner.part("progress").on_rows(results, chunked_writer)


def _stream_facts(topic: Topic, rules: PairAverages, read: MessageParser) -> DataFrame:
    fields = {rules.key: "bigint", **dict.fromkeys(rules.from_facts, "string")}
    return read(topic.stream(), fields).select(*MESSAGE_ORDER, *fields)


def enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the input topic into an output topic and a table, and return the latest snapshot."""
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    sink = SnapshotSink.under(spark, new_scratch_path(spark, "snapshots"))
    bios = read_table(spark, data_dir, BIOS)
    start_enrichment(
        topic, bios, sink.write, Runner.from_start(spark)
    ).awaitTermination()
    return sink.last_in_table().select(*GROUP_COLUMNS, *AVERAGE_COLUMNS)


def enrichment_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment with escapes decoded instead of stripped, excluding non-finite measures."""
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    sink = SnapshotSink.under(spark, new_scratch_path(spark, "snapshots"))
    bios = read_table(spark, data_dir, BIOS)
    runner = Runner.from_start(spark)
    rules = replace(STREAM_RULES, finite=True)
    start_enrichment(topic, bios, sink.write, runner, rules, decode).awaitTermination()
    return sink.last_in_table().select(*GROUP_COLUMNS, "n_pairs", *AVERAGE_COLUMNS)


def publish_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results table to a topic, enrich it and read the averages from the output topic."""
    topic = create_results_topic(spark, data_dir)
    bios = read_table(spark, data_dir, BIOS)
    sink = SnapshotSink.under(spark, new_scratch_path(spark, "snapshots"))
    start_enrichment(
        topic, bios, sink.write, Runner.from_start(spark)
    ).awaitTermination()
    return sink.last_in_topic().select(*GROUP_COLUMNS, *AVERAGE_COLUMNS)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input topic one year per batch and return the running averages after each year."""
    messages, bios = read_tables(spark, data_dir, RESULT_MESSAGES, BIOS)
    replay = YearlyReplay(messages)
    runner = Runner.from_start(spark)
    columns = {"batch_year": "int", **SNAPSHOT_COLUMNS}
    history = ParquetLog(spark, new_scratch_path(spark, "snapshots"), columns)

    def append_snapshot(snapshot: DataFrame, batch_id: int) -> None:
        history.write(
            snapshot.withColumn("batch_year", F.lit(replay.years[batch_id])), batch_id
        )

    replay.run(lambda topic: start_enrichment(topic, bios, append_snapshot, runner))
    return history.read().select(
        "batch_year", *GROUP_COLUMNS, "n_pairs", *AVERAGE_COLUMNS
    )


def stream_enriched_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each result message to a table with its athlete's sex, country, height and weight."""
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    return enriched_results(topic, read_table(spark, data_dir, BIOS)).drain("enriched")
