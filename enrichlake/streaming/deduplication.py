"""Streaming deduplication that counts each result once, no matter how late duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake.operators.averages import STREAM_RULES
from enrichlake.operators.messages import parse_results
from enrichlake.schemas import AVERAGE_COLUMNS, BIOS, GROUP_COLUMNS, RESULT_MESSAGES
from enrichlake.scratch import new_scratch_path
from enrichlake.sources.averages_table import AveragesTable
from enrichlake.sources.tables import read_table
from enrichlake.sources.topics import Topic, open_archived_topic
from enrichlake.streaming.runner import BatchWriter, Runner


def start_deduplicated_stream(
    stream: DataFrame, write: BatchWriter, runner: Runner
) -> StreamingQuery:
    """Pass each distinct row of a stream to ``write`` once, in the batch where it first appears.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an
    aggregation combines them before the shuffle. A row is new if its first and last batch
    timestamps are equal. Duplicates can arrive at any time, so the state store keeps every
    distinct row on disk.
    """
    flagged_rows = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )
    new_rows = flagged_rows.where("_is_new").drop("_is_new")
    return runner.on_groups(new_rows, write, "update", large_state=True)


class DeduplicatedAverages:
    """Running averages over messages deduplicated by contest, athlete, sport and medal."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AveragesTable(spark, path, STREAM_RULES)

    def start(self, topic: Topic, bios: DataFrame, runner: Runner) -> StreamingQuery:
        """Start consuming an input topic."""

        def update_averages(new_results: DataFrame, batch_id: int) -> None:
            self.table.add(new_results, bios, batch_id)

        dedup_keys = ("result_id", "athlete_id", "sport", "medal")
        results = parse_results(topic.stream(), *dedup_keys).select(*dedup_keys)
        return start_deduplicated_stream(
            results.dropna(subset="athlete_id"), update_averages, runner
        )

    def read(self) -> DataFrame:
        """Return the current averages."""
        return self.table.read().select(*GROUP_COLUMNS, "n_pairs", *AVERAGE_COLUMNS)


def stream_avg_stats_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running averages that ignore redelivered messages and republished results."""
    averages = DeduplicatedAverages(spark, new_scratch_path(spark, "averages"))
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    bios = read_table(spark, data_dir, BIOS)
    averages.start(topic, bios, Runner.from_start(spark)).awaitTermination()
    return averages.read()
