"""Sinks for writing enrichment snapshots and reading them back."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.operators.averages import STREAM_RULES, PairAverages
from enrichlake.operators.latest import filter_to_max, latest_per_key
from enrichlake.operators.messages import decode, encode
from enrichlake.scratch import materialize
from enrichlake.sources import files
from enrichlake.sources.batch_log import BATCH_ID, BatchLog, ParquetLog
from enrichlake.sources.tables import empty_table
from enrichlake.sources.topics import FolderTopic, Topic
from enrichlake.streaming.runner import BatchWriter, Runner


def snapshot_columns(rules: PairAverages) -> dict[str, str]:
    """Return the snapshot schema for the averages defined by ``rules``."""
    return {
        **dict.fromkeys(rules.groups, "string"),
        "n_pairs": "bigint",
        **{f"avg_{measure}": "double" for measure in rules.measures},
        "timestamp": "timestamp",
    }


SNAPSHOT_COLUMNS = snapshot_columns(STREAM_RULES)


@dataclass(frozen=True)
class SnapshotSink:
    """Writes each snapshot to a topic and then to a table.

    No transaction spans the two writes, so a batch that fails between them is republished to the
    topic. Both therefore include the batch ID: the table stores each batch once, and topic
    consumers deduplicate by batch and group.
    """

    topic: Topic
    table: BatchLog
    rules: PairAverages = STREAM_RULES

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> "SnapshotSink":
        """Create a sink whose topic and table are both stored as Parquet under ``folder``."""
        topic = FolderTopic(spark, f"{folder}/topic").create()
        return cls(topic, ParquetLog(spark, f"{folder}/table", SNAPSHOT_COLUMNS))

    def write(self, snapshot: DataFrame, batch_id: int) -> None:
        """Write one snapshot. It is read twice, so it should be cached or materialized."""
        self.topic.publish(encode(snapshot.withColumn(BATCH_ID, F.lit(batch_id))))
        self.table.write(snapshot, batch_id)

    def writer_for(self, spark: SparkSession, runner: Runner) -> BatchWriter:
        """Wrap `write` for a sink that may already contain snapshots from an earlier checkpoint.

        Spark restarts batch IDs at 0 for every new checkpoint, so new batches would look like
        retries. IDs instead continue from the table's last batch, with the starting ID stored in
        the checkpoint.
        """
        marker_path = f"{runner.checkpoint}/first-batch-id"
        if not files.exists(spark, marker_path):
            self.table.create(empty_table(spark, snapshot_columns(self.rules)))
            last_batch_id = self.table.last_batch_id()
            files.write_text(
                spark,
                marker_path,
                str(0 if last_batch_id is None else last_batch_id + 1),
            )
        first_batch_id = int(files.read_text(spark, marker_path))
        return lambda snapshot, batch_id: self.write(
            snapshot, first_batch_id + batch_id
        )

    def last_in_table(self) -> DataFrame:
        """Return the latest snapshot in the table."""
        return self.table.read_batch(self.table.last_batch_id() or 0)

    def last_in_topic(self) -> DataFrame:
        """Return the latest snapshot in the topic, deduplicating republished messages."""
        fields = {**snapshot_columns(self.rules), BATCH_ID: "bigint"}
        snapshots = decode(self.topic.read(), fields, allow_nan=True).select(*fields)
        latest = materialize(
            latest_per_key(snapshots, self.rules.groups, [BATCH_ID]), "newest"
        )
        return filter_to_max(latest, BATCH_ID)
