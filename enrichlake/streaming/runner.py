"""Start streaming queries and configure their checkpoints, triggers and state stores."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from enrichlake.scratch import new_scratch_path
from enrichlake.sources.tables import empty_table

BatchWriter = Callable[[DataFrame, int], None]

# Spark's default state store keeps all state on the heap. RocksDB spills to disk.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Runner:
    """Starts streaming queries with a given checkpoint location and trigger.

    Attributes:
        checkpoint: a shared folder for progress and state. A query restarted with the same
            folder resumes where it stopped.
        interval: the processing-time trigger interval, such as ``"10 seconds"``, for a query that
            runs until stopped. If unset, the query uses ``availableNow``: it processes all
            available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    @classmethod
    def from_start(cls, spark: SparkSession) -> "Runner":
        """A runner with a new checkpoint, which drains its source from the start."""
        return cls(new_scratch_path(spark, "checkpoint"))

    def part(self, name: str) -> "Runner":
        """Return a runner with its own checkpoint subfolder, for one of a job's queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def writer(self, stream: DataFrame, mode: str = "append") -> DataStreamWriter:
        """Return a writer with the output mode, trigger and checkpoint set, but no sink."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint)

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append each row to a Parquet table exactly once."""
        return self.writer(stream).format("parquet").start(path)

    def on_rows(self, stream: DataFrame, write: BatchWriter) -> StreamingQuery:
        """Pass each batch of a stateless stream to ``write``."""
        spark = stream.sparkSession

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            write(_bind_to_session(spark, batch), batch_id)

        return self.writer(stream).foreachBatch(write_batch).start()

    def on_groups(
        self,
        stream: DataFrame,
        write: BatchWriter,
        mode: str,
        *,
        large_state: bool = False,
    ) -> StreamingQuery:
        """Pass aggregation results to ``write``: all groups (``complete``) or only changed groups
        (``update``). Set ``large_state`` when the number of groups grows with the data.
        """
        spark = stream.sparkSession
        staging_path = new_scratch_path(spark, "batch")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Computing the batch updates the state, so it must be fully computed exactly once, even
            # if the writer skips or rereads it. Caching would not guarantee that: cached data is
            # lost with its executor, and a plan that references the batch twice misses the cache.
            batch.write.mode("overwrite").parquet(staging_path)
            write(spark.read.schema(batch.schema).parquet(staging_path), batch_id)

        with _temporary_conf_defaults(
            spark, _LARGE_STATE_CONF if large_state else _small_state_conf(spark)
        ):
            return self.writer(stream, mode).foreachBatch(write_batch).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def drain_to_table(stream: DataFrame, purpose: str) -> DataFrame:
    """Write all available rows from a stream to a new Parquet table and return that table."""
    spark = stream.sparkSession
    path = new_scratch_path(spark, purpose)
    Runner.from_start(spark).append_to(stream, path).awaitTermination()
    return spark.read.schema(stream.schema).parquet(path)


def _small_state_conf(spark: SparkSession) -> dict[str, str]:
    # Each partition writes state files every batch, so the default 200 is too many for few cores.
    n_partitions = min(max(spark.sparkContext.defaultParallelism, 8), 200)
    return {"spark.sql.shuffle.partitions": str(n_partitions)}


def _bind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    # A batch is bound to the query's own session, whose configuration comes from the checkpoint.
    return empty_table(spark, dict(batch.dtypes)).unionByName(batch)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
