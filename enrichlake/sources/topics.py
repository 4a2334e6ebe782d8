"""Message topics. All implementations use the `MESSAGE_COLUMNS` schema and are interchangeable."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.schemas import MESSAGE_COLUMNS, to_ddl
from enrichlake.sources import files
from enrichlake.sources.tables import repartition_small_file, stream_parquet, table_path

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_ROWS_PER_TASK = 2**33


class Topic(Protocol):
    """A log of keyed text messages."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, without failing on data loss."""

    def publish(self, records: DataFrame) -> None:
        """Append one message per row, using the ``key`` and ``value`` columns."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    ``client`` holds Kafka client settings such as ``security.protocol`` or ``sasl.jaas.config``.
    Reads are split by offset range across all cores, regardless of partition count or skew.
    """

    spark: SparkSession
    name: str
    servers: str
    client: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_batch: int | None = None

    def read(self) -> DataFrame:
        return self._messages(self.spark.read)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream
        if self.messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return self._messages(reader)

    def publish(self, records: DataFrame) -> None:
        writer = records.select("key", "value").write.format("kafka").mode("append")
        writer.options(**self._connection(), topic=self.name).save()

    def _connection(self) -> dict[str, str]:
        client_config = {"bootstrap.servers": self.servers, **self.client}
        return {f"kafka.{key}": value for key, value in client_config.items()}

    def _messages(self, reader) -> DataFrame:
        records = reader.load(
            format="kafka",
            subscribe=self.name,
            startingOffsets="earliest",
            failOnDataLoss=False,
            minPartitions=self.spark.sparkContext.defaultParallelism,
            **self._connection(),
        )
        kafka_columns = ("partition", "offset", "key", "value", "timestamp")
        return records.select(
            *(
                F.col(source).cast(dtype).alias(name)
                for source, (name, dtype) in zip(
                    kafka_columns, MESSAGE_COLUMNS.items(), strict=True
                )
            )
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used as an archive or in place of Kafka when there is no broker."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def create(self) -> "FolderTopic":
        """Create the folder if it is missing, so the topic can be read while still empty."""
        files.make_folder(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(MESSAGE_COLUMNS)).parquet(self.path)

    def stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.path, MESSAGE_COLUMNS, self.files_per_batch
        )

    def publish(self, records: DataFrame) -> None:
        """Append records without a shuffle by mapping each Spark partition to a topic partition.

        Offsets start at the current time in nanoseconds, so they increase across calls
        without reading the existing messages.
        """
        now = F.current_timestamp()
        row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
        self.replay(
            records.select(
                F.spark_partition_id().cast("bigint").alias("msg_partition"),
                (F.unix_micros(now) * 1000 + row_index).alias("msg_offset"),
                F.col("key").alias("msg_key"),
                F.col("value").alias("msg_value"),
                now.alias("msg_time"),
            )
        )

    def replay(self, messages: DataFrame, messages_per_file: int = 0) -> None:
        """Append messages from another topic, preserving partitions, offsets and timestamps."""
        writer = messages.select(*MESSAGE_COLUMNS).write.mode("append")
        writer.option("maxRecordsPerFile", messages_per_file).parquet(self.path)


def open_archived_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Open a message table in ``data_dir`` as a topic, without copying it."""
    return FolderTopic(
        spark, table_path(data_dir, name), settings.files_per_batch(spark)
    )


def read_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a message table from ``data_dir`` for batch parsing, repartitioning it if needed."""
    topic = open_archived_topic(spark, data_dir, name)
    return repartition_small_file(topic.read(), topic.path)
