"""Append-only tables with idempotent writes keyed by batch ID."""

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.schemas import Columns, to_ddl
from enrichlake.sources import files
from enrichlake.sources.tables import empty_table

BATCH_ID = "batch_id"


class BatchLog(Protocol):
    """Sink for a ``foreachBatch`` writer, which Spark may call more than once per batch."""

    def create(self, template_df: DataFrame) -> None:
        """Create a table for rows with the schema of ``template_df``, if it does not exist."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. Retrying after a success or a failure does not duplicate rows."""

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, including the ``batch_id`` column, without scanning the others."""

    def last_batch_id(self) -> int | None:
        """Return the highest ID of a non-empty batch, or None if there is none."""


@dataclass(frozen=True)
class ParquetLog:
    """A Parquet table with one partition per batch."""

    spark: SparkSession
    path: str
    columns: Columns

    def create(self, template_df: DataFrame) -> None:
        files.make_folder(self.spark, self.path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.columns).write.mode("overwrite").parquet(
            self.folder_of(batch_id)
        )

    def read(self) -> DataFrame:
        columns = {**self.columns, BATCH_ID: "bigint"}
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(self.path)

    def read_batch(self, batch_id: int) -> DataFrame:
        batch_df = replace(self, path=self.folder_of(batch_id)).read()
        return batch_df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))

    def last_batch_id(self) -> int | None:
        return self.read().agg(F.max(BATCH_ID)).first()[0]

    def folder_of(self, batch_id: int) -> str:
        """Return the partition directory for a batch."""
        return f"{self.path}/{BATCH_ID}={batch_id}"
