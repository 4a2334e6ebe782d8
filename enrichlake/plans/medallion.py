"""Batch medallion pipeline: load CSV files into typed bronze, clean in silver, aggregate in gold."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from enrichlake.concurrency import run_concurrently
from enrichlake.operators.averages import GOLD_RULES, PairAverages, with_processing_time
from enrichlake.operators.cleaning import cast_to_schema, union_with_source, to_silver
from enrichlake.schemas import (
    AVERAGE_COLUMNS,
    AVG_STATS,
    BIOS,
    GROUP_COLUMNS,
    LINE_ARCHIVE_TABLES,
    RESULTS,
    SOURCE_TABLES,
    Columns,
)
from enrichlake.scratch import new_scratch_path
from enrichlake.sources import files, landing
from enrichlake.sources.tables import overwrite_verified, read_table

log = logging.getLogger(__name__)

STAGES = ("landing_to_bronze", "bronze_to_silver", "silver_to_gold")


class StageFailedError(RuntimeError):
    """Raised when a pipeline stage fails for a table. Downstream stages are not started."""

    def __init__(self, hop: str, table: str):
        super().__init__(f"{hop} failed at table {table}")
        self.hop = hop
        self.table = table


@dataclass(frozen=True)
class Layer:
    """A lake layer that stores each table as Parquet at ``<folder>/<table><suffix>``."""

    spark: SparkSession
    folder: str
    suffix: str = ""

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table}{self.suffix}"

    def read(self, table: str) -> DataFrame:
        """Read the table from Parquet."""
        return self.spark.read.parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table, verify the write and return the data read back from storage."""
        return overwrite_verified(df, self.path(table))


@dataclass(frozen=True)
class Lake:
    """The layers of a lake and the stages that populate them. Each stage returns what it wrote.

    ``tables`` maps each source table to its declared column types, if any. Gold joins the
    ``facts`` and ``dimension`` tables and aggregates them using ``rules``. If ``infer_types`` is
    false, the files must have the declared columns in order, and are read once instead of twice.
    """

    spark: SparkSession
    landing: str
    bronze: Layer
    silver: Layer
    gold: Layer
    tables: Mapping[str, Columns] = field(default_factory=lambda: SOURCE_TABLES)
    facts: str = RESULTS
    dimension: str = BIOS
    rules: PairAverages = GOLD_RULES
    infer_types: bool = True

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, landing_folder: str | None = None
    ) -> "Lake":
        """Create a lake with the default directory layout under ``root``."""
        layers = (
            Layer(spark, f"{root}/{name}") for name in ("bronze", "silver", "gold")
        )
        return cls(spark, landing_folder or f"{root}/landing", *layers)

    def load_bronze(self, table: str) -> DataFrame:
        """Load the CSV files in ``<landing>/<table>`` into a typed bronze table."""
        folder = f"{self.landing}/{table}"
        landing.require_delivery(self.spark, folder)
        read_csv = landing.read_inferred if self.infer_types else landing.read_declared
        return self.bronze.overwrite(
            table, read_csv(self.spark, folder, self.tables[table])
        )

    def refine_silver(self, table: str) -> DataFrame:
        """Clean and deduplicate a bronze table and write it to silver.

        Columns are first cast to their declared types, as a malformed value can make bronze infer string.
        """
        typed_df = cast_to_schema(self.bronze.read(table), self.tables[table])
        return self.silver.overwrite(table, to_silver(typed_df))

    def build_gold(self) -> DataFrame:
        """Join the silver facts and dimension, and write the averages to gold with the processing time."""
        totals = self.rules.totals(
            self.silver.read(self.facts), self.silver.read(self.dimension)
        )
        return self.gold.overwrite(
            AVG_STATS, with_processing_time(self.rules.means(totals))
        )

    def run_hop(self, hop: str, run_folder: str | None = None) -> dict[str, DataFrame]:
        """Build and return the tables for one of `STAGES` concurrently, or raise `StageFailedError`.

        A success marker is saved in ``run_folder`` once a table has been written and verified.
        Tables that already have a marker are skipped.
        """
        layer, tables, build = {
            "landing_to_bronze": (self.bronze, self.tables, self.load_bronze),
            "bronze_to_silver": (self.silver, self.tables, self.refine_silver),
            "silver_to_gold": (
                self.gold,
                [AVG_STATS],
                lambda _table: self.build_gold(),
            ),
        }[hop]

        def build_if_needed(table: str) -> DataFrame:
            marker_path = run_folder and f"{run_folder}/{hop}.{table}"
            if marker_path and files.exists(self.spark, marker_path):
                log.info("%s: %s is done already", hop, table)
                return layer.read(table)
            try:
                output_df = build(table)
            except Exception as error:
                raise StageFailedError(hop, table) from error
            if marker_path:
                files.write_text(self.spark, marker_path, "done")
            log.info("%s: %s written and verified", hop, table)
            return output_df

        outputs = run_concurrently(
            self.spark, *(partial(build_if_needed, table) for table in tables)
        )
        return dict(zip(tables, outputs, strict=True))

    def run(self, run_folder: str | None = None) -> DataFrame:
        """Run all stages in order and return gold. Pass a failed run's ``run_folder`` to resume it."""
        stage_outputs = [self.run_hop(stage, run_folder) for stage in STAGES]
        return stage_outputs[-1][AVG_STATS]


def restore_delivery(spark: SparkSession, data_dir: str, landing_folder: str) -> None:
    """Restore the archived lines of both source tables to CSV files in ``landing_folder``."""

    def restore_table(table: str) -> None:
        lines = read_table(spark, data_dir, LINE_ARCHIVE_TABLES[table])
        landing.restore_files(lines, f"{landing_folder}/{table}", SOURCE_TABLES[table])

    run_concurrently(
        spark, *(partial(restore_table, table) for table in LINE_ARCHIVE_TABLES)
    )


def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into bronze and return both tables cast to their declared schemas."""
    lake = Lake.under(spark, new_scratch_path(spark, "lake"))
    restore_delivery(spark, data_dir, lake.landing)
    bronze = lake.run_hop("landing_to_bronze")
    return union_with_source(
        {table: cast_to_schema(df, lake.tables[table]) for table, df in bronze.items()}
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text of both source tables, deduplicate them and return both silver tables."""
    lake = Lake.under(spark, new_scratch_path(spark, "lake"))
    lake = replace(lake, bronze=Layer(spark, data_dir, ".parquet"))
    return union_with_source(lake.run_hop("bronze_to_silver"))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mean height and weight per sport, medal, sex and country, without cleaning."""
    lake = Lake.under(spark, new_scratch_path(spark, "lake"))
    lake = replace(lake, silver=Layer(spark, data_dir, ".parquet"))
    return lake.build_gold().select(*GROUP_COLUMNS, *AVERAGE_COLUMNS)


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full medallion pipeline on the delivered CSV files and return the gold averages."""
    lake = Lake.under(spark, new_scratch_path(spark, "lake"))
    restore_delivery(spark, data_dir, lake.landing)
    return lake.run().select(*GROUP_COLUMNS, *AVERAGE_COLUMNS)
