"""Incremental updates to the silver and gold tables from new deliveries and corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.concurrency import run_concurrently
from enrichlake.operators.averages import GOLD_RULES
from enrichlake.operators.cleaning import clean_text, cast_to_schema, to_silver
from enrichlake.operators.joins import null_safe_join
from enrichlake.plans.bio_changes import apply_changes, get_latest_changes
from enrichlake.schemas import (
    AVERAGE_COLUMNS,
    AVG_STATS,
    BIO_CHANGES,
    BIO_COLUMNS,
    BIOS,
    GROUP_COLUMNS,
    LINE_ARCHIVE_TABLES,
    RESULT_COLUMNS,
    RESULTS,
)
from enrichlake.scratch import cached, materialize, new_scratch_path
from enrichlake.sources import landing
from enrichlake.sources.averages_table import AveragesTable, build_signed_changes
from enrichlake.sources.keyed_table import KeyedTable
from enrichlake.sources.tables import read_table, read_tables


def silver_results_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the silver results table under ``root``, keyed by ``result_id`` for per-contest upserts."""
    path = f"{root}/silver/{RESULTS}"
    return KeyedTable(spark, path, RESULT_COLUMNS, ["result_id"], in_ranges=False)


def merge_contests(silver: KeyedTable, delivery: DataFrame, rejects_path: str) -> None:
    """Upsert a delivery into silver, replacing all rows of each contest it contains.

    Rows with a null ``result_id`` are quarantined in a partition named after the delivery's
    checksum, so replaying a delivery does not duplicate them.
    """
    with cached(delivery):
        checksum = delivery.agg(
            F.sum(F.xxhash64(*delivery.columns).cast("decimal(38)"))
        ).first()[0]
        partition_path = f"{rejects_path}/delivery=x{int(checksum or 0) % 2**64:016x}"
        delivery.where(F.col("result_id").isNull()).write.mode("overwrite").parquet(
            partition_path
        )
        accepted = delivery.where(F.col("result_id").isNotNull())
        silver.merge(to_silver(accepted), keys_from=accepted)


class IncrementalLake:
    """Incrementally updated silver and gold tables. Every operation is idempotent.

    Each operation commits silver before gold, and gold records the silver versions it was built
    from. If a run fails between the commits, the next operation finds gold stale and rebuilds it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.results = silver_results_table(spark, root)
        self.bios = KeyedTable(
            spark, f"{root}/silver/{BIOS}", BIO_COLUMNS, ["athlete_id"]
        )
        self.gold = AveragesTable(spark, f"{root}/gold/{AVG_STATS}", GOLD_RULES)
        self.rejects_path = f"{root}/rejected/{RESULTS}"

    def load(self, results: DataFrame, bios: DataFrame) -> None:
        """Run a full load of silver and gold from the bronze tables."""
        run_concurrently(
            results.sparkSession,
            partial(
                _overwrite_silver, self.results, cast_to_schema(results, RESULT_COLUMNS)
            ),
            partial(_overwrite_silver, self.bios, cast_to_schema(bios, BIO_COLUMNS)),
        )
        self._rebuild_gold_if_behind()

    def add_results(self, results: DataFrame) -> None:
        """Insert results missing from silver and aggregate only the inserted rows into gold."""
        self._rebuild_gold_if_behind()
        inserted = self.results.insert_missing(to_silver(results))
        self.gold.add(inserted, self.bios.read(), self._silver_versions())

    def replace_contests(self, delivery: DataFrame) -> None:
        """Upsert a delivery by contest, then retract the old rows from gold and add the new ones."""
        self._rebuild_gold_if_behind()
        with cached(delivery):
            old_results = self.results.lookup(delivery)
            merge_contests(self.results, delivery, self.rejects_path)
            self._revise_gold(
                build_signed_changes(old_results, self.results.lookup(delivery)),
                self.bios.read(),
            )

    def apply_bio_changes(self, changes: DataFrame) -> None:
        """Apply each athlete's latest change to silver and update the affected gold groups."""
        self._rebuild_gold_if_behind()
        latest_changes = materialize(
            clean_text(get_latest_changes(changes)), "decisive-changes"
        )
        old_bios = materialize(self.bios.lookup(latest_changes), "changed-bios")
        new_bios = materialize(apply_changes(old_bios, latest_changes), "changed-bios")
        athlete_ids = latest_changes.select("athlete_id")
        self.bios.merge(athlete_ids, lambda _existing, _athlete_ids: new_bios)
        affected_results = null_safe_join(
            self.results.read(), athlete_ids, ["athlete_id"], "left_semi"
        )
        self._revise_gold(affected_results, build_signed_changes(old_bios, new_bios))

    def _revise_gold(self, results: DataFrame, bios: DataFrame) -> None:
        current_silver = self.results.read(), self.bios.read()
        self.gold.revise((results, bios), current_silver, self._silver_versions())

    def _rebuild_gold_if_behind(self) -> None:
        self.gold.rebuild(
            self.results.read(), self.bios.read(), self._silver_versions()
        )

    def _silver_versions(self) -> str:
        return f"results {self.results.version}, bios {self.bios.version}"


def _overwrite_silver(silver: KeyedTable, bronze: DataFrame) -> None:
    silver.overwrite(to_silver(bronze, key=silver.keys[0]), arranged=True)


def archived_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived result lines in ``data_dir`` to CSV files and read them as a delivery."""
    landing_folder = new_scratch_path(spark, "landing")
    lines = read_table(spark, data_dir, LINE_ARCHIVE_TABLES[RESULTS])
    landing.restore_files(lines, landing_folder, RESULT_COLUMNS)
    return landing.read_declared(spark, landing_folder, RESULT_COLUMNS)


def silver_merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered result files into the silver results table by contest."""
    root = new_scratch_path(spark, "lake")
    silver = silver_results_table(spark, root)
    initial_load = partial(
        silver.overwrite, to_silver(read_table(spark, data_dir, RESULTS))
    )
    delivery, _ = run_concurrently(
        spark, partial(archived_delivery, spark, data_dir), initial_load
    )
    merge_contests(silver, delivery, f"{root}/rejected/{RESULTS}")
    return silver.read()


def gold_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, then update it incrementally from a delivery of new and corrected contests."""
    lake = IncrementalLake(spark, new_scratch_path(spark, "lake"))
    initial_load = partial(lake.load, *read_tables(spark, data_dir, RESULTS, BIOS))
    delivery, _ = run_concurrently(
        spark, partial(archived_delivery, spark, data_dir), initial_load
    )
    lake.replace_contests(delivery)
    return lake.gold.read().select(*GROUP_COLUMNS, "n_pairs", *AVERAGE_COLUMNS)


def gold_after_bio_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, apply the bio change log and update only the affected groups."""
    results, bios, changes = read_tables(spark, data_dir, RESULTS, BIOS, BIO_CHANGES)
    lake = IncrementalLake(spark, new_scratch_path(spark, "lake"))
    lake.load(results, bios)
    lake.apply_bio_changes(changes)
    return lake.gold.read().select(*GROUP_COLUMNS, "n_pairs", *AVERAGE_COLUMNS)
