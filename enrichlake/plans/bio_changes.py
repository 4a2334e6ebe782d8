"""Bio change data capture (CDC): apply changes, build SCD Type 2 history and run as-of joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.operators.joins import null_safe_join
from enrichlake.operators.latest import latest_per_key
from enrichlake.operators.ordered import OrderedGroups
from enrichlake.operators.timelines import collapse_runs, join_as_of
from enrichlake.schemas import (
    BIO_CHANGES,
    BIO_VALUE_COLUMNS,
    BIOS,
    CHANGE_ORDER,
    RESULTS,
)
from enrichlake.scratch import new_scratch_path
from enrichlake.sources.tables import read_table, read_tables, write_new_table


def is_delete(kind_col: str = "change_kind") -> Column:
    """Return whether a change is a delete. Any other kind upserts all four bio value columns."""
    return F.col(kind_col).eqNullSafe("delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each athlete by effective time."""
    return latest_per_key(changes, ["athlete_id"], CHANGE_ORDER)


def apply_changes(bios: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the bios. ``changes`` must have at most one row per athlete.

    An upsert leaves exactly one row for the athlete, and a delete leaves none. Columns missing
    from the change log, such as the name, are carried over from the athlete's existing rows.
    """
    join_keys = ["athlete_id"]
    untracked_columns = [name for name in bios.columns if name not in changes.columns]
    existing = null_safe_join(
        bios, changes.select(*join_keys), join_keys, "left_semi"
    ).select(*join_keys, *untracked_columns)
    upserts = changes.where(~is_delete()).join(
        existing.dropDuplicates(join_keys), join_keys, "left"
    )
    unchanged = null_safe_join(bios, changes.select(*join_keys), join_keys, "left_anti")
    return upserts.select(*bios.columns).unionByName(unchanged)


def build_bio_history(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per athlete and period of unchanged bio values."""
    deduplicated = latest_per_key(changes, ["athlete_id", "changed_at"], ["change_id"])
    tracked_values = F.when(~is_delete(), F.struct(*BIO_VALUE_COLUMNS))
    athlete_groups = OrderedGroups.of(deduplicated, ["athlete_id"], origin=changes)
    return collapse_runs(athlete_groups, "changed_at", tracked_values).select(
        "athlete_id",
        F.col("run_no").cast("int").alias("version_no"),
        "change_id",
        "valid_from",
        "valid_to",
        *BIO_VALUE_COLUMNS,
    )


def with_bio_as_of(
    results: DataFrame, bios: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each result to the latest change as of ``held_at``, or to each matching base bio if none.

    Results are dropped if the athlete is unknown or was deleted as of that time.
    """
    results_with_id = results.where(F.col("athlete_id").isNotNull())
    joined = join_as_of(
        results_with_id, "held_at", changes, CHANGE_ORDER, "athlete_id", "change"
    )
    base_bios = bios.select(
        F.col("athlete_id").alias("bio_id"), F.struct(*BIO_VALUE_COLUMNS).alias("bio")
    )
    fallback_condition = (F.col("athlete_id") == F.col("bio_id")) & F.col(
        "change"
    ).isNull()
    return (
        joined.where(~is_delete("change.change_kind"))
        .join(base_bios, fallback_condition, "left")
        .where(F.col("change").isNotNull() | F.col("bio").isNotNull())
        .select(
            *results.columns,
            "change.change_id",
            *(
                F.coalesce(f"change.{name}", f"bio.{name}").alias(
                    "bio_country_noc" if name == "country_noc" else name
                )
                for name in BIO_VALUE_COLUMNS
            ),
        )
    )


def bio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versions of each bio with their validity periods."""
    history = build_bio_history(read_table(spark, data_dir, BIO_CHANGES))
    return write_new_table(history, new_scratch_path(spark, "bio-history"))


def results_with_bio_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each result with the bio version that was valid at the time of its contest."""
    results, bios, changes = read_tables(spark, data_dir, RESULTS, BIOS, BIO_CHANGES)
    projected_results = results.select(
        "result_id", "athlete_id", "held_at", "sport", "medal"
    )
    return with_bio_as_of(projected_results, bios, changes)
