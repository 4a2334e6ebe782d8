"""Audits of how cleaning, deduplication and the bio join affect rows from bronze to gold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.functions.text import normalize_text_columns, tidy
from enrichlake.operators.averages import GOLD_RULES, STREAM_RULES
from enrichlake.operators.cleaning import (
    all_numeric,
    clean_text,
    union_with_source,
    text_columns,
    to_silver,
)
from enrichlake.operators.joins import null_safe_join
from enrichlake.schemas import BIOS, GROUP_COLUMNS, MEASURES, RESULTS
from enrichlake.scratch import materialize
from enrichlake.sources.tables import read_table, read_tables


def reconcile_row_counts(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Count the cleaned, duplicate, matched and unmatched rows of each bronze table.

    All metrics derive from per-athlete counts, so each table is scanned once and no join is needed.
    """
    counts_by_table = {
        RESULTS: _count_rows_per_athlete(results),
        BIOS: _count_rows_per_athlete(bios),
    }
    athlete_counts = (
        union_with_source(counts_by_table)
        .groupBy("athlete_id")
        .agg(
            *(
                _sum_if(F.col("table_name") == table, F.col(metric)).alias(
                    f"{table}_{metric}"
                )
                for table in counts_by_table
                for metric in ("n_bronze", "n_changed", "n_silver")
            )
        )
    )
    n_pairs = F.col(f"{RESULTS}_n_silver") * F.col(f"{BIOS}_n_silver")
    is_matched = F.col("athlete_id").isNotNull() & (n_pairs > 0)

    def summarize_table(table: str) -> Column:
        n_bronze = F.col(f"{table}_n_bronze")
        n_silver = F.col(f"{table}_n_silver")
        return F.struct(
            F.lit(table).alias("table_name"),
            _sum_or_zero(n_bronze).alias("n_bronze"),
            _sum_or_zero(F.col(f"{table}_n_changed")).alias("n_changed"),
            _sum_or_zero(n_bronze - n_silver).alias("n_duplicates"),
            _sum_or_zero(n_silver).alias("n_silver"),
            _sum_if(is_matched, n_silver).alias("n_matched"),
            _sum_if(~is_matched, n_silver).alias("n_unmatched"),
            _sum_if(is_matched, n_pairs).alias("n_pairs"),
        )

    return athlete_counts.agg(
        F.array(*map(summarize_table, counts_by_table)).alias("rows")
    ).select(F.inline("rows"))


def _count_rows_per_athlete(bronze: DataFrame) -> DataFrame:
    string_cols = text_columns(bronze).values()
    is_changed = F.array(*string_cols) != F.array(*map(tidy, string_cols))
    silver = (
        clean_text(bronze.withColumn("is_changed", is_changed))
        .groupBy(*bronze.columns)
        .agg(
            F.count("*").alias("n_bronze"), F.count_if("is_changed").alias("n_changed")
        )
    )
    return silver.groupBy("athlete_id").agg(
        F.sum("n_bronze").alias("n_bronze"),
        F.sum("n_changed").alias("n_changed"),
        F.count("*").alias("n_silver"),
    )


def find_duplicate_rows(bronze: DataFrame) -> DataFrame:
    """Return rows that are duplicates after cleaning, with counts of occurrences and raw variants.

    The first pass shuffles only row hashes. The few rows with a duplicate hash are then compared
    on all columns, so a hash collision adds a little work but does not affect the result.
    """
    string_cols = text_columns(bronze)
    cleaned_cols = (
        tidy(string_cols[name]) if name in string_cols else name
        for name in bronze.columns
    )
    hashed = bronze.withColumn("_hash", F.xxhash64(*cleaned_cols))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().where("count > 1"), "repeated-hashes"
    )
    candidates = hashed.join(duplicate_hashes, "_hash", "left_semi")
    variant_counts = candidates.groupBy(*bronze.columns).agg(
        F.count("*").alias("n_rows")
    )
    return (
        clean_text(variant_counts)
        .groupBy(*bronze.columns)
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_spellings"))
        .where(F.col("n_rows") > 1)
    )


def find_conflicting_bios(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Return athletes with multiple silver bios, the conflicting columns and the join fan-out."""
    conflicting_cols = (
        F.when(_has_multiple_values(F.col(name)), name)
        for name in bios.columns
        if name != "athlete_id"
    )
    profiles = (
        to_silver(bios)
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("n_profiles"),
            F.concat_ws(",", *conflicting_cols).alias("differing"),
        )
    )
    conflicts = materialize(profiles.where(F.col("n_profiles") > 1), "conflicts")
    affected_results = to_silver(
        null_safe_join(results, conflicts, ["athlete_id"], "left_semi")
    )
    n_results = F.coalesce("count", F.lit(0))
    return conflicts.join(
        affected_results.groupBy("athlete_id").count(), "athlete_id", "left"
    ).select(
        *conflicts.columns,
        n_results.alias("n_results"),
        (n_results * (F.col("n_profiles") - 1)).alias("extra_pairs"),
    )


def _has_multiple_values(value: Column) -> Column:
    return (F.min(value) != F.max(value)) | F.count(value).between(1, F.count("*") - 1)


def compute_bio_coverage(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Count results with a usable bio per edition and sport, and break down the rest by reason."""
    bio_status = bios.groupBy("athlete_id").agg(
        F.bool_or(all_numeric()).alias("is_usable")
    )
    result_counts = results.groupBy(
        "athlete_id", "edition_id", *normalize_text_columns("sport")
    ).count()
    has_id = F.col("athlete_id").isNotNull()
    is_usable = F.col("is_usable")
    categories = {
        "n_no_id": ~has_id,
        "n_no_bio": has_id & is_usable.isNull(),
        "n_no_measures": ~is_usable,
        "n_usable": is_usable,
    }
    return (
        result_counts.join(bio_status, "athlete_id", "left")
        .groupBy("edition_id", "sport")
        .agg(
            F.sum("count").alias("n_results"),
            *(
                _sum_if(condition, F.col("count")).alias(name)
                for name, condition in categories.items()
            ),
        )
        .withColumn("usable_share", F.col("n_usable") / F.col("n_results"))
    )


def compare_stream_and_batch(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Compare averages under the streaming and batch rules for each normalized group."""
    averages = {
        "stream": STREAM_RULES.means(
            STREAM_RULES.totals(clean_text(results), clean_text(bios))
        ),
        "batch": GOLD_RULES.means(
            GOLD_RULES.totals(to_silver(results), to_silver(bios))
        ),
    }
    side_filters = {side: F.col("side") == side for side in averages}
    return (
        union_with_source(averages, "side")
        .groupBy(*GROUP_COLUMNS)
        .agg(
            *(
                _sum_if(side_filters[side], F.col("n_pairs")).alias(f"n_{side}")
                for side in averages
            ),
            *(
                F.max(F.when(side_filters[side], F.col(f"avg_{measure}"))).alias(
                    f"{side}_{measure}"
                )
                for measure in MEASURES
                for side in averages
            ),
        )
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def _sum_if(condition: Column, value: Column) -> Column:
    return _sum_or_zero(F.when(condition, value))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from bronze to gold."""
    return reconcile_row_counts(*read_tables(spark, data_dir, RESULTS, BIOS))


def duplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List results deduplicated in silver, distinguishing exact copies from formatting variants."""
    return find_duplicate_rows(read_table(spark, data_dir, RESULTS))


def bio_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find athletes with multiple silver bios and the extra joined rows that overweight them."""
    return find_conflicting_bios(*read_tables(spark, data_dir, RESULTS, BIOS))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results included in the averages, and exclusions by reason, per edition and sport."""
    return compute_bio_coverage(*read_tables(spark, data_dir, RESULTS, BIOS))


def stream_batch_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaming and batch averages side by side to show discrepancies."""
    return compare_stream_and_batch(*read_tables(spark, data_dir, RESULTS, BIOS))
