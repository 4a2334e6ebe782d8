"""Height and weight distributions and outliers by sport and sex."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.functions.text import normalize_text_columns
from enrichlake.functions.values import as_finite
from enrichlake.operators.joins import join_summary
from enrichlake.operators.quantiles import compute_medians, percentile, rank_histogram
from enrichlake.schemas import BIOS, MEASURES, RESULTS
from enrichlake.scratch import materialize
from enrichlake.sources.tables import read_tables

PERCENTILES = (5, 25, 50, 75, 95)

# Scale factor and standard outlier threshold for the Iglewicz-Hoaglin modified z-score.
MODIFIED_Z_SCORE_FACTOR = 0.6745
MODIFIED_Z_SCORE_THRESHOLD = 3.5

_GROUP_KEYS = ["sport", "sex", "measure"]


def count_measurements(results_df: DataFrame, bios_df: DataFrame) -> DataFrame:
    """Count result-bio pairs as ``n`` per athlete, group and distinct finite ``amount``."""
    start_counts_df = results_df.groupBy(
        "athlete_id", *normalize_text_columns("sport")
    ).agg(F.count("*").alias("n_starts"))
    measurements_df = (
        bios_df.select(
            "athlete_id",
            *normalize_text_columns("sex"),
            *(as_finite(F.col(m)).alias(m) for m in MEASURES)
        )
        .unpivot(["athlete_id", "sex"], list(MEASURES), "measure", "amount")
        .dropna(subset="amount")
        .groupBy("athlete_id", "sex", "measure", "amount")
        .agg(F.count("*").alias("n_bios"))
    )
    return start_counts_df.join(measurements_df, "athlete_id").select(
        "athlete_id",
        *_GROUP_KEYS,
        "amount",
        (F.col("n_starts") * F.col("n_bios")).alias("n")
    )


def compute_quantiles(results_df: DataFrame, bios_df: DataFrame) -> DataFrame:
    """Compute `PERCENTILES` for each group over all result-bio pairs.

    Pairs are represented as histogram frequencies, which a quantile sketch cannot consume, so
    the result is exact even though an approximation would be acceptable.
    """
    histogram_df = (
        count_measurements(results_df, bios_df)
        .groupBy(*_GROUP_KEYS, "amount")
        .agg(F.sum("n").alias("n"))
    )
    percentile_exprs = (
        F.struct(F.lit(p).alias("pct"), percentile(p).alias("amount"))
        for p in PERCENTILES
    )
    return (
        rank_histogram(histogram_df, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, "n_values")
        .agg(F.array(*percentile_exprs).alias("points"))
        .select("*", F.inline("points"))
        .select(*_GROUP_KEYS, "pct", "n_values", "amount")
    )


def find_outliers(results_df: DataFrame, bios_df: DataFrame) -> DataFrame:
    """Find each group's outliers by modified z-score, based on the median absolute deviation."""
    measurements_df = materialize(
        count_measurements(results_df, bios_df).drop("n"), "readings"
    )
    with_median_df = join_summary(
        measurements_df,
        compute_medians(measurements_df, _GROUP_KEYS, F.col("amount"), "group_median"),
        _GROUP_KEYS,
    )
    deviation = F.col("amount") - F.col("group_median")
    with_mad_df = join_summary(
        with_median_df,
        compute_medians(with_median_df, _GROUP_KEYS, F.abs(deviation), "group_mad"),
        _GROUP_KEYS,
    )
    scored_df = with_mad_df.withColumn(
        "score", F.try_divide(MODIFIED_Z_SCORE_FACTOR * deviation, F.col("group_mad"))
    )
    return scored_df.where(F.abs("score") > MODIFIED_Z_SCORE_THRESHOLD)


def approx_physique_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report height and weight percentiles by sport and sex, to complement the averages."""
    return compute_quantiles(*read_tables(spark, data_dir, RESULTS, BIOS))


def physique_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report height and weight outliers that distort averages, e.g. values in metres or pounds."""
    return find_outliers(*read_tables(spark, data_dir, RESULTS, BIOS))
