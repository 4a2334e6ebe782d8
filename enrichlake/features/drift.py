"""Feature drift between the training data and live entrants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.features.examples import EXAMPLE_FEATURES, athlete_features
from enrichlake.functions.text import normalize_text_columns
from enrichlake.functions.times import start_of_year
from enrichlake.operators.cleaning import union_with_source
from enrichlake.operators.messages import parse_results
from enrichlake.schemas import BIOS, MEASURES, RESULT_MESSAGES, RESULTS
from enrichlake.sources.tables import read_tables

# Histogram bin width for height (cm) and weight (kg).
BIN_WIDTH = 5

# Additive smoothing keeps the logarithm finite when a bin is empty in one dataset.
_SMOOTHING = 0.5


def compute_psi(
    training_df: DataFrame, live_df: DataFrame, athletes: DataFrame
) -> DataFrame:
    """Compute the population stability index (PSI) per sport and feature.

    PSI is the sum over all bins of (live share - training share) * ln(live share / training share).
    Values above about 0.25 usually call for retraining. PSI is null if a sport appears in only
    one dataset.
    """
    datasets = {"trained": training_df, "live": live_df}
    start_counts = (
        union_with_source(
            {
                source: df.select("athlete_id", *normalize_text_columns("sport"))
                for source, df in datasets.items()
            }
        )
        .dropna()
        .groupBy("athlete_id", "sport")
        .agg(
            *(
                F.count_if(F.col("table_name") == source).alias(f"n_{source}")
                for source in datasets
            )
        )
    )
    binned = athletes.withColumns(
        {m: F.floor(F.col(m) / BIN_WIDTH).cast("string") for m in MEASURES}
    )
    count_aggs = [F.sum(name).alias(name) for name in ("n_trained", "n_live")]
    bin_counts = (
        start_counts.join(binned, "athlete_id")
        .unpivot(
            ["sport", "n_trained", "n_live"], list(EXAMPLE_FEATURES), "feature", "bin"
        )
        .groupBy("sport", "feature", "bin")
        .agg(*count_aggs)
    )
    # The totals inside the logarithm cancel out, which avoids a second pass to normalize the bins.
    expected = F.col("n_trained") + _SMOOTHING
    actual = F.col("n_live") + _SMOOTHING
    log_ratio = F.log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    has_both = (F.sum("n_trained") > 0) & (F.sum("n_live") > 0)
    return bin_counts.groupBy("sport", "feature").agg(
        *count_aggs, F.when(has_both, psi).alias("psi")
    )


def feature_drift(
    spark: SparkSession, data_dir: str, first_live_year: int = 2023
) -> DataFrame:
    """Measure feature drift per sport between the training years and the input topic."""
    results, messages, bios = read_tables(
        spark, data_dir, RESULTS, RESULT_MESSAGES, BIOS
    )
    training_df = results.where(F.col("held_at") < start_of_year(first_live_year))
    live_df = parse_results(messages, "athlete_id", "sport")
    return compute_psi(training_df, live_df, athlete_features(bios))
