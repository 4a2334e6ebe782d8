"""Variants of the gold averages: rollups, distinct-athlete statistics and yearly trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichlake.functions.outcomes import is_medal
from enrichlake.functions.text import normalize_text_columns
from enrichlake.functions.times import utc_year
from enrichlake.functions.values import as_finite
from enrichlake.operators.averages import FINITE_GOLD_RULES
from enrichlake.operators.cleaning import to_silver
from enrichlake.operators.partitions import repartition_by_keys
from enrichlake.operators.quantiles import median, rank_histogram
from enrichlake.schemas import AVERAGE_COLUMNS, BIOS, GROUP_COLUMNS, MEASURES, RESULTS
from enrichlake.scratch import materialize
from enrichlake.sources.tables import read_tables


def compute_averages_cube(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Compute averages from the silver tables for every subset of the group columns.

    ``rolled_up`` is a bitmask of the omitted columns, from 8 for sport to 1 for country.
    Spark's built-in cube would shuffle sixteen copies of each row to count distinct athletes.
    Instead, totals are repartitioned by athlete, then exploded and aggregated within each
    partition. They are counted first to size the partitions so the exploded rows fit in a task.
    """
    rules = FINITE_GOLD_RULES
    bits = {name: 2**position for position, name in enumerate(reversed(GROUP_COLUMNS))}
    masked_cols = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in bits.items()
    }
    n_grouping_sets = 2 ** len(GROUP_COLUMNS)
    totals = materialize(rules.totals_per_key(results, bios), "athlete-totals")
    cube_totals = (
        repartition_by_keys(totals, ["athlete_id"], n_grouping_sets * totals.count())
        .withColumn(
            "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(n_grouping_sets - 1)))
        )
        .withColumns(masked_cols)
        .groupBy("athlete_id", "rolled_up", *GROUP_COLUMNS)
        .agg(*rules.sums())
        .groupBy("rolled_up", *GROUP_COLUMNS)
        .agg(F.count("*").alias("n_athletes"), *rules.sums())
    )
    return rules.means(cube_totals).select(
        "rolled_up", *GROUP_COLUMNS, "n_pairs", "n_athletes", *AVERAGE_COLUMNS
    )


def compute_distinct_athlete_stats(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Compute exact means and medians, counting each athlete's maximum measures once per group."""
    entries = results.select(
        "athlete_id", *normalize_text_columns("sport", "medal", "country_noc")
    ).distinct()
    max_measures = bios.groupBy("athlete_id", *normalize_text_columns("sex")).agg(
        *(F.max(as_finite(F.col(m))).alias(m) for m in MEASURES)
    )
    histogram = (
        entries.join(max_measures, "athlete_id")
        .unpivot(list(GROUP_COLUMNS), list(MEASURES), "measure", "amount")
        .groupBy(*GROUP_COLUMNS, "measure", "amount")
        .agg(F.count("*").alias("n"))
    )
    measure_stats = (
        rank_histogram(histogram, [*GROUP_COLUMNS, "measure"])
        .groupBy(*GROUP_COLUMNS, "measure")
        .agg(
            F.sum("n").alias("n_athletes"),
            F.try_divide(F.sum(F.col("amount") * F.col("n")), F.max("n_values")).alias(
                "avg"
            ),
            median().alias("median"),
        )
    )
    return measure_stats.groupBy(*GROUP_COLUMNS, "n_athletes").agg(
        *(
            F.max(F.when(F.col("measure") == m, F.col(statistic))).alias(
                f"{statistic}_{m}"
            )
            for statistic in ("avg", "median")
            for m in MEASURES
        )
    )


def compute_yearly_trend(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Compute average height and weight per sport, sex and year from the silver tables.

    Returns averages for medallists and non-medallists, plus an overall three-year rolling average.
    """
    group_cols = ("sport", "sex", "held_year")
    rules = FINITE_GOLD_RULES.by(*group_cols, "won")
    dated_results = results.dropna(subset="held_at").withColumns(
        {"held_year": utc_year("held_at"), "won": is_medal()}
    )
    cohorts = {"medal": F.col("won"), "other": ~F.col("won")}
    cohort_means = {
        f"{cohort}_{m}": _mean_if(condition, m)
        for cohort, condition in cohorts.items()
        for m in MEASURES
    }
    yearly_stats = (
        rules.totals_per_key(dated_results, bios)
        .groupBy(*group_cols)
        .agg(*rules.sums(), *(mean.alias(name) for name, mean in cohort_means.items()))
    )
    rolling_window = (
        Window.partitionBy("sport", "sex").orderBy("held_year").rangeBetween(-2, 0)
    )
    rolling_totals = {
        name: F.sum(name).over(rolling_window) for name in rules.total_columns
    }
    return yearly_stats.select(
        *group_cols,
        "n_pairs",
        *cohort_means,
        *(
            F.try_divide(rolling_totals[f"sum_{m}"], rolling_totals[f"n_{m}"]).alias(
                f"{m}_3y"
            )
            for m in MEASURES
        ),
    )


def _mean_if(condition: Column, measure: str) -> Column:
    total, count = (
        F.sum(F.when(condition, F.col(f"{prefix}_{measure}")))
        for prefix in ("sum", "n")
    )
    return F.try_divide(total, count)


def avg_stats_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold averages at every rollup level, as fallbacks for small groups."""
    return compute_averages_cube(
        *map(to_silver, read_tables(spark, data_dir, RESULTS, BIOS))
    )


def avg_stats_per_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and medians over distinct athletes so frequent competitors do not skew them."""
    return compute_distinct_athlete_stats(*read_tables(spark, data_dir, RESULTS, BIOS))


def physique_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly height and weight trends for medallists and non-medallists in each sport."""
    return compute_yearly_trend(
        *map(to_silver, read_tables(spark, data_dir, RESULTS, BIOS))
    )
