"""Point-in-time features that use only past data, to avoid data leakage in backtests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichlake.functions.outcomes import is_medal
from enrichlake.functions.times import DAY_MICROS
from enrichlake.operators.averages import FINITE_GOLD_RULES
from enrichlake.operators.cleaning import to_silver
from enrichlake.operators.ordered import (
    OrderedGroups,
    Scan,
    max_aggregate,
    sum_aggregate,
)
from enrichlake.schemas import BIOS, EDITIONS, MEASURES, RESULTS
from enrichlake.sources.tables import read_table, read_tables

RECENT_WINDOW_MICROS = 365 * DAY_MICROS


def compute_prior_averages(
    results: DataFrame, bios: DataFrame, editions: DataFrame
) -> DataFrame:
    """Aggregate silver data from all earlier editions, per edition, sport, sex and country.

    The window runs over pre-aggregated totals, so each partition has one row per edition
    regardless of the number of joined result-bio rows.
    """
    group_cols = ("sport", "sex", "country_noc")
    rules = FINITE_GOLD_RULES.by("edition_id", *group_cols, "won")
    edition_totals = (
        rules.totals_per_key(results.withColumn("won", is_medal()), bios)
        .groupBy("edition_id", *group_cols)
        .agg(
            *rules.sums(),
            F.sum(F.col("won").cast("int") * F.col("n_pairs")).alias("n_medals"),
        )
    )
    edition_dates = editions.select(
        "edition_id", F.unix_date("start_date").alias("day")
    ).dropna()
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = {
        name: F.sum(name).over(window) for name in (*rules.total_columns, "n_medals")
    }
    return edition_totals.join(edition_dates, "edition_id").select(
        "edition_id",
        *group_cols,
        F.coalesce(prior_totals["n_pairs"], F.lit(0)).alias("n_prior"),
        F.try_divide(prior_totals["n_medals"], prior_totals["n_pairs"]).alias(
            "prior_medal_rate"
        ),
        *(
            F.try_divide(prior_totals[f"sum_{m}"], prior_totals[f"n_{m}"]).alias(
                f"prior_avg_{m}"
            )
            for m in MEASURES
        ),
    )


def compute_prior_form(results: DataFrame) -> DataFrame:
    """Convert bronze results to silver and add each athlete's history strictly before ``held_at``.

    Each start produces two timeline events: one when it occurs and one when it expires from the
    lookback window. Recent starts are the difference of the two running counts, so unlike a
    sliding window, the cost per row does not depend on the number of starts per year.
    """
    columns = ("result_id", "athlete_id", "sport", "medal", "held_at")
    has_keys = F.col("athlete_id").isNotNull() & F.col("held_at").isNotNull()
    delays = F.when(has_keys, F.lit([0, RECENT_WINDOW_MICROS])).otherwise(F.lit([0]))
    timeline = to_silver(results).select(*columns, F.explode(delays).alias("delay"))

    is_start = has_keys & (F.col("delay") == 0)
    history_scan = Scan(
        F.coalesce(F.unix_micros("held_at"), F.lit(0)) + F.col("delay"),
        before={
            "prior_starts": sum_aggregate(is_start.cast("int")),
            "prior_medals": sum_aggregate((is_start & is_medal()).cast("int")),
            "recent_starts": sum_aggregate(F.when(is_start, 1).when(has_keys, -1)),
            "previous_at": max_aggregate(F.when(is_start, F.col("held_at"))),
        },
    )
    history = (
        OrderedGroups.of(timeline, ["athlete_id"], origin=results)
        .scan(history_scan)
        .rows()
    )
    return history.where(F.col("delay") == 0).select(
        *columns,
        *(F.when(has_keys, F.col(name)).alias(name) for name in history_scan.before),
    )


def prior_avg_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group averages and medal rates for each edition using only earlier editions."""
    results, bios, editions = read_tables(spark, data_dir, RESULTS, BIOS, EDITIONS)
    return compute_prior_averages(to_silver(results), to_silver(bios), editions)


def prior_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each result with the athlete's performance history before that contest."""
    return compute_prior_form(read_table(spark, data_dir, RESULTS))
