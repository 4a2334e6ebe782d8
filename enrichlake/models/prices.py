"""Convert medal probabilities into betting odds on the winner of each contest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.features.examples import athlete_features, build_examples
from enrichlake.functions.outcomes import unregistered_name
from enrichlake.functions.text import normalize_text_columns
from enrichlake.functions.times import start_of_year
from enrichlake.models import logistic
from enrichlake.models.medals import SPORT, train
from enrichlake.operators.joins import null_safe_join
from enrichlake.schemas import BIOS, RESULTS
from enrichlake.scratch import materialize
from enrichlake.sources.tables import read_tables

MARGIN = 0.08


def price_contests(
    entries: DataFrame, bios: DataFrame, models: DataFrame, margin: float = MARGIN
) -> DataFrame:
    """Compute ``win_probability`` and ``decimal_odds`` for each entrant in each contest.

    Entrants are scored independently, so probabilities are normalized to sum to 1 per contest.
    The odds imply a total probability of 1 + ``margin`` and are floored at 1. An entrant without
    a plausible bio or a model has ``is_modelled`` false and gets the mean of the modelled entrants.
    Entrants with the shared id or a null id are distinguished by ``unregistered_name``.
    """
    entrant_keys = ("result_id", "athlete_id", "unregistered_name")
    named_entries = entries.withColumn("unregistered_name", unregistered_name())
    normalized = named_entries.select(
        *entrant_keys, *normalize_text_columns("sport", "country_noc")
    )
    features = athlete_features(bios).drop("country_noc").distinct()
    enriched = normalized.distinct().join(features, "athlete_id", "left")
    scored = logistic.score(enriched, models, SPORT).groupBy(*entrant_keys)
    entrants = materialize(scored.agg(F.avg("probability").alias("chance")), "entrants")
    contest_stats = entrants.groupBy("result_id").agg(
        F.count("*").alias("n_entrants"), F.avg("chance").alias("mean_chance")
    )
    win_prob = F.coalesce(F.col("chance") / F.col("mean_chance"), F.lit(1.0)) / F.col(
        "n_entrants"
    )
    return null_safe_join(entrants, contest_stats, ["result_id"]).select(
        *entrant_keys,
        "n_entrants",
        F.col("chance").isNotNull().alias("is_modelled"),
        win_prob.alias("win_probability"),
        F.greatest(1 / (win_prob * (1 + margin)), F.lit(1.0)).alias("decimal_odds"),
    )


def contest_win_odds(
    spark: SparkSession, data_dir: str, first_priced_year: int = 2024
) -> DataFrame:
    """Price individual contests from ``first_priced_year`` onward, training on earlier years."""
    results, bios = read_tables(spark, data_dir, RESULTS, BIOS)
    is_holdout = F.col("held_at") >= start_of_year(first_priced_year)
    models = materialize(
        train(build_examples(results.where(~is_holdout), bios)), "medal-models"
    )
    return price_contests(results.where(is_holdout & ~F.col("is_team")), bios, models)
