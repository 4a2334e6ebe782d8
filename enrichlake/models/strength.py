"""Bradley-Terry strengths of the countries in each sport.

Each pair of countries in a contest counts as one game, decided by their best places. A country of
strength s beats one of strength t with probability s / (s + t). Fitting needs only each country's
total wins and the pairwise game counts, so the input size depends on the number of country
codes rather than the number of contests.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.functions.outcomes import place_number
from enrichlake.functions.text import normalize_text_columns
from enrichlake.models.logistic import safe_step
from enrichlake.operators.joins import join_summary
from enrichlake.schemas import RESULTS
from enrichlake.sources.tables import read_table

_GAMES_SCHEMA = (
    "sport string, country_noc string, opponent string, n_games bigint, wins double"
)
_STRENGTHS_SCHEMA = (
    "sport string, country_noc string, n_games bigint, wins double, strength double"
)
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 500


def count_games(results: DataFrame) -> DataFrame:
    """Compute ``n_games`` for each sport, country and ``opponent``.

    The row where a country is its own opponent has zero games and holds its total ``wins``.
    Each sport's contests are hashed into shards of bounded size. A shard's games are counted
    with one matrix product, which avoids generating a row per game.
    """
    place = place_number().alias("place")
    placements = results.select(
        *normalize_text_columns("sport", "country_noc"), "result_id", place
    )
    standings = (
        placements.where((F.col("sport") != "") & (F.col("country_noc") != ""))
        .dropna(subset="place")
        .groupBy("sport", "result_id", "country_noc")
        .agg(F.min("place").alias("place"))
    )
    n_shards = F.ceil(F.count("*") / settings.max_group_rows(results.sparkSession))
    shard_counts = placements.groupBy("sport").agg(n_shards.alias("n_shards"))
    sharded = join_summary(standings, shard_counts, ["sport"]).select(
        *standings.columns, F.pmod(F.xxhash64("result_id"), "n_shards").alias("shard")
    )
    return (
        sharded.groupBy("sport", "shard")
        .applyInPandas(_count_shard_games, _GAMES_SCHEMA)
        .groupBy("sport", "country_noc", "opponent")
        .agg(F.sum("n_games").alias("n_games"), F.sum("wins").alias("wins"))
    )


def fit_strengths(games: DataFrame) -> DataFrame:
    """Fit the strength of each country with at least one game in the `count_games` output.

    Every country also gets one win and one loss against a dummy opponent of strength 1. This prior
    fixes the scale and keeps estimates finite for countries with no wins or no losses.
    """
    return (
        games.groupBy("sport")
        .applyInPandas(_fit_sport_strengths, _STRENGTHS_SCHEMA)
        .where("n_games > 0")
    )


def _count_shard_games(standings: pd.DataFrame) -> pd.DataFrame:
    contest_idx, contests = pd.factorize(standings["result_id"])
    country_idx, countries = pd.factorize(standings["country_noc"])
    incidence = np.zeros((len(contests), len(countries)))
    incidence[contest_idx, country_idx] = 1
    pair_counts = incidence.T @ incidence
    wins = standings.groupby("result_id")["place"].rank(ascending=False) - 1
    row_idx, col_idx = np.nonzero(pair_counts)
    return pd.DataFrame(
        {
            "sport": standings["sport"].iloc[0],
            "country_noc": countries[row_idx],
            "opponent": countries[col_idx],
            "n_games": np.where(
                row_idx == col_idx, 0, pair_counts[row_idx, col_idx]
            ).astype(np.int64),
            "wins": np.where(
                row_idx == col_idx, np.bincount(country_idx, wins)[row_idx], 0.0
            ),
        }
    )


def _fit_sport_strengths(table: pd.DataFrame) -> pd.DataFrame:
    matrix = table.pivot(
        index="country_noc", columns="opponent", values="n_games"
    ).fillna(0)
    totals = table.groupby(["sport", "country_noc"], as_index=False)[
        ["n_games", "wins"]
    ].sum()
    games = matrix.to_numpy(float)
    wins = totals["wins"].to_numpy()
    log_strength = np.zeros(len(wins))
    for _ in range(_MAX_ITERATIONS):
        win_prob = 1 / (1 + np.exp(log_strength[None, :] - log_strength[:, None]))
        win_prob_vs_dummy = 1 / (1 + np.exp(-log_strength))
        residuals = wins - (games * win_prob).sum(axis=1)
        # Residuals sum to zero in theory; subtract the mean so rounding error cannot shift the scale.
        gradient = residuals - residuals.mean() + 1 - 2 * win_prob_vs_dummy
        variance = games * win_prob * win_prob.T
        diagonal = variance.sum(axis=1) + 2 * win_prob_vs_dummy * (
            1 - win_prob_vs_dummy
        )
        newton_step = np.linalg.solve(np.diag(diagonal) - variance, gradient)
        max_logit_change = 2 * np.abs(newton_step).max()
        log_strength += newton_step * safe_step(max_logit_change)
        if max_logit_change <= _TOLERANCE:
            return totals.assign(strength=np.exp(log_strength))
    raise ArithmeticError(
        f"The strengths in {totals['sport'].iloc[0]} did not converge"
    )


def country_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the strength of each country in each sport from head-to-head results."""
    return fit_strengths(count_games(read_table(spark, data_dir, RESULTS)))
