"""Tests for the models: brute-force comparisons, defining equations and holdout accuracy."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from enrichlake.duckdb_sql import PLACE, normalize_text, to_utc
from enrichlake.models.physique import cluster_body_types, physique_clusters
from enrichlake.models.prices import MARGIN, contest_win_odds
from enrichlake.models.ratings import rate_athletes
from enrichlake.models.strength import country_strength
from enrichlake.schemas import RESULTS
from enrichlake.sources.tables import read_table
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows,
    parse_utc,
    bios,
    configured,
    results,
    run_sql,
    tasks_per_stage,
)

EXAMPLE_SCHEMA = (
    "sport string, held_year int, sex string, country_noc string, "
    "height double, weight double, won int"
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(spark, request):
    """Yield the sample data with default settings, or edge-case data with large-data settings."""
    with configured(spark, LARGE_DATA_CONF if request.param == "odd_dir" else {}):
        yield request.getfixturevalue(request.param)


def query_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, query)
    return pd.DataFrame(rows, columns=columns)


@pytest.mark.parametrize("tile_ratings", [10_000, 3], ids=["one tile", "many tiles"])
def test_elo_ratings_match_brute_force(spark, data_dir, tile_ratings):
    _, entries = run_sql(
        data_dir,
        f"""SELECT year({to_utc("held_at")}), {normalize_text("sport")}, result_id, athlete_id, min({PLACE})
        FROM athlete_event_results WHERE NOT is_team GROUP BY ALL""",
    )
    contests_by_year = defaultdict(lambda: defaultdict(dict))
    for year, sport, result_id, athlete_id, place in (
        row for row in entries if None not in row
    ):
        contests_by_year[year][sport, result_id][sport, athlete_id] = place
    ratings = defaultdict(lambda: 1500.0)
    n_contests = Counter()
    for year in sorted(contests_by_year):
        prior_ratings = ratings.copy()
        for places in (
            contest for contest in contests_by_year[year].values() if len(contest) > 1
        ):
            n_contests.update(places.keys())
            for athlete, opponent in permutations(places, 2):
                outcome = (places[athlete] < places[opponent]) + (
                    places[athlete] == places[opponent]
                ) / 2
                expected = 1 / (
                    1 + 10 ** ((prior_ratings[opponent] - prior_ratings[athlete]) / 400)
                )
                ratings[athlete] += 32 * (outcome - expected) / (len(places) - 1)

    actual_df = rate_athletes(read_table(spark, data_dir, RESULTS), tile_ratings)
    assert_rows(
        actual_df,
        [(*key, ratings[key], n) for key, n in n_contests.items()],
        tolerance=1e-12,
    )


def test_elo_ratings_match_brute_force_for_large_contest(spark):
    rng = np.random.default_rng(1)
    ratings = np.full(3000, 1500.0)
    rows = []
    for year in (2023, 2024):
        places = rng.integers(1, 2500, len(ratings))
        outcomes = (1 + np.sign(places - places[:, None])) / 2
        expected = 1 / (1 + 10 ** ((ratings - ratings[:, None]) / 400))
        ratings = ratings + 32 * (outcomes - expected).sum(axis=1) / (len(ratings) - 1)
        contest = {
            "sport": "run",
            "is_team": False,
            "held_at": parse_utc(f"{year}-06-01"),
        }
        rows += [
            contest | {"athlete_id": n, "place": str(place)}
            for n, place in enumerate(places)
        ]
    actual_df = rate_athletes(results(spark, *rows)).select("athlete_id", "rating")
    assert_rows(actual_df, enumerate(ratings.tolist()), tolerance=1e-12)


def create_head_to_head_results(spark, *matchups: tuple[int, int, int]):
    """Create a results DataFrame with one contest per (year, winner, loser) tuple."""
    rows = (
        {
            "result_id": result_id,
            "athlete_id": athlete_id,
            "place": str(place),
            "sport": "judo",
        }
        | {"is_team": False, "held_at": parse_utc(f"{year}-06-01")}
        for result_id, (year, *athlete_ids) in enumerate(matchups)
        for place, athlete_id in enumerate(athlete_ids, 1)
    )
    return results(spark, *rows)


def test_rating_carries_forward_over_inactive_years(spark):
    actual_df = rate_athletes(
        create_head_to_head_results(
            spark, (1896, 1, 2), (1900, 3, 4), (1900, 3, 4), (2024, 2, 1)
        )
    )
    rating_delta = 32 * (1 - 1 / (1 + 10 ** (32 / 400)))
    ratings = {1: 1516 - rating_delta, 2: 1484 + rating_delta, 3: 1532.0, 4: 1468.0}
    assert_rows(
        actual_df,
        [("judo", athlete_id, rating, 2) for athlete_id, rating in ratings.items()],
    )


def test_extra_rating_year_adds_bounded_number_of_stages(spark, as_if_large):
    def count_stages(n_years: int) -> int:
        with tasks_per_stage(spark) as stages:
            rate_athletes(
                create_head_to_head_results(
                    spark, *((2000 + n, 1, 2) for n in range(n_years))
                )
            ).collect()
        return len(stages)

    assert 0 < count_stages(3) - count_stages(2) <= 8


def test_strengths_satisfy_bradley_terry_equations(spark, data_dir):
    _, games = run_sql(
        data_dir,
        f"""WITH standings AS (
            SELECT {normalize_text("sport")} AS s, result_id, {normalize_text("country_noc")} AS c, min({PLACE}) AS best
            FROM athlete_event_results WHERE s <> '' AND c <> ''
            GROUP BY ALL HAVING best IS NOT NULL)
        SELECT s, a.c, b.c, CAST(1 + sign(b.best - a.best) AS DOUBLE) / 2
        FROM standings a JOIN standings b USING (s, result_id) WHERE a.c <> b.c""",
    )
    fitted_rows = country_strength(spark, data_dir).collect()
    strengths = {(row.sport, row.country_noc): row.strength for row in fitted_rows}
    games_by_team = defaultdict(list)
    for sport, country, opponent, outcome in games:
        games_by_team[sport, country].append((outcome, strengths[sport, opponent]))

    assert len(fitted_rows) == len(games_by_team)
    for sport, country, n_games, wins, s in fitted_rows:
        outcomes, opponent_strengths = zip(*games_by_team[sport, country])
        assert (n_games, wins) == (len(outcomes), sum(outcomes))
        expected_wins = 2 * s / (s + 1) + sum(s / (s + t) for t in opponent_strengths)
        assert expected_wins == pytest.approx(wins + 1, rel=1e-10)


def test_every_entrant_has_odds_and_contest_probabilities_sum_to_one(spark, data_dir):
    odds_df = contest_win_odds(spark, data_dir)
    assert_matches_sql(
        odds_df.select("result_id", "athlete_id", "n_entrants"),
        data_dir,
        f"""SELECT result_id, athlete_id, count(*) OVER (PARTITION BY result_id) AS n_entrants
        FROM (SELECT DISTINCT result_id, athlete_id, CASE WHEN coalesce(athlete_id, 1) = 1
                  THEN trim(lower(athlete_name), ' ' || chr(9) || chr(160)) END
              FROM athlete_event_results WHERE NOT is_team AND year({to_utc("held_at")}) >= 2024)""",
    )
    odds_pdf = odds_df.toPandas()
    win_prob = odds_pdf["win_probability"]
    assert (win_prob > 0).all() and np.allclose(
        win_prob.groupby(odds_pdf["result_id"]).sum(), 1
    )
    assert np.allclose(
        1 / odds_pdf["decimal_odds"], (win_prob * (1 + MARGIN)).clip(upper=1)
    )
    assert np.allclose((win_prob * odds_pdf["n_entrants"])[~odds_pdf["is_modelled"]], 1)


def test_win_probabilities_beat_uniform_baseline_on_holdout(spark, sample_dir):
    winners_pdf = query_to_pandas(
        sample_dir,
        f"""SELECT DISTINCT result_id, athlete_id FROM athlete_event_results
        WHERE {normalize_text("medal")} = 'gold' AND athlete_id IS NOT NULL""",
    )
    winner_odds_pdf = contest_win_odds(spark, sample_dir).toPandas().merge(winners_pdf)
    assert (
        np.log(
            winner_odds_pdf["win_probability"] * winner_odds_pdf["n_entrants"]
        ).mean()
        > 0
    )


def assert_stable_clusters(points: pd.DataFrame) -> None:
    for _, group in points.groupby("sex", dropna=False):
        features = group[["height", "weight"]]
        centroids = features.groupby(group["cluster_no"]).mean()
        assert list(centroids.index) == list(
            range(1, min(5, len(features.drop_duplicates())) + 1)
        )
        assert (
            centroids.round(9)
            .sort_values(["height", "weight"])
            .index.equals(centroids.index)
        )
        assigned_centroids = group[["centre_height", "centre_weight"]].to_numpy()
        assert np.allclose(assigned_centroids, centroids.loc[group["cluster_no"]])
        assigned_dists = np.linalg.norm(
            features.to_numpy() - assigned_centroids, axis=1
        )
        all_dists = np.linalg.norm(
            features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert (assigned_dists - all_dists.min(axis=1)).max() <= 0.5
        if len(group) >= 1000:
            assert (assigned_dists**2).sum() <= (
                (features - features.mean()) ** 2
            ).to_numpy().sum() / 3


def test_physique_clusters_are_stable_and_cover_all_valid_measurements(spark, data_dir):
    clustered_df = physique_clusters(spark, data_dir)
    assert_stable_clusters(clustered_df.toPandas())
    assert_matches_sql(
        clustered_df.select("athlete_id", "sex", "height", "weight"),
        data_dir,
        f"""FROM (SELECT DISTINCT athlete_id, {normalize_text("sex")} AS sex,
            TRY_CAST(height AS DOUBLE) AS height, TRY_CAST(weight AS DOUBLE) AS weight
            FROM athlete_bio)
        WHERE height BETWEEN 100 AND 250 AND weight BETWEEN 25 AND 250""",
    )


def test_near_identical_measurements_produce_no_empty_clusters(spark):
    similar_bios = (
        {"athlete_id": n, "height": f"170.0{n % 7}", "weight": "70"} for n in range(20)
    )
    assert_stable_clusters(cluster_body_types(bios(spark, *similar_bios)).toPandas())
