"""Tests for approximate counts and for reports that must stay exact without pairwise expansion."""

import random

import pytest
from pyspark.sql import functions as F

from enrichlake.duckdb_sql import normalize_text
from enrichlake.reports import duckdb_sql, teams
from enrichlake.reports.averages import compute_averages_cube
from enrichlake.reports.countries import (
    approx_athlete_counts,
    build_athlete_sketches,
    estimate_distinct_athletes,
)
from enrichlake.reports.rivals import compute_head_to_head
from enrichlake.schemas import RESULTS
from enrichlake.sources.tables import read_table, table_path
from tests.support import (
    assert_matches_sql,
    assert_rows,
    bios,
    configured,
    results,
    run_sql,
    tasks_per_stage,
)

SMALL_TASK_CONF = {"spark.enrichlake.rowsPerTask": 100}


@pytest.fixture(scope="module")
def overlapping_dir(spark, tmp_path_factory):
    """Return a data directory of variously sized contests and teams from a small athlete pool."""
    rng = random.Random(5)
    data_dir = str(tmp_path_factory.mktemp("overlapping"))
    rows = (
        {
            "result_id": result_id,
            "athlete_id": athlete_id,
            "country_noc": "QAA",
            "place": str(rng.randint(1, 4)),
            "is_team": result_id % 2 == 0,
        }
        for result_id in range(40)
        for athlete_id in rng.sample(range(120), rng.choice([1, 2, 3, 5, 8, 8, 20, 30]))
    )
    results(spark, *rows).write.parquet(table_path(data_dir, RESULTS))
    return data_dir


def create_contest_entries(spark, result_id: int, athlete_ids: range, is_team: bool):
    return spark.range(athlete_ids.start, athlete_ids.stop).select(
        F.lit(result_id).alias("result_id"),
        F.col("id").alias("athlete_id"),
        F.lit("QAA").alias("country_noc"),
        F.col("id").cast("string").alias("place"),
        F.lit(is_team).alias("is_team"),
    )


def test_cube_task_count_scales_with_athlete_count(spark):
    base_row = {"sport": "judo", "medal": "gold", "country_noc": "qaa"}
    results_df = results(spark, *(base_row | {"athlete_id": n} for n in range(400)))
    bios_df = bios(spark, *({"athlete_id": n, "height": str(n)} for n in range(400)))
    with configured(spark, SMALL_TASK_CONF), tasks_per_stage(spark) as task_counts:
        cube_df = compute_averages_cube(results_df, bios_df).select(
            "rolled_up", "n_athletes", "avg_height"
        )
        assert_rows(cube_df, [(level, 400, 199.5) for level in range(16)])
    assert max(task_counts) >= 16 * 400 / 100


@pytest.mark.parametrize("small_contest", [1, 5, 100])
def test_head_to_head_is_independent_of_contest_size_threshold(
    spark, overlapping_dir, small_contest
):
    head_to_head_df = compute_head_to_head(
        read_table(spark, overlapping_dir, RESULTS), small_contest
    )
    assert_matches_sql(head_to_head_df, overlapping_dir, duckdb_sql.HEAD_TO_HEAD)


def test_head_to_head_task_count_scales_with_matchup_count(spark):
    results_df = create_contest_entries(spark, 1, range(60), False).union(
        create_contest_entries(spark, 2, range(60), False)
    )
    expected = [(a, b, 2, 2, 0, 0) for b in range(60) for a in range(b)]
    with configured(spark, SMALL_TASK_CONF), tasks_per_stage(spark) as task_counts:
        assert_rows(compute_head_to_head(results_df.coalesce(1)), expected)
    assert max(task_counts) >= 2 * len(expected) / 100


def test_head_to_head_avoids_quadratic_join_for_large_contests(spark):
    first_contest_df = create_contest_entries(spark, 1, range(200_002), False)
    second_contest_df = create_contest_entries(spark, 2, range(200_000, 400_000), False)
    assert_rows(
        compute_head_to_head(first_contest_df.union(second_contest_df)),
        [(200_000, 200_001, 2, 2, 0, 0)],
    )


@pytest.mark.parametrize(
    ("small_team", "core_teams"), [(0, 1), (0, 8), (4, 2), (100, 8)]
)
def test_teammate_counts_are_independent_of_size_thresholds(
    spark, overlapping_dir, small_team, core_teams
):
    memberships_df = teams.get_team_memberships(
        read_table(spark, overlapping_dir, RESULTS)
    )
    expected_sql = f"SELECT athlete_id, n_teammates FROM ({duckdb_sql.TEAMMATE_GROUPS})"
    counts_df = teams.count_teammates(memberships_df, small_team, core_teams)
    assert_matches_sql(counts_df, overlapping_dir, expected_sql)


def test_count_teammates_avoids_quadratic_join_for_large_teams(spark):
    first_team_df = create_contest_entries(spark, 1, range(200_000), True)
    both_teams_df = first_team_df.union(
        create_contest_entries(spark, 2, range(50_000, 260_000), True)
    )
    counts_df = (
        teams.count_teammates(teams.get_team_memberships(both_teams_df))
        .groupBy("n_teammates")
        .count()
    )
    assert_rows(counts_df, [(199_999, 50_000), (259_999, 150_000), (209_999, 60_000)])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_athlete_counts_are_within_tolerance_at_every_grain(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT ['sport_country', 'sport', NULL, 'all'][grouping(s, c) + 1], s, c, count(*),
            count(DISTINCT athlete_id)
        FROM (SELECT {normalize_text("sport")} AS s, {normalize_text("country_noc")} AS c, athlete_id
              FROM athlete_event_results WHERE athlete_id IS NOT NULL)
        GROUP BY ROLLUP (s, c)""",
    )
    estimates = {
        tuple(row[:4]): row[4]
        for row in approx_athlete_counts(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(2, 0.05 * row[4]) for row in exact_rows
    )


def test_sketches_stay_small_and_deduplicate_athletes_across_editions(spark):
    results_df = create_contest_entries(spark, 1, range(300_000), False).withColumn(
        "sport", F.lit("Judo")
    )
    sketches_df = build_athlete_sketches(
        results_df.withColumn("edition_id", F.explode(F.lit([1, 2, None])))
    )
    assert sketches_df.agg(F.max(F.length("athletes"))).first()[0] < 17_000
    for row in estimate_distinct_athletes(sketches_df).collect():
        assert row.approx_athletes == pytest.approx(300_000, rel=0.03)
