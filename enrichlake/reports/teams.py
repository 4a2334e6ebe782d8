"""Groups of athletes connected by shared teams, whose results are therefore not independent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichlake.functions.text import tidy
from enrichlake.operators.components import connected_components
from enrichlake.operators.joins import null_safe_join
from enrichlake.schemas import RESULTS
from enrichlake.scratch import materialize
from enrichlake.sources.tables import read_table

MAX_SMALL_TEAM_SIZE = 32
MAX_CORE_TEAMS = 8


def get_team_memberships(results_df: DataFrame) -> DataFrame:
    """Return distinct memberships with the team's ``size`` and minimum athlete ID (``anchor``).

    A ``team`` consists of one country's entrants in a team contest.
    """
    country = tidy("country_noc")
    team_results_df = results_df.where(
        F.col("is_team") & F.col("athlete_id").isNotNull() & (country != "")
    )
    members_df = team_results_df.select(
        "athlete_id", F.concat_ws("/", "result_id", country).alias("team")
    )
    members_df = members_df.distinct()
    teams_df = members_df.groupBy("team").agg(
        F.count("*").alias("size"), F.min("athlete_id").alias("anchor")
    )
    return null_safe_join(members_df, teams_df, ["team"])


def find_teammate_components(members_df: DataFrame) -> DataFrame:
    """Label each athlete with their connected component's minimum ID (``group_id``) and size.

    One edge from each member to the team's anchor gives the same components as all-pairs edges.
    """
    edges_df = members_df.select("athlete_id", "anchor").toDF("a", "b")
    components_df = materialize(
        connected_components(edges_df).toDF("athlete_id", "component"), "components"
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("athlete_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return null_safe_join(components_df, groups_df, ["component"]).drop("component")


def count_teammates(
    members_df: DataFrame,
    size_threshold: int = MAX_SMALL_TEAM_SIZE,
    max_core_teams: int = MAX_CORE_TEAMS,
) -> DataFrame:
    """Count each athlete's distinct teammates exactly, avoiding a full self-join of large teams.

    An athlete's *core* is their top ``max_core_teams`` large teams by size. The largest contributes
    its size directly. Additional members from the other core teams are counted once per distinct
    core. Only teams outside the core are expanded per athlete.
    """
    size_window = Window.partitionBy("athlete_id").orderBy(
        F.desc("size"), F.desc("team")
    )
    sorted_teams = F.sort_array(F.collect_list(F.struct("size", "team")), asc=False)
    large_teams_df = members_df.where(F.col("size") > size_threshold)
    cores_df = materialize(
        large_teams_df.withColumn("rank", F.row_number().over(size_window))
        .where(F.col("rank") <= max_core_teams)
        .groupBy("athlete_id")
        .agg(sorted_teams["team"].alias("core"), F.max("size").alias("first_size")),
        "cores",
    )

    other_core_teams_df = (
        cores_df.select("core")
        .distinct()
        .select(
            F.col("core").alias("owner"),
            F.slice("core", 1, 1).alias("counted"),
            F.explode(F.slice("core", 2, max_core_teams)).alias("team"),
        )
    )
    extra_counts_df = _count_remaining_teammates(
        other_core_teams_df, large_teams_df, large_teams_df
    ).withColumnRenamed("owner", "core")
    core_counts_df = null_safe_join(cores_df, extra_counts_df, ["core"], "left").select(
        "athlete_id", (F.col("first_size") + F.coalesce("n", F.lit(0))).alias("n")
    )

    non_core_teams_df = (
        members_df.join(cores_df, "athlete_id", "left")
        .where(F.col("core").isNull() | ~F.array_contains("core", F.col("team")))
        .select(
            F.col("athlete_id").alias("owner"), F.col("core").alias("counted"), "team"
        )
    )
    non_core_counts_df = _count_remaining_teammates(
        non_core_teams_df, members_df, large_teams_df
    ).withColumnRenamed("owner", "athlete_id")
    counts_by_athlete = core_counts_df.unionByName(non_core_counts_df).groupBy(
        "athlete_id"
    )
    return counts_by_athlete.agg((F.sum("n") - 1).alias("n_teammates"))


def _count_remaining_teammates(
    owner_teams_df: DataFrame, members_df: DataFrame, large_teams_df: DataFrame
) -> DataFrame:
    """Count distinct team members per ``owner`` as ``n``, excluding those in ``counted`` teams."""
    candidates_df = owner_teams_df.join(
        members_df.select("team", "athlete_id"), "team"
    ).select("owner", "athlete_id", F.explode_outer("counted").alias("team"))
    return (
        candidates_df.join(large_teams_df, ["team", "athlete_id"], "left")
        .groupBy("owner", "athlete_id")
        .agg((F.count("size") == 0).alias("is_uncounted"))
        .groupBy("owner")
        .agg(F.count_if("is_uncounted").alias("n"))
    )


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group athletes who are connected by shared teams."""
    members_df = materialize(
        get_team_memberships(read_table(spark, data_dir, RESULTS)), "memberships"
    )
    return find_teammate_components(members_df).join(
        count_teammates(members_df), "athlete_id"
    )
