"""Head-to-head records for athletes who have competed against each other more than once.

A self-join on contest is quadratic in the size of a mass-start event, and almost all of those
pairs never meet again. Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids this
blow-up while keeping the result exact. Contests are ordered by size, and each athlete's largest is
excluded from the self-join. If two athletes share two contests, the smaller is excluded for
neither, so the pair is still generated. At most one matchup per pair is missed, and a lookup
recovers it. The largest contest overall generates no pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.functions.outcomes import place_number
from enrichlake.operators.joins import null_safe_join
from enrichlake.operators.partitions import repartition_by_keys
from enrichlake.schemas import RESULTS
from enrichlake.scratch import materialize
from enrichlake.sources.tables import read_table

# Up to this size, self-joining a contest is cheaper than looking up its matchups afterwards.
MAX_SMALL_CONTEST_SIZE = 64

_PAIR_KEYS = ("athlete_a", "athlete_b")
_OUTCOME_CONDITIONS = {
    "wins_a": lambda place_a, place_b: place_a < place_b,
    "wins_b": lambda place_a, place_b: place_a > place_b,
    "n_ties": lambda place_a, place_b: place_a == place_b,
}


def compute_head_to_head(
    results_df: DataFrame, size_threshold: int = MAX_SMALL_CONTEST_SIZE
) -> DataFrame:
    """Count wins and ties for athlete pairs who both placed in multiple individual contests."""
    placements_df = results_df.where(~F.col("is_team")).select(
        "result_id", "athlete_id", place_number().alias("place")
    )
    best_place_df = (
        placements_df.dropna()
        .groupBy("result_id", "athlete_id")
        .agg(F.min("place").alias("place"))
    )
    entries_df = materialize(best_place_df, "entries")
    filtered_df = materialize(
        _exclude_largest_contests(entries_df, size_threshold), "kept-entries"
    )
    pair_stats_df = _add_excluded_matchup(
        _tally(filtered_df, size_threshold), entries_df
    )
    n_meetings = sum(map(F.col, _OUTCOME_CONDITIONS))
    return pair_stats_df.where(n_meetings > 1).select(
        *_PAIR_KEYS, n_meetings.alias("n_meetings"), *_OUTCOME_CONDITIONS
    )


def _with_large_contest_size(entries_df: DataFrame, size_threshold: int) -> DataFrame:
    sizes_df = entries_df.groupBy("result_id").agg(F.count("*").alias("size"))
    return null_safe_join(
        entries_df,
        sizes_df.where(F.col("size") > size_threshold),
        ["result_id"],
        "left",
    )


def _exclude_largest_contests(entries_df: DataFrame, size_threshold: int) -> DataFrame:
    """Return the entries to self-join, with each athlete's excluded entry in ``aside``."""
    large_entry = F.when(
        F.col("size").isNotNull(), F.struct("size", "result_id", "place")
    )
    repeat_athletes_df = (
        _with_large_contest_size(entries_df, size_threshold)
        .groupBy("athlete_id")
        .agg(F.max(large_entry).alias("aside"), F.count("*").alias("n_contests"))
        .where(F.col("n_contests") > 1)
        .drop("n_contests")
    )
    joined_df = null_safe_join(entries_df, repeat_athletes_df, ["athlete_id"])
    return joined_df.where(~F.col("result_id").eqNullSafe(F.col("aside.result_id")))


def _count_matchups(entries_df: DataFrame) -> int:
    sizes_df = entries_df.groupBy("result_id").agg(F.count("*").alias("size"))
    return (
        sizes_df.agg(F.sum(F.col("size") * (F.col("size") - 1))).first()[0] or 0
    ) // 2


def _tally(filtered_df: DataFrame, size_threshold: int) -> DataFrame:
    """Count wins and ties per pair in the filtered entries, salting contests that remain large.

    A pair's matchups come from different contests, so map-side aggregation would hold almost all
    of them in memory while combining very few. Repartition by pair before aggregating instead.
    """
    n_salt_buckets = F.coalesce(F.ceil(F.col("size") / size_threshold), F.lit(1))
    with_size_df = _with_large_contest_size(filtered_df, size_threshold)
    salt_by_side = {
        "a": F.explode(F.sequence(F.lit(0), n_salt_buckets - 1)),
        "b": F.pmod(F.xxhash64("athlete_id"), n_salt_buckets),
    }
    left_df, right_df = (
        with_size_df.select(
            "result_id",
            salt.alias("tile"),
            F.col("athlete_id").alias(f"athlete_{side}"),
            F.col("place").alias(f"place_{side}"),
            F.col("aside").alias(f"aside_{side}"),
        )
        for side, salt in salt_by_side.items()
    )
    places = F.col("place_a"), F.col("place_b")
    matchups_df = left_df.join(right_df, ["result_id", "tile"]).where(
        F.col("athlete_a") < F.col("athlete_b")
    )
    return (
        repartition_by_keys(matchups_df, _PAIR_KEYS, _count_matchups(filtered_df))
        .groupBy(*_PAIR_KEYS, "aside_a", "aside_b")
        .agg(
            *(
                F.count_if(condition(*places)).alias(name)
                for name, condition in _OUTCOME_CONDITIONS.items()
            )
        )
    )


def _add_excluded_matchup(pair_stats_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add the smaller of a pair's two excluded contests, if the opponent also competed in it.

    The larger one cannot be shared, since it would then be the largest contest for both athletes.
    Pairs with no contest to look up bypass the join.
    """
    a_is_smaller = F.col("aside_a") <= F.col("aside_b")
    contest_id = F.when(a_is_smaller, F.col("aside_a.result_id")).when(
        ~a_is_smaller, F.col("aside_b.result_id")
    )
    opponent_id = F.when(a_is_smaller, F.col("athlete_b")).otherwise(F.col("athlete_a"))
    candidates_df = pair_stats_df.where(
        (sum(map(F.col, _OUTCOME_CONDITIONS)) > 1) | contest_id.isNotNull()
    )
    materialized_df = materialize(candidates_df, "records")
    joined_df = materialized_df.where(contest_id.isNotNull()).join(
        entries_df,
        (contest_id == F.col("result_id")) & (opponent_id == F.col("athlete_id")),
        "left",
    )
    places = (
        F.when(a_is_smaller, F.col("aside_a.place")).otherwise(F.col("place")),
        F.when(a_is_smaller, F.col("place")).otherwise(F.col("aside_b.place")),
    )
    updated_df = joined_df.withColumns(
        {
            name: F.col(name) + F.when(condition(*places), 1).otherwise(0)
            for name, condition in _OUTCOME_CONDITIONS.items()
        }
    )
    return materialized_df.where(contest_id.isNull()).unionByName(
        updated_df.select(*materialized_df.columns)
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the head-to-head record for each athlete pair with more than one matchup."""
    return compute_head_to_head(read_table(spark, data_dir, RESULTS))
