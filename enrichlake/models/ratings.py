"""Per-sport Elo ratings of athletes, updated yearly from their individual contests.

A rating change is proportional to the actual minus the expected share of opponents beaten.
Neither term requires shuffling pairs of entrants. The actual score comes from ranking places.
The expected score is an exact sum over the contest's distinct ratings, which are split into
tiles of bounded size so that a large contest is distributed across many tasks.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichlake.functions.outcomes import place_number
from enrichlake.functions.text import normalize_text_columns, tidy
from enrichlake.functions.times import utc_year
from enrichlake.operators.joins import null_safe_join
from enrichlake.operators.ordered import OrderedGroups, Scan, sum_aggregate
from enrichlake.schemas import RESULTS
from enrichlake.scratch import materialize, new_scratch_path
from enrichlake.sources.batch_log import ParquetLog
from enrichlake.sources.tables import read_table

# Standard Elo constants: the initial rating, the maximum gain per contest, and the rating
# difference that makes a win ten times as likely as a loss.
INITIAL_RATING = 1500.0
K_FACTOR = 32.0
ELO_SCALE = 400.0

RATINGS_PER_TILE = 256

# The ids come first because sorting is fastest with a high-cardinality leading key.
_ATHLETE_KEYS = ["athlete_id", "sport_no"]
_CONTEST_KEYS = ["result_id", "sport_no", "held_year"]
_RATING_COLUMNS = {
    "sport_no": "bigint",
    "athlete_id": "bigint",
    "rating": "double",
    "n_contests": "bigint",
    "next_year": "int",
}


def rate_athletes(
    results: DataFrame, ratings_per_tile: int = RATINGS_PER_TILE
) -> DataFrame:
    """Compute the final rating and contest count for each athlete in each sport.

    Each rating is logged with the athlete's next active year, so processing a year shuffles at most
    one rating per active athlete, regardless of history length. A null ``next_year`` marks a
    final rating.
    """
    spark = results.sparkSession
    sports = _assign_sport_ids(results)
    entries = materialize(
        _compute_outcomes(results, sports), "entries", "held_year", rebalance=False
    )
    seasons = materialize(
        _build_athlete_seasons(entries), "seasons", "held_year", rebalance=False
    )
    log = ParquetLog(spark, new_scratch_path(spark, "ratings"), _RATING_COLUMNS)
    for (year,) in sorted(seasons.select("held_year").distinct().collect()):
        in_year = F.col("held_year") == year
        prior_ratings = (
            log.read()
            .where(F.col("next_year") == year)
            .select(*_ATHLETE_KEYS, "rating")
        )
        rated = null_safe_join(
            entries.where(in_year),
            prior_ratings.hint("shuffle_hash"),
            _ATHLETE_KEYS,
            "left",
        )
        # Only rating differences matter, so ratings are stored as offsets from INITIAL_RATING.
        new_ratings = _compute_year_end_ratings(
            rated.fillna(0.0, "rating"), ratings_per_tile
        )
        log.write(
            seasons.where(in_year).join(
                new_ratings.hint("shuffle_hash"), _ATHLETE_KEYS
            ),
            year,
        )
    final_ratings = (
        log.read().where(F.col("next_year").isNull()).join(sports, "sport_no")
    )
    rating = (INITIAL_RATING + F.col("rating")).alias("rating")
    return final_ratings.select("sport", "athlete_id", rating, "n_contests")


def _assign_sport_ids(results: DataFrame) -> DataFrame:
    """Materialize a surrogate key per sport, cheaper to hash, sort and shuffle than its name."""
    names = (
        results.select("sport")
        .distinct()
        .select(*normalize_text_columns("sport"))
        .distinct()
    )
    return materialize(
        names.withColumn("sport_no", F.monotonically_increasing_id()), "sports"
    )


def _build_athlete_seasons(entries: DataFrame) -> DataFrame:
    """Return the cumulative contest count and next active year per athlete, sport and year."""
    athlete_window = Window.partitionBy(*_ATHLETE_KEYS).orderBy("held_year")
    cumulative_window = athlete_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    yearly = entries.groupBy(*_ATHLETE_KEYS, "held_year").agg(
        F.count("*").alias("n_contests")
    )
    return yearly.withColumns(
        {
            "n_contests": F.sum("n_contests").over(cumulative_window),
            "next_year": F.lead("held_year").over(athlete_window),
        }
    )


def _compute_outcomes(results: DataFrame, sports: DataFrame) -> DataFrame:
    """Compute ``field_size`` and opponents ``beaten`` per entrant, counting a tie as half a win."""
    valid = results.where(~F.col("is_team")).dropna(
        subset=["athlete_id", "result_id", "held_at"]
    )
    with_sport_ids = valid.withColumn("sport", tidy("sport")).join(sports, "sport")
    placements = with_sport_ids.select(
        "sport_no",
        utc_year("held_at").alias("held_year"),
        "result_id",
        "athlete_id",
        place_number().alias("place"),
    )
    # Filter after aggregating so that each place is parsed only once.
    best_places = placements.groupBy(*_CONTEST_KEYS, "athlete_id").agg(
        F.min("place").alias("place")
    )
    entries = best_places.where(F.col("place").isNotNull())
    count = sum_aggregate(F.lit(1))
    rank_scan = Scan(
        F.col("place"),
        before={"ahead": count},
        tied={"level": count},
        after={"behind": count},
    )
    ranked = (
        OrderedGroups.of(entries, _CONTEST_KEYS, origin=placements)
        .scan(rank_scan)
        .rows()
    )
    return ranked.select(
        *_CONTEST_KEYS,
        "athlete_id",
        (F.col("ahead") + F.col("level") + F.col("behind")).alias("field_size"),
        (F.col("behind") + (F.col("level") - 1) / 2).alias("beaten"),
    ).where(F.col("field_size") > 1)


def _compute_year_end_ratings(entrants: DataFrame, ratings_per_tile: int) -> DataFrame:
    """Compute each athlete's rating after one year of contests."""
    tile_keys = ["result_id", "sport_no", "tile"]
    n_tiles = F.ceil(F.col("field_size") / ratings_per_tile)
    # Repartition once so that the count and the join share a shuffle.
    rating_counts = (
        entrants.withColumn("tile", F.pmod(F.xxhash64("rating"), n_tiles))
        .repartition(*tile_keys)
        .groupBy(*tile_keys, F.col("rating").alias("opposed"))
        .count()
    )
    replicated = entrants.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    # Entrants are also paired with themselves, where actual and expected scores are both 0.5.
    mean_outcome = (F.col("beaten") + 0.5) / F.col("field_size")
    scaled_rating_diff = (F.col("opposed") - F.col("rating")) * (
        math.log(10) / ELO_SCALE
    )
    residual = F.col("count") * (mean_outcome - 1 / (1 + F.exp(scaled_rating_diff)))
    rating_delta = K_FACTOR * F.sum(residual / (F.col("field_size") - 1))
    matchups = replicated.join(rating_counts.hint("shuffle_hash"), tile_keys)
    return matchups.groupBy(*_ATHLETE_KEYS).agg(
        (F.first("rating") + rating_delta).alias("rating")
    )


def athlete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sport Elo ratings of athletes from the results table."""
    return rate_athletes(read_table(spark, data_dir, RESULTS))
