"""Country reports: medal tables per edition and approximate distinct athlete counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichlake.functions.outcomes import medal_counts
from enrichlake.functions.text import normalize_text_columns, tidy
from enrichlake.schemas import EDITIONS, MEDALS, RESULTS
from enrichlake.scratch import new_scratch_path
from enrichlake.sources.tables import read_table, read_tables, write_new_table

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_SKETCH_BITS = 14


def rank_countries(results: DataFrame, editions: DataFrame) -> DataFrame:
    """Build each edition's medal table, counting each medal type once per country and contest."""
    awards = (
        results.select(
            "edition_id", "result_id", *normalize_text_columns("country_noc", "medal")
        )
        .where(F.col("medal").isin(*MEDALS) & (F.col("country_noc") != ""))
        .distinct()
    )
    counts = awards.groupBy("edition_id", "country_noc").agg(*medal_counts())
    rank_window = Window.partitionBy("edition_id").orderBy(*map(F.desc, MEDALS))
    return counts.join(editions, "edition_id").select(
        *counts.columns,
        F.rank().over(rank_window).alias("medal_rank"),
        F.col("country_noc").eqNullSafe(tidy("host_noc")).alias("is_host"),
    )


def build_athlete_sketches(results: DataFrame) -> DataFrame:
    """Count results and build an HLL sketch of athlete IDs per edition, sport and country."""
    return (
        results.dropna(subset="athlete_id")
        .groupBy("edition_id", *normalize_text_columns("sport", "country_noc"))
        .agg(
            F.count("*").alias("n_results"),
            F.hll_sketch_agg("athlete_id", _SKETCH_BITS).alias("athletes"),
        )
    )


def estimate_distinct_athletes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct athletes by sport and country, by sport, and overall.

    Merges sketches from `build_athlete_sketches`, which may cover any set of editions.
    """
    grouping_sets = [["sport", "country_noc"], ["sport"], []]
    grain = (
        F.when(F.grouping("sport") == 1, "all")
        .when(F.grouping("country_noc") == 1, "sport")
        .otherwise("sport_country")
    )
    estimates = sketches.groupingSets(grouping_sets, "sport", "country_noc").agg(
        grain.alias("grain"),
        F.sum("n_results").alias("n_results"),
        F.hll_sketch_estimate(F.hll_union_agg("athletes")).alias("approx_athletes"),
    )
    return estimates.select(
        "grain", "sport", "country_noc", "n_results", "approx_athletes"
    )


def medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries of each edition by medals, and flag the host."""
    return rank_countries(*read_tables(spark, data_dir, RESULTS, EDITIONS))


def approx_athlete_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct athlete counts by sport and country from per-edition HLL sketches."""
    sketches = build_athlete_sketches(read_table(spark, data_dir, RESULTS))
    return estimate_distinct_athletes(
        write_new_table(sketches, new_scratch_path(spark, "athlete-sketches"))
    )
