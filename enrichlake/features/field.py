"""Features that compare an entrant with the other entrants in the same contest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.functions.values import as_finite
from enrichlake.operators.cleaning import all_numeric
from enrichlake.operators.joins import null_safe_join
from enrichlake.operators.ordered import OrderedGroups, Scan, sum_aggregate
from enrichlake.schemas import BIOS, MEASURES, RESULTS
from enrichlake.sources.tables import read_tables


def compute_field_relative_features(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Count each entrant's taller and heavier competitors, and average all competitors' measures.

    Only entrants with a finite height and weight are included. Ranking within each contest
    avoids a self-join.
    """
    measurements = (
        bios.where(all_numeric(finite=True))
        .groupBy("athlete_id")
        .agg(*(F.max(as_finite(F.col(m))).alias(m) for m in MEASURES))
    )
    entries = results.select("result_id", "athlete_id").distinct()
    entrants = null_safe_join(entries, measurements, ["athlete_id"])
    contests = OrderedGroups.of(entrants, ["result_id"], origin=results)
    ranked = (
        contests.scan(_build_ranking_scan("height"))
        .scan(_build_ranking_scan("weight"))
        .rows()
    )

    n_others = (
        F.col("height_n_less") + F.col("height_n_equal") + F.col("height_n_more") - 1
    )
    # Sum the others directly: subtracting an extreme outlier from the total would lose precision.
    others_total = {
        m: F.col(f"{m}_sum_less")
        + (F.col(f"{m}_n_equal") - 1) * F.col(m)
        + F.col(f"{m}_sum_more")
        for m in MEASURES
    }
    return ranked.select(
        *entrants.columns,
        n_others.alias("n_others"),
        F.col("height_n_more").alias("n_taller"),
        F.col("weight_n_more").alias("n_heavier"),
        *(
            F.try_divide(others_total[m], n_others).alias(f"others_{m}")
            for m in MEASURES
        ),
    )


def _build_ranking_scan(measure: str) -> Scan:
    count_agg = sum_aggregate(F.lit(1))
    sum_agg = sum_aggregate(F.col(measure))
    return Scan(
        F.col(measure),
        before={f"{measure}_n_less": count_agg, f"{measure}_sum_less": sum_agg},
        tied={f"{measure}_n_equal": count_agg},
        after={f"{measure}_n_more": count_agg, f"{measure}_sum_more": sum_agg},
    )


def field_relative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entrant's height and weight with those of the others in the same contest."""
    return compute_field_relative_features(*read_tables(spark, data_dir, RESULTS, BIOS))
