"""Tests for the physical plan properties that the jobs rely on at scale."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.catalog import JOBS
from enrichlake.operators.joins import (
    null_safe_join,
    join_summary,
    is_estimated_large,
    prefilter_dimension,
)
from enrichlake.operators.messages import parse_results
from enrichlake.operators.ordered import OrderedGroups, Scan, sum_aggregate
from enrichlake.plans.enrichment import publish_table
from enrichlake.schemas import RESULT_MESSAGES
from enrichlake.sources.tables import read_table, repartition_small_file
from enrichlake.streaming.enrichment import enriched_results
from tests.support import bios, configured, get_final_plan

N_ROWS = 300_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with half its rows on key 0, with broadcasts and coalescing disabled."""
    skew_conf = {
        settings.MAX_BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    key_col = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    with configured(spark, skew_conf):
        yield spark.range(N_ROWS, numPartitions=8).withColumn("k", key_col)


def get_max_partition_fraction(df) -> float:
    return (
        max(
            df.rdd.mapPartitions(
                lambda partition: [sum(1 for _ in partition)]
            ).collect()
        )
        / N_ROWS
    )


def test_averages_job_prunes_unused_columns(spark, tiny_dir):
    plan = get_final_plan(JOBS["avg_stats_running"](spark, tiny_dir))
    assert "IsNotNull(athlete_id)" in plan
    assert not any(
        unused in plan for unused in ("description", "athlete_name", "Python")
    )


def test_filters_on_parsed_fields_do_not_reparse_json(spark, tiny_dir):
    parsed_df = parse_results(
        read_table(spark, tiny_dir, RESULT_MESSAGES), "athlete_id", "sport"
    )
    plan = get_final_plan(parsed_df.where("athlete_id > 1 AND sport IS NOT NULL"))
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_only_single_file_paths_are_repartitioned(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    spark.range(N_ROWS, numPartitions=1).select(F.xxhash64("id")).write.parquet(
        table_dir
    )
    df = spark.read.parquet(table_dir)
    n_cores = spark.sparkContext.defaultParallelism
    repartitioned_df = repartition_small_file(df, df.inputFiles()[0])
    assert repartitioned_df.rdd.getNumPartitions() == (
        min(n_cores, 9) if n_cores > 2 else 1
    )
    assert repartition_small_file(df, table_dir) is df


def test_join_with_small_summary_avoids_shuffle(spark):
    df = spark.range(10**7).select((F.col("id") % 3).alias("k"), "id")
    joined_df = join_summary(df, df.groupBy("k").count(), ["k"]).where("id * count < 1")
    assert "hashpartitioning" not in get_final_plan(joined_df)


def test_dimension_is_prefiltered_only_when_keys_fit_broadcast(spark):
    dimension_df = spark.range(1000)
    with configured(spark, {settings.MAX_BROADCAST_BYTES: 100}):
        assert is_estimated_large(dimension_df) and not is_estimated_large(
            spark.range(3)
        )
        assert prefilter_dimension(dimension_df, spark.range(3), "id").count() == 3
        assert prefilter_dimension(dimension_df, spark.range(30), "id") is dimension_df


def test_skew_join_applies_when_other_side_is_aggregated_by_join_key(skewed):
    assert "skew=true" in get_final_plan(
        null_safe_join(skewed, skewed.groupBy("k").count(), ["k"])
    )


def test_key_that_becomes_hot_after_stream_start_is_split_across_partitions(
    spark, skewed, feed, runner
):
    bios_df = (
        spark.range(N_ROWS)
        .toDF("athlete_id")
        .withColumns(
            dict.fromkeys(("sex", "country_noc", "height", "weight"), F.lit("1"))
        )
    )
    max_fractions = []

    def record_skew(batch_df, _batch_id):
        max_fractions.append(get_max_partition_fraction(batch_df))

    live_runner = replace(runner, interval="0 seconds")
    query = enriched_results(feed.topic, bios_df).start(record_skew, live_runner)
    try:
        query.processAllAvailable()
        publish_table(skewed.toDF("result_id", "athlete_id"), feed.topic)
        # Wait twice: a trigger that polled just before the publish can end the first wait early.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert 0 < max(max_fractions) < 0.2


@pytest.mark.parametrize("position", ["id", "id / 1e12", "id * id * id"])
def test_ordered_scan_splits_hot_key_across_partitions(skewed, position):
    scan = Scan(F.expr(position), before={"n": sum_aggregate(F.lit(1))}, unique=True)
    assert (
        get_max_partition_fraction(OrderedGroups.of(skewed, ["k"]).scan(scan).rows())
        < 0.2
    )
