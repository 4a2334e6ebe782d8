"""Read and compact the output topic, where each snapshot contains all groups seen so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.operators.latest import filter_to_max, latest_per_key
from enrichlake.operators.messages import parse_stats
from enrichlake.operators.ordered import OrderedGroups
from enrichlake.operators.timelines import collapse_runs
from enrichlake.schemas import (
    AVERAGE_COLUMNS,
    GROUP_COLUMNS,
    MESSAGE_ID,
    STATS_MESSAGES,
)
from enrichlake.scratch import materialize, new_scratch_path
from enrichlake.sources.tables import write_new_table
from enrichlake.sources.topics import read_messages


def get_latest_snapshot(messages: DataFrame) -> DataFrame:
    """Return the distinct rows of the latest snapshot, even if it is still incomplete."""
    # Materializing the parsed rows is much cheaper than parsing them twice.
    stats = materialize(parse_stats(messages).drop(*MESSAGE_ID), "snapshots")
    return filter_to_max(stats, "snapshot_at").distinct()


def compact_snapshots(messages: DataFrame) -> DataFrame:
    """Compact snapshots into one row per group and period of unchanged averages."""
    deduplicated = latest_per_key(
        parse_stats(messages), [*GROUP_COLUMNS, "snapshot_at"], MESSAGE_ID
    )
    groups = OrderedGroups.of(
        materialize(deduplicated.drop(*MESSAGE_ID), "snapshots"), GROUP_COLUMNS
    )
    return collapse_runs(groups, "snapshot_at", F.struct(*AVERAGE_COLUMNS)).select(
        *GROUP_COLUMNS,
        "valid_from",
        "valid_to",
        *AVERAGE_COLUMNS,
        F.col("run_length").alias("n_snapshots")
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot from the log of published averages."""
    return get_latest_snapshot(read_messages(spark, data_dir, STATS_MESSAGES))


def snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshot log and write each group's averages with their validity periods."""
    periods = compact_snapshots(read_messages(spark, data_dir, STATS_MESSAGES))
    return write_new_table(periods, new_scratch_path(spark, "stats-history"))
