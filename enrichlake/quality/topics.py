"""Consistency, completeness and timeliness checks for message topics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.functions.text import normalize_text_columns
from enrichlake.functions.times import MINUTE_MICROS
from enrichlake.functions.values import as_instant
from enrichlake.operators.cleaning import union_with_source
from enrichlake.operators.joins import null_safe_join
from enrichlake.operators.messages import parse_results, parse_stats
from enrichlake.operators.ordered import (
    OrderedGroups,
    Scan,
    max_aggregate,
    sum_aggregate,
)
from enrichlake.schemas import (
    AVERAGE_COLUMNS,
    GROUP_COLUMNS,
    MESSAGE_ID,
    RESULT_MESSAGES,
    RESULTS,
    STATS_MESSAGES,
)
from enrichlake.scratch import materialize
from enrichlake.sources.tables import read_table
from enrichlake.sources.topics import read_messages

# Lateness thresholds to compare, from one minute to thirty days.
DELAY_THRESHOLDS_MINUTES = (1, 10, 60, 6 * 60, 24 * 60, 7 * 24 * 60, 30 * 24 * 60)


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition."""
    messages = union_with_source(topics, "topic").select(
        "topic", *MESSAGE_ID, "msg_time"
    )
    previous = max_aggregate(F.struct("msg_offset", "msg_time"))
    scan = Scan(F.col("msg_offset"), before={"previous": previous}, unique=True)
    with_previous = (
        OrderedGroups.of(messages, ["topic", "msg_partition"]).scan(scan).rows()
    )
    first_missing = F.col("previous.msg_offset") + 1
    return with_previous.where(first_missing < F.col("msg_offset")).select(
        "topic",
        "msg_partition",
        first_missing.alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        (F.col("msg_offset") - first_missing).alias("n_missing"),
        F.col("previous.msg_time").alias("time_before"),
        F.col("msg_time").alias("time_after"),
    )


def reconcile_topic_with_table(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Return the (result_id, athlete_id) keys whose row counts differ between topic and table.

    Only contests present in the topic are compared, because topic retention removes old messages.
    """
    key_cols = ("result_id", "athlete_id")
    parsed = parse_results(messages, *key_cols).dropna(subset="result_id")
    topic_counts = materialize(
        parsed.groupBy(*key_cols).agg(F.count("*").alias("n_topic")), "sent"
    )
    contests = topic_counts.select("result_id").distinct()
    table_rows = null_safe_join(
        results.select(*key_cols), contests, ["result_id"], "left_semi"
    )
    n_table = F.col("n_table")
    n_topic = F.col("n_topic")
    status = (
        F.when(n_topic == 0, "only_table")
        .when(n_table == 0, "only_topic")
        .when(n_topic > n_table, "more_in_topic")
        .otherwise("more_in_table")
    )
    return (
        table_rows.withColumns({"n_table": F.lit(1), "n_topic": F.lit(0)})
        .unionByName(topic_counts.withColumn("n_table", F.lit(0)))
        .groupBy(*key_cols)
        .agg(F.sum(n_table).alias("n_table"), F.sum(n_topic).alias("n_topic"))
        .where(n_table != n_topic)
        .withColumn("status", status)
    )


def count_late_messages(
    messages: DataFrame, thresholds: Sequence[int] = DELAY_THRESHOLDS_MINUTES
) -> DataFrame:
    """Count messages per sport whose delay from event time exceeds each threshold (in minutes).

    Messages without an event time are not counted.
    """
    delay = F.unix_micros("msg_time") - F.unix_micros(as_instant(F.col("timestamp")))
    delays = parse_results(messages, "sport", "timestamp").withColumn("delay", delay)
    threshold_counts = (
        F.struct(
            F.lit(minutes).alias("limit_minutes"),
            F.count("delay").alias("n_messages"),
            F.count_if(F.col("delay") > minutes * MINUTE_MICROS).alias("n_late"),
        )
        for minutes in thresholds
    )
    return (
        delays.groupBy(*normalize_text_columns("sport"))
        .agg(F.array(*threshold_counts).alias("limits"))
        .select("sport", F.inline("limits"))
        .where(F.col("n_messages") > 0)
        .withColumn("late_share", F.col("n_late") / F.col("n_messages"))
    )


def check_snapshot_completeness(messages: DataFrame) -> DataFrame:
    """Count the total, new, missing and ambiguous groups in each snapshot of an output topic.

    A snapshot should contain every group from earlier snapshots, each with one pair of averages.
    """
    averages = F.struct(*AVERAGE_COLUMNS)
    published_groups = materialize(
        parse_stats(messages)
        .groupBy("snapshot_at", *GROUP_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            (F.min(averages) != F.max(averages)).alias("is_ambiguous"),
        ),
        "sent-groups",
    )
    first_seen = published_groups.groupBy(*GROUP_COLUMNS).agg(
        F.min("snapshot_at").alias("snapshot_at")
    )
    snapshots = (
        published_groups.unionByName(first_seen, allowMissingColumns=True)
        .groupBy(F.lit("all").alias("topic"), "snapshot_at")
        .agg(
            F.sum("n").alias("n_messages"),
            F.count("n").alias("n_groups"),
            F.count_if(F.col("n").isNull()).alias("n_new"),
            F.count_if("is_ambiguous").alias("n_ambiguous"),
        )
    )
    running_totals = {"n_known": sum_aggregate(F.col("n_new"))}
    scan = Scan(F.unix_micros("snapshot_at"), before=running_totals, unique=True)
    scanned = (
        OrderedGroups.of(materialize(snapshots, "snapshots"), ["topic"])
        .scan(scan)
        .rows()
    )
    n_missing = F.col("n_known") + F.col("n_new") - F.col("n_groups")
    return scanned.withColumn("n_missing", n_missing).drop("topic", "n_known")


def message_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of messages each lateness threshold would exclude, to help choose one."""
    return count_late_messages(read_messages(spark, data_dir, RESULT_MESSAGES))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for incomplete, duplicated or inconsistent published snapshots."""
    return check_snapshot_completeness(read_messages(spark, data_dir, STATS_MESSAGES))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps in both topics, which the streaming queries silently skip."""
    topics = (RESULT_MESSAGES, STATS_MESSAGES)
    return find_offset_gaps(
        {topic: read_table(spark, data_dir, topic) for topic in topics}
    )


def topic_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that are missing or duplicated in the input topic, or missing from the table."""
    messages = read_messages(spark, data_dir, RESULT_MESSAGES)
    return reconcile_topic_with_table(messages, read_table(spark, data_dir, RESULTS))
