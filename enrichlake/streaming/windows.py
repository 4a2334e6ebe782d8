"""Windowed aggregations: daily windows, seven-day sliding windows and session windows.

None of them requires a watermark. Which rows a watermark drops depends on processing order,
so a replay could produce different results from the live run. State either grows with the date
range or is stored in a table, and a late message simply updates the row it belongs to.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake.functions.outcomes import is_medal
from enrichlake.functions.text import normalize_text_columns
from enrichlake.functions.times import DAY_MICROS, MINUTE_MICROS, period_number, utc_day
from enrichlake.functions.values import as_instant
from enrichlake.operators.averages import PairAverages
from enrichlake.operators.messages import parse_results
from enrichlake.schemas import AVERAGE_COLUMNS, BIOS, MESSAGE_COLUMNS, RESULT_MESSAGES
from enrichlake.scratch import cached, new_scratch_path
from enrichlake.sources.averages_table import AveragesTable
from enrichlake.sources.batch_log import ParquetLog
from enrichlake.sources.keyed_table import KeyedTable
from enrichlake.sources.tables import read_table
from enrichlake.sources.topics import Topic, open_archived_topic
from enrichlake.streaming.runner import Runner
from enrichlake.streaming.upserts import upsert

DAILY_RULES = PairAverages(
    ("event_day", "sport", "sex"), from_dimension=("sex",), require_all=True
)


class DailyAverages:
    """Mean height and weight per UTC contest day, sport and sex.

    Messages with no event time, or sent more than ``max_delay_micros`` after it, are quarantined
    in the ``set_aside`` table instead of being aggregated.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_delay_micros: int = DAY_MICROS
    ):
        self.max_delay_micros = max_delay_micros
        self.days = AveragesTable(
            spark, f"{root}/days", DAILY_RULES, {"event_day": "date"}
        )
        columns = {**MESSAGE_COLUMNS, "reason": "string"}
        self.set_aside = ParquetLog(spark, f"{root}/set_aside", columns)

    def start(self, topic: Topic, bios: DataFrame, runner: Runner) -> StreamingQuery:
        """Start consuming an input topic."""

        def route_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                self.days.add(batch.where(F.col("reason").isNull()), bios, batch_id)
                self.set_aside.write(batch.where(F.col("reason").isNotNull()), batch_id)

        return runner.on_rows(self._judge(topic.stream()), route_batch)

    def read(self) -> DataFrame:
        """Return the daily averages, including days that may still be updated."""
        return self.days.read().select(*DAILY_RULES.groups, "n_pairs", *AVERAGE_COLUMNS)

    def _judge(self, messages: DataFrame) -> DataFrame:
        delay = F.unix_micros("msg_time") - F.unix_micros("event_time")
        reason = F.when(delay.isNull(), "no_event_time").when(
            delay > self.max_delay_micros, "late"
        )
        return (
            parse_results(messages, "athlete_id", "sport", "timestamp")
            .withColumn("event_time", as_instant(F.col("timestamp")))
            .withColumns({"event_day": utc_day("event_time"), "reason": reason})
            # Retain the payload only for quarantined messages to keep the cached batch small.
            .withColumn(
                "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
            )
            .drop("timestamp", "event_time")
        )


class SlidingMedalRate:
    """Medal rate per country over seven-day sliding windows starting at each UTC midnight.

    With a ``watermark`` such as ``"30 days"``, Spark evicts state for windows that ended that long
    before the latest event. Their rows stay in the table, but late messages no longer update them.
    """

    COLUMNS = {
        "window_start": "timestamp",
        "country_noc": "string",
        "n_messages": "bigint",
        "n_medals": "bigint",
        "medal_rate": "double",
    }

    def __init__(self, spark: SparkSession, path: str, watermark: str | None = None):
        self.watermark = watermark
        self.table = KeyedTable(
            spark, path, self.COLUMNS, ["window_start", "country_noc"]
        )

    def start(self, topic: Topic, runner: Runner) -> StreamingQuery:
        """Start consuming an input topic."""
        results = parse_results(
            topic.stream(), "medal", "country_noc", "timestamp"
        ).select(
            as_instant(F.col("timestamp")).alias("event_time"),
            *normalize_text_columns("country_noc"),
            is_medal().alias("won"),
        )
        if self.watermark:
            results = results.withWatermark("event_time", self.watermark)
        counts = results.groupBy(
            F.window("event_time", "7 days", "1 day"), "country_noc"
        ).agg(F.count("*").alias("n_messages"), F.count_if("won").alias("n_medals"))
        rates = counts.withColumns(
            {
                "window_start": F.col("window.start"),
                "medal_rate": F.col("n_medals") / F.col("n_messages"),
            }
        )
        return runner.on_groups(
            rates.select(*self.COLUMNS), partial(upsert, self.table), "update"
        )

    def read(self) -> DataFrame:
        """Return one row per window and country with at least one message."""
        return self.table.read()


class SessionWindows:
    """Session windows per message key, split by inactivity gaps longer than ``gap_micros``.

    Each batch is pre-aggregated into gap-sized time buckets, each of which falls within one session.
    The ordered scan therefore sees at most one row per bucket, even for a hot key. A late
    message can close the gap between two stored sessions, which are then merged.
    """

    COLUMNS = {
        "msg_key": "string",
        "first_time": "timestamp",
        "last_time": "timestamp",
        "n_messages": "bigint",
    }

    def __init__(
        self, spark: SparkSession, path: str, gap_micros: int = 10 * MINUTE_MICROS
    ):
        self.gap_micros = gap_micros
        self.table = KeyedTable(spark, path, self.COLUMNS, ["msg_key"])

    def start(self, topic: Topic, runner: Runner) -> StreamingQuery:
        """Start consuming a topic, reading only message keys and timestamps."""
        intervals = (
            topic.stream()
            .dropna(subset="msg_key")
            .select(
                "msg_key",
                F.col("msg_time").alias("first_time"),
                F.col("msg_time").alias("last_time"),
                F.lit(1).alias("n_messages"),
            )
        )
        return runner.on_rows(intervals, self._add)

    def read(self) -> DataFrame:
        """Return all sessions, including those that may still be extended."""
        return self.table.read()

    def _add(self, intervals: DataFrame, batch_id: int) -> None:
        buckets = _merge_sessions(
            intervals.withColumn("part", period_number("first_time", self.gap_micros))
        )
        self.table.merge(buckets, self._bridge, batch_id)

    def _bridge(self, stored: DataFrame, buckets: DataFrame) -> DataFrame:
        window = Window.partitionBy("msg_key").orderBy("first_time")
        previous_end = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = F.unix_micros("first_time") - F.unix_micros(previous_end)
        intervals = stored.unionByName(buckets).withColumn(
            "is_start", gap > self.gap_micros
        )
        return _merge_sessions(
            intervals.withColumn("part", F.count_if("is_start").over(window))
        )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    merged = intervals.groupBy("msg_key", "part").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("n_messages").alias("n_messages"),
    )
    return merged.drop("part")


def stream_daily_avg_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain mean height and weight per contest day, sport and sex, quarantining late messages."""
    daily = DailyAverages(spark, new_scratch_path(spark, "daily-averages"))
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    bios = read_table(spark, data_dir, BIOS)
    daily.start(topic, bios, Runner.from_start(spark)).awaitTermination()
    return daily.read()


def stream_sliding_medal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each country's medal rate over a seven-day sliding window."""
    rates = SlidingMedalRate(spark, new_scratch_path(spark, "medal-rates"))
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    rates.start(topic, Runner.from_start(spark)).awaitTermination()
    return rates.read()


def stream_contest_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each contest's messages into sessions separated by inactivity gaps."""
    sessions = SessionWindows(spark, new_scratch_path(spark, "bursts"))
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    sessions.start(topic, Runner.from_start(spark)).awaitTermination()
    return sessions.read()
