"""Registry of the streaming tables that a deployment can maintain, and their inputs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import methodcaller
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from enrichlake.deployment import Deployment
from enrichlake.functions.times import DAY_MICROS
from enrichlake.sources.batch_log import BATCH_ID
from enrichlake.sources.topics import Topic
from enrichlake.streaming.dead_letters import lost_messages
from enrichlake.streaming.deduplication import DeduplicatedAverages
from enrichlake.streaming.enrichment import enriched_results
from enrichlake.streaming.frequent_keys import FrequentKeys
from enrichlake.streaming.joined import JoinedStream
from enrichlake.streaming.lake import LandingLake, TopicLake
from enrichlake.streaming.odds import MedalPredictionPipeline
from enrichlake.streaming.registrations import PendingBioMatcher
from enrichlake.streaming.runner import Runner
from enrichlake.streaming.standings import AthleteForm, LiveMedalTable
from enrichlake.streaming.upserts import (
    ChangedGroupsUpserter,
    CurrentBios,
    CurrentStats,
)
from enrichlake.streaming.windows import SessionWindows, DailyAverages, SlidingMedalRate


class LiveTable:
    """Pairs a table class implementing ``start`` and ``read`` with the inputs to ``start``."""

    def __init__(
        self,
        kind: Callable[[SparkSession, str], Any],
        *inputs: Callable[[Deployment], Any],
    ):
        self.kind = kind
        self.inputs = inputs

    def start(
        self,
        deployment: Deployment,
        table_path: str,
        trigger_interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start the streaming queries that maintain the table at ``table_path``.

        The checkpoint is stored under the same path so that it is always reset with the table.
        """
        runner = Runner(f"{table_path}/_checkpoint", trigger_interval)
        inputs = [resolve_input(deployment) for resolve_input in self.inputs]
        queries = self.kind(deployment.spark, table_path).start(*inputs, runner)
        return queries if isinstance(queries, list) else [queries]

    def read(self, spark: SparkSession, table_path: str) -> DataFrame:
        """Read the current rows of the table at ``table_path``."""
        return self.kind(spark, table_path).read()


@dataclass(frozen=True)
class _AppendOnlyTable:
    derive: Callable[[Topic, DataFrame], JoinedStream]
    spark: SparkSession
    path: str

    def start(self, topic: Topic, bios_df: DataFrame, runner: Runner) -> StreamingQuery:
        return self.derive(topic, bios_df).append_to(self.path, runner)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(BATCH_ID)


_INPUT = methodcaller("topic", "input_topic")
_OUTPUT = methodcaller("topic", "output_topic")
_RESULTS = methodcaller("source_table", "results")
_BIOS = methodcaller("source_table", "bios")
_CHANGES = methodcaller("bio_changes")
_LANDING = methodcaller("entry", "landing")
_FIRST_LIVE_YEAR = methodcaller("entry", "first_live_year")

LIVE_TABLES = {
    "averages": LiveTable(ChangedGroupsUpserter, _INPUT, _BIOS),
    "averages-once": LiveTable(DeduplicatedAverages, _INPUT, _BIOS),
    "daily-averages": LiveTable(DailyAverages, _INPUT, _BIOS),
    "enriched-results": LiveTable(
        partial(_AppendOnlyTable, enriched_results), _INPUT, _BIOS
    ),
    "dead-letters": LiveTable(partial(_AppendOnlyTable, lost_messages), _INPUT, _BIOS),
    "late-registrations": LiveTable(
        partial(PendingBioMatcher, patience_micros=7 * DAY_MICROS),
        _INPUT,
        _CHANGES,
        _BIOS,
    ),
    "medal-table": LiveTable(LiveMedalTable, _INPUT),
    "medal-rate": LiveTable(SlidingMedalRate, _INPUT),
    "athlete-form": LiveTable(AthleteForm, _INPUT),
    "bursts": LiveTable(SessionWindows, _INPUT),
    "frequent-keys": LiveTable(FrequentKeys, _INPUT),
    "odds": LiveTable(
        MedalPredictionPipeline, _INPUT, _RESULTS, _BIOS, _FIRST_LIVE_YEAR
    ),
    "current-stats": LiveTable(CurrentStats, _OUTPUT),
    "current-bios": LiveTable(CurrentBios, _BIOS, _CHANGES),
    "topic-lake": LiveTable(TopicLake, _INPUT, _BIOS),
    "landing-lake": LiveTable(LandingLake, _LANDING),
}
