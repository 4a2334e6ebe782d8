"""Streaming upserts that maintain one current row per key, regardless of arrival order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake.operators.averages import STREAM_RULES
from enrichlake.operators.latest import latest_per_key
from enrichlake.operators.messages import parse_stats
from enrichlake.plans.bio_changes import is_delete
from enrichlake.schemas import (
    AVERAGE_COLUMNS,
    BIO_CHANGE_COLUMNS,
    BIO_CHANGES,
    BIO_VALUE_COLUMNS,
    BIOS,
    CHANGE_ORDER,
    GROUP_COLUMNS,
    MESSAGE_COLUMNS,
    MESSAGE_ID,
    RESULT_MESSAGES,
    STATS_FIELDS,
    STATS_MESSAGES,
    select_columns,
)
from enrichlake.scratch import new_scratch_path
from enrichlake.sources.keyed_table import KeyedTable
from enrichlake.sources.tables import read_table, read_tables, stream_table
from enrichlake.sources.topics import Topic, open_archived_topic
from enrichlake.streaming.enrichment import stream_enriched_totals
from enrichlake.streaming.replay import create_batched_topic
from enrichlake.streaming.runner import Runner


def upsert(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert a batch into the table, replacing stored rows with matching keys."""
    table.merge(batch, label=batch_id)


def upsert_latest(
    table: KeyedTable,
    identity: Sequence[str],
    order: Sequence[str],
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Upsert a batch, keeping the latest stored or incoming row per ``identity`` by ``order``."""
    table.merge(
        latest_per_key(batch.select(*table.columns), identity, order),
        lambda stored, incoming: latest_per_key(
            stored.unionByName(incoming), identity, order
        ),
        batch_id,
    )


class ChangedGroupsUpserter:
    """Running averages with one row per group. Each batch upserts only the groups it changes."""

    def __init__(self, spark: SparkSession, path: str):
        columns = {
            **select_columns(STATS_FIELDS, *GROUP_COLUMNS),
            **STREAM_RULES.total_columns,
        }
        columns["last_msg_time"] = "timestamp"
        self.table = KeyedTable(spark, path, columns, GROUP_COLUMNS)

    def start(self, topic: Topic, bios: DataFrame, runner: Runner) -> StreamingQuery:
        """Start consuming an input topic."""
        return stream_enriched_totals(topic, bios).start(self._count_in, runner)

    def read(self) -> DataFrame:
        """Return the current averages."""
        averages = STREAM_RULES.means(self.table.read())
        return averages.select(
            *GROUP_COLUMNS, "n_pairs", *AVERAGE_COLUMNS, "last_msg_time"
        )

    def _count_in(self, totals: DataFrame, batch_id: int) -> None:
        def aggregate_totals(df: DataFrame) -> DataFrame:
            last_time = F.max("last_msg_time").alias("last_msg_time")
            return df.groupBy(*GROUP_COLUMNS).agg(*STREAM_RULES.sums(), last_time)

        changed = aggregate_totals(
            totals.withColumnRenamed("msg_time", "last_msg_time")
        )
        self.table.merge(
            changed,
            lambda stored, incoming: aggregate_totals(stored.unionByName(incoming)),
            batch_id,
        )


class CurrentStats:
    """Latest published averages per group. An older snapshot never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        columns = {
            **select_columns(STATS_FIELDS, *GROUP_COLUMNS, *AVERAGE_COLUMNS),
            "snapshot_at": "timestamp",
            **select_columns(MESSAGE_COLUMNS, *MESSAGE_ID),
        }
        self.table = KeyedTable(spark, path, columns, GROUP_COLUMNS)

    def start(self, topic: Topic, runner: Runner) -> StreamingQuery:
        """Start consuming an output topic."""
        write_batch = partial(
            upsert_latest, self.table, GROUP_COLUMNS, ("snapshot_at", *MESSAGE_ID)
        )
        return runner.on_rows(parse_stats(topic.stream()), write_batch)

    def read(self) -> DataFrame:
        """Return one row for each group ever published."""
        return self.table.read().drop(*MESSAGE_ID)


class CurrentBios:
    """The bio dimension with its change log applied.

    Deletes are retained as tombstones so that an older, late-arriving change cannot
    restore a deleted athlete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, BIO_CHANGE_COLUMNS, ["athlete_id"])

    def start(
        self, bios: DataFrame, changes: DataFrame, runner: Runner
    ) -> StreamingQuery:
        """Bootstrap the table from ``bios`` if it is new, then start applying the change stream."""
        if not self.table.version:
            snapshot = bios.select("athlete_id", *BIO_VALUE_COLUMNS).distinct()
            self.table.overwrite(
                self.table.read().unionByName(snapshot, allowMissingColumns=True)
            )
        write_batch = partial(upsert_latest, self.table, ["athlete_id"], CHANGE_ORDER)
        return runner.on_rows(changes, write_batch)

    def read(self) -> DataFrame:
        """Return the current bios. ``change_id`` is null for bios that have never changed."""
        return (
            self.table.read()
            .where(~is_delete())
            .select("athlete_id", *BIO_VALUE_COLUMNS, "change_id")
        )


def stream_changed_groups_upsert(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Replay the input topic in batches, upserting only the groups that each batch changes."""
    messages, bios = read_tables(spark, data_dir, RESULT_MESSAGES, BIOS)
    averages = ChangedGroupsUpserter(spark, new_scratch_path(spark, "averages"))
    topic = create_batched_topic(messages, n_batches)
    averages.start(topic, bios, Runner.from_start(spark)).awaitTermination()
    return averages.read()


def current_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the output topic into a serving table with one current row per group."""
    stats = CurrentStats(spark, new_scratch_path(spark, "current-stats"))
    topic = open_archived_topic(spark, data_dir, STATS_MESSAGES)
    stats.start(topic, Runner.from_start(spark)).awaitTermination()
    return stats.read()


def bio_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bio change log into the bio dimension as upserts and deletes."""
    dimension = CurrentBios(spark, new_scratch_path(spark, "current-bios"))
    bios = read_table(spark, data_dir, BIOS)
    changes = stream_table(spark, data_dir, BIO_CHANGES, BIO_CHANGE_COLUMNS)
    dimension.start(bios, changes, Runner.from_start(spark)).awaitTermination()
    return dimension.read()
