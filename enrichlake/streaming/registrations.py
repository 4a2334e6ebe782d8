"""Buffer results for unknown athletes until their registration arrives on the change stream.

Spark's stream-stream outer join requires watermarks, which silently drop late rows, and it never
emits its final unmatched rows. Here pending messages and registrations are stored in tables, so
a late message can still match any registration and the buffer can be flushed explicitly. Each
batch looks up only its own athletes and writes only the messages entering or leaving the buffer.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake.functions.times import DAY_MICROS, period_number
from enrichlake.operators.joins import (
    null_safe_join,
    is_estimated_large,
    prefilter_dimension,
)
from enrichlake.operators.messages import parse_results
from enrichlake.schemas import (
    BIO_CHANGE_COLUMNS,
    BIO_CHANGES,
    BIO_VALUE_COLUMNS,
    BIOS,
    MESSAGE_COLUMNS,
    MESSAGE_ID,
    RESULT_FIELDS,
    RESULT_MESSAGES,
    select_columns,
)
from enrichlake.scratch import cached, new_scratch_path
from enrichlake.sources.batch_log import BATCH_ID, ParquetLog
from enrichlake.sources.keyed_table import KeyedTable
from enrichlake.sources.tables import read_table, stream_table
from enrichlake.sources.topics import Topic, open_archived_topic
from enrichlake.streaming.runner import Runner

_FIELDS = select_columns(RESULT_FIELDS, "athlete_id", "sport", "medal")
_MESSAGE = {**select_columns(MESSAGE_COLUMNS, *MESSAGE_ID), **_FIELDS}
_PROFILE = select_columns(BIO_CHANGE_COLUMNS, "change_id", *BIO_VALUE_COLUMNS)
_REGISTRATION = {
    **select_columns(BIO_CHANGE_COLUMNS, "athlete_id", "changed_at"),
    **_PROFILE,
}


class PendingBioMatcher:
    """Matches messages for unknown athletes with bio inserts within ``reach_micros`` of them.

    A match is appended to ``output`` as soon as both sides have arrived. A message expires once
    the change stream is ``patience_micros`` past the end of its join window, or on `release` if no
    grace period is set. If it expires without a match, it is appended with a null profile.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        reach_micros: int = DAY_MICROS,
        patience_micros: int | None = None,
    ):
        self.reach_micros = reach_micros
        self.patience_micros = patience_micros
        self.registrations = KeyedTable(
            spark,
            f"{root}/registrations",
            {**_REGISTRATION, BATCH_ID: "bigint"},
            ["athlete_id"],
        )
        pending_schema = {**_MESSAGE, "msg_time": "timestamp"}
        self.waiting = KeyedTable(
            spark, f"{root}/waiting", pending_schema, ["athlete_id", *MESSAGE_ID]
        )
        self.output = ParquetLog(spark, f"{root}/output", {**_MESSAGE, **_PROFILE})

    def start(
        self, topic: Topic, changes: DataFrame, bios: DataFrame, runner: Runner
    ) -> StreamingQuery:
        """Start consuming an input topic and a bio change stream with a single checkpoint."""
        messages = parse_results(topic.stream(), *_FIELDS).select(*self.waiting.columns)
        events = messages.unionByName(changes, allowMissingColumns=True).dropna(
            subset="athlete_id"
        )
        return runner.on_rows(events, partial(self._apply, bios.select("athlete_id")))

    def release(self) -> None:
        """Expire all pending messages. Call this only while the query is stopped."""
        last_batch_id = self.waiting.label
        if last_batch_id is not None:
            pending = self.waiting.read()
            # Use a negative batch ID so the flush cannot collide with a later batch.
            self.output.write(self._unmatched(pending), -1 - last_batch_id)
            self.waiting.overwrite(pending.where(F.lit(False)))

    def read(self) -> DataFrame:
        """Return all matches and all messages that expired unmatched."""
        return self.output.read().drop(BATCH_ID)

    def _apply(self, known_ids: DataFrame, batch: DataFrame, batch_id: int) -> None:
        if self.waiting.has_applied(batch_id):
            return
        messages = batch.where(F.col("change_kind").isNull()).select(
            *self.waiting.columns
        )
        inserts = batch.where(F.col("change_kind") == "insert")
        with cached(batch):
            known_ids = (
                prefilter_dimension(known_ids, messages, "athlete_id")
                if is_estimated_large(known_ids)
                else known_ids
            )
            with cached(
                null_safe_join(messages, known_ids.distinct(), ["athlete_id"], "anti")
            ) as without_bio:
                self._register(inserts, batch_id)
                self._settle(without_bio, inserts, self._is_expired(batch), batch_id)

    def _settle(
        self,
        new_messages: DataFrame,
        inserts: DataFrame,
        is_expired: Column,
        batch_id: int,
    ) -> None:
        pending = self.waiting.lookup(inserts, n_keys=1).withColumn(
            "is_new", F.lit(False)
        )
        matches = self._meet(
            pending.unionByName(new_messages.withColumn("is_new", F.lit(True))), "inner"
        )
        new_matches = matches.where(F.col("is_new") | (F.col(BATCH_ID) == batch_id))
        with cached(
            self.waiting.read().where(is_expired).unionByName(new_messages)
        ) as buffer_changes:
            expired = self._unmatched(buffer_changes.where(is_expired))
            self.output.write(new_matches.drop("is_new").unionByName(expired), batch_id)
            self.waiting.merge(
                buffer_changes, lambda _stored, df: df.where(~is_expired), batch_id
            )

    def _register(self, inserts: DataFrame, batch_id: int) -> None:
        def keep_first_delivery(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            deliveries = stored.unionByName(incoming).groupBy(*_REGISTRATION)
            return deliveries.agg(F.min(BATCH_ID).alias(BATCH_ID))

        with_batch_id = inserts.select(*_REGISTRATION, F.lit(batch_id).alias(BATCH_ID))
        self.registrations.merge(with_batch_id, keep_first_delivery, batch_id)

    def _meet(self, messages: DataFrame, how: str) -> DataFrame:
        # Add the time bucket to the join key to avoid a Cartesian product per athlete.
        time_bucket = period_number("changed_at", self.reach_micros)
        registrations = (
            self.registrations.lookup(messages)
            .withColumnRenamed("athlete_id", "registered_id")
            .withColumn(
                "period", F.explode(F.sequence(time_bucket - 1, time_bucket + 1))
            )
        )
        time_diff_micros = F.abs(
            F.unix_micros("changed_at") - F.unix_micros("msg_time")
        )
        join_conditions = [
            F.col("athlete_id") == F.col("registered_id"),
            period_number("msg_time", self.reach_micros) == F.col("period"),
            time_diff_micros <= self.reach_micros,
        ]
        return messages.join(registrations, join_conditions, how)

    def _unmatched(self, messages: DataFrame) -> DataFrame:
        return self._meet(messages, "left").where(F.col("change_id").isNull())

    def _is_expired(self, batch: DataFrame) -> Column:
        if self.patience_micros is None:
            return F.lit(False)
        max_changed_at = batch.agg(F.max(F.unix_micros("changed_at"))).first()[0]
        if max_changed_at is None:
            return F.lit(False)
        return (
            F.unix_micros("msg_time")
            < max_changed_at - self.reach_micros - self.patience_micros
        )


def stream_await_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match results for athletes without a bio to their registrations on the change stream."""
    matcher = PendingBioMatcher(spark, new_scratch_path(spark, "waiting-room"))
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    changes = stream_table(spark, data_dir, BIO_CHANGES, BIO_CHANGE_COLUMNS)
    bios = read_table(spark, data_dir, BIOS)
    matcher.start(topic, changes, bios, Runner.from_start(spark)).awaitTermination()
    matcher.release()
    return matcher.read()
