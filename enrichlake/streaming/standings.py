"""Streaming country and athlete standings, with retractions when a result is corrected.

Both store the latest message per entry (an athlete in a contest) in a table that each batch appends
to. A batch looks up and recomputes only the affected contests or athletes, using aggregations
and joins, so no key's history has to fit into a single task or state value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake.functions.outcomes import is_medal, medal_counts
from enrichlake.functions.values import as_instant
from enrichlake.operators.cleaning import clean_text
from enrichlake.operators.joins import null_safe_join
from enrichlake.operators.latest import latest_per_key
from enrichlake.operators.messages import parse_results
from enrichlake.schemas import (
    MEDALS,
    MESSAGE_COLUMNS,
    MESSAGE_ORDER,
    RESULT_MESSAGES,
    select_columns,
)
from enrichlake.scratch import cached, new_scratch_path
from enrichlake.sources.batch_log import ParquetLog
from enrichlake.sources.keyed_table import KeyedTable
from enrichlake.sources.topics import Topic, open_archived_topic
from enrichlake.streaming.runner import Runner
from enrichlake.streaming.upserts import upsert_latest

_ENTRY_KEYS = ("result_id", "athlete_id")
_ENTRY_COLUMNS = {
    **dict.fromkeys(_ENTRY_KEYS, "bigint"),
    **select_columns(MESSAGE_COLUMNS, *MESSAGE_ORDER),
}


class LiveMedalTable:
    """Medal counts per country. A team medal counts once."""

    def __init__(self, spark: SparkSession, root: str):
        entry_columns = {**_ENTRY_COLUMNS, "medal": "string", "country_noc": "string"}
        columns = {
            "country_noc": "string",
            **dict.fromkeys((*MEDALS, "total"), "bigint"),
        }
        self.entries = KeyedTable(
            spark, f"{root}/entries", entry_columns, ["result_id"]
        )
        self.table = KeyedTable(spark, f"{root}/medals", columns, ["country_noc"])

    def start(self, topic: Topic, runner: Runner) -> StreamingQuery:
        """Start consuming an input topic."""
        results = parse_results(topic.stream(), *_ENTRY_KEYS, "medal", "country_noc")
        entries = clean_text(results.select(*self.entries.columns)).dropna(
            subset=_ENTRY_KEYS
        )
        return runner.on_rows(entries, self._apply)

    def read(self) -> DataFrame:
        """Return one row per country with at least one medal."""
        return self.table.read()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            previous = self.entries.lookup(batch)
            with cached(
                latest_per_key(previous.unionByName(batch), _ENTRY_KEYS, MESSAGE_ORDER)
            ) as updated:
                awards = _get_signed_awards(updated, 1).unionByName(
                    _get_signed_awards(previous, -1)
                )
                difference = awards.groupBy("country_noc").agg(
                    *medal_counts(F.col("sign"))
                )
                # Write entries last: until they commit, a retried batch reads the same previous state.
                self.table.merge(difference, _merge_medal_counts, batch_id)
                self.entries.merge(updated, label=batch_id)


def _get_signed_awards(entries: DataFrame, sign: int) -> DataFrame:
    medallists = entries.where(F.col("medal").isin(*MEDALS))
    awards = medallists.select("result_id", "country_noc", "medal").distinct()
    return awards.withColumn("sign", F.lit(sign))


def _merge_medal_counts(stored: DataFrame, difference: DataFrame) -> DataFrame:
    combined = stored.drop("total").unionByName(difference)
    sums = combined.groupBy("country_noc").agg(
        *(F.sum(medal).alias(medal) for medal in MEDALS)
    )
    return sums.withColumn("total", sum(map(F.col, MEDALS))).where(F.col("total") > 0)


class AthleteForm:
    """Per-athlete counts of starts, medals and starts since the last medal, by event time.

    Each batch writes the athlete rows it changed to the ``changes`` log.
    """

    COLUMNS = {
        "athlete_id": "bigint",
        "n_starts": "bigint",
        "n_medals": "bigint",
        "last_start_at": "timestamp",
        "last_medal_at": "timestamp",
        "starts_since_medal": "bigint",
    }

    def __init__(self, spark: SparkSession, root: str):
        start_columns = {**_ENTRY_COLUMNS, "started_at": "timestamp", "won": "boolean"}
        start_keys = ["athlete_id", "result_id"]
        self.starts = KeyedTable(spark, f"{root}/starts", start_columns, start_keys)
        self.table = KeyedTable(spark, f"{root}/form", self.COLUMNS, ["athlete_id"])
        self.changes = ParquetLog(spark, f"{root}/changes", self.COLUMNS)

    def start(self, topic: Topic, runner: Runner) -> StreamingQuery:
        """Start consuming an input topic."""
        starts = (
            parse_results(topic.stream(), *_ENTRY_KEYS, "medal", "timestamp")
            .withColumns(
                {"started_at": as_instant(F.col("timestamp")), "won": is_medal()}
            )
            .select(*self.starts.columns)
            .dropna(subset=(*_ENTRY_KEYS, "started_at"))
        )
        return runner.on_rows(starts, self._apply)

    def read(self) -> DataFrame:
        """Return one row per athlete with at least one start."""
        return self.table.read()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            return
        with cached(batch):
            upsert_latest(self.starts, _ENTRY_KEYS, MESSAGE_ORDER, batch, batch_id)
            athletes = batch.select("athlete_id").distinct()
            starts = self.starts.lookup(athletes, n_keys=1)
            changed = _compute_form(starts).subtract(self.table.lookup(athletes))
            with cached(changed):
                self.changes.write(changed, batch_id)
                self.table.merge(changed, label=batch_id)


def _compute_form(starts: DataFrame) -> DataFrame:
    started_at = F.col("started_at")
    latest_medals = (
        starts.where("won")
        .groupBy("athlete_id")
        .agg(F.max(started_at).alias("medal_at"))
    )
    return (
        null_safe_join(starts, latest_medals, ["athlete_id"], "left")
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("n_starts"),
            F.count_if("won").alias("n_medals"),
            F.max(started_at).alias("last_start_at"),
            F.max("medal_at").alias("last_medal_at"),
            F.count_if(
                F.col("medal_at").isNull() | (started_at > F.col("medal_at"))
            ).alias("starts_since_medal"),
        )
    )


def stream_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a medal table by country, retracting medals when a result is corrected."""
    medals = LiveMedalTable(spark, new_scratch_path(spark, "medal-table"))
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    medals.start(topic, Runner.from_start(spark)).awaitTermination()
    return medals.read()


def stream_athlete_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each athlete's current form, accounting for late and corrected messages."""
    form = AthleteForm(spark, new_scratch_path(spark, "athlete-form"))
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    form.start(topic, Runner.from_start(spark)).awaitTermination()
    return form.read()
