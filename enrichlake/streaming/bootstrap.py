"""Running averages bootstrapped from the historical results table instead of an empty state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from enrichlake.operators.averages import STREAM_RULES, with_processing_time
from enrichlake.operators.cleaning import all_numeric
from enrichlake.operators.joins import (
    null_safe_join,
    is_estimated_large,
    prefilter_dimension,
)
from enrichlake.operators.latest import latest_per_key
from enrichlake.operators.messages import parse_results
from enrichlake.schemas import (
    AVERAGE_COLUMNS,
    BIO_COLUMNS,
    BIO_VALUE_COLUMNS,
    BIOS,
    GROUP_COLUMNS,
    MESSAGE_COLUMNS,
    MESSAGE_ORDER,
    RESULT_FIELDS,
    RESULT_MESSAGES,
    RESULTS,
    select_columns,
)
from enrichlake.scratch import cached, new_scratch_path
from enrichlake.sources import files
from enrichlake.sources.averages_table import AveragesTable, build_signed_changes
from enrichlake.sources.keyed_table import KeyedTable
from enrichlake.sources.tables import empty_table, read_tables
from enrichlake.sources.topics import Topic, open_archived_topic
from enrichlake.streaming.runner import BatchWriter, Runner
from enrichlake.streaming.sinks import SNAPSHOT_COLUMNS, SnapshotSink

_ENTRY_KEYS = ("result_id", "athlete_id")
_ENTRY_FIELDS = select_columns(RESULT_FIELDS, *_ENTRY_KEYS, "sport", "medal")
_HISTORY = "history"


class BootstrappedAverages:
    """Running averages over entries, keyed by contest and athlete.

    Each entry is initialized with its distinct rows from the results table. The latest message for
    the entry replaces those rows, so results in both the table and the topic are counted once.
    Bios are snapshotted at bootstrap, because retracting a result must subtract the same values
    that it originally added to its groups.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        entry_columns = {
            **_ENTRY_FIELDS,
            **select_columns(MESSAGE_COLUMNS, *MESSAGE_ORDER),
        }
        bio_columns = select_columns(BIO_COLUMNS, "athlete_id", *BIO_VALUE_COLUMNS)
        self.entries = KeyedTable(spark, f"{root}/entries", entry_columns, _ENTRY_KEYS)
        self.bios = KeyedTable(spark, f"{root}/bios", bio_columns, ["athlete_id"])
        self.averages = AveragesTable(spark, f"{root}/averages", STREAM_RULES)
        self._loaded_mark = f"{root}/history-loaded"

    def start(
        self,
        topic: Topic,
        results: DataFrame,
        bios: DataFrame,
        write: BatchWriter,
        runner: Runner,
    ) -> StreamingQuery:
        """Load the history and ``write`` it as snapshot 0 if not already loaded, then consume the
        topic. Batch n produces snapshot n + 1.
        """
        if not files.exists(self.spark, self._loaded_mark):
            self._load(results, bios)
            self._send(write, 0)
            files.write_text(self.spark, self._loaded_mark, "")
        messages = parse_results(topic.stream(), *_ENTRY_FIELDS).select(
            *self.entries.columns
        )
        return runner.on_rows(
            messages.dropna(subset=_ENTRY_KEYS), partial(self._apply, write)
        )

    def read(self) -> DataFrame:
        """Return the current averages."""
        return self.averages.read().select(*GROUP_COLUMNS, "n_pairs", *AVERAGE_COLUMNS)

    def _load(self, results: DataFrame, bios: DataFrame) -> None:
        history = results.select(*_ENTRY_FIELDS).dropna(subset=_ENTRY_KEYS).distinct()
        empty_entries = empty_table(self.spark, self.entries.columns)
        self.entries.overwrite(
            empty_entries.unionByName(history, allowMissingColumns=True), _HISTORY
        )
        self.bios.overwrite(bios.where(all_numeric()), _HISTORY)
        self.averages.rebuild(self.entries.read(), self.bios.read(), _HISTORY)

    def _apply(self, write: BatchWriter, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(self.entries.lookup(batch)) as before:
            with cached(
                latest_per_key(before.unionByName(batch), _ENTRY_KEYS, MESSAGE_ORDER)
            ) as after:
                bios = self.bios.read()
                batch_bios = (
                    prefilter_dimension(bios, after, "athlete_id")
                    if is_estimated_large(bios)
                    else bios
                )
                all_entries = null_safe_join(
                    self.entries.read(), after, _ENTRY_KEYS, "left_anti"
                ).union(after)
                # Upsert the entries last: until then, a retried batch reads the same `before` rows.
                self.averages.revise(
                    (build_signed_changes(before, after), batch_bios),
                    (all_entries, bios),
                    batch_id,
                )
                self.entries.merge(after, label=batch_id)
        self._send(write, batch_id + 1)

    def _send(self, write: BatchWriter, snapshot_id: int) -> None:
        with cached(
            with_processing_time(self.read()).select(*SNAPSHOT_COLUMNS)
        ) as snapshot:
            write(snapshot, snapshot_id)


def enrichment_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the averages from the results table, then apply upserts from the input topic."""
    averages = BootstrappedAverages(
        spark, new_scratch_path(spark, "bootstrapped-averages")
    )
    sink = SnapshotSink.under(spark, new_scratch_path(spark, "snapshots"))
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    results, bios = read_tables(spark, data_dir, RESULTS, BIOS)
    averages.start(
        topic, results, bios, sink.write, Runner.from_start(spark)
    ).awaitTermination()
    return sink.last_in_table().select(*GROUP_COLUMNS, "n_pairs", *AVERAGE_COLUMNS)
