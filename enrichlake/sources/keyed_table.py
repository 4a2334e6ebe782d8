"""Merge-on-read upserts and deletes for Parquet, which has no native MERGE.

A merge writes its rows and the keys they replace to a new directory, so write volume is
proportional to the change. Reads filter out rows whose key was superseded by a later write, and
the most recent writes are periodically compacted into one.

A write is committed once a small manifest references it, so it is atomic and isolated from readers.
If two writes run concurrently, the later one fails, provided file renames are atomic. Object
stores do not guarantee this, so tables stored there must have a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.operators.joins import null_safe_join
from enrichlake.schemas import Columns, to_ddl, select_columns
from enrichlake.scratch import cached
from enrichlake.sources import files
from enrichlake.sources.tables import empty_table

MAX_WRITES = 16

_VERSION = "_version"
_MAX_PUSHED_VALUES = 1000
_BOUNDED_TYPES = ("bigint", "timestamp")
_STREAM_QUERY_ID_PROPERTY = "sql.streaming.queryId"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes the existing rows and incoming changes for a set of keys and returns their new rows."""

WriteLabel = int | str | None


class ForeignCheckpoint(RuntimeError):
    """Raised when a stream writes to a table populated by a stream with a different checkpoint."""


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    label: WriteLabel = None
    stream: str | None = None
    writes: list[str] = field(default_factory=list)


class KeyedTable:
    """A table that supports upserts by key. Keys may be non-unique or null.

    A write with the same ``label`` as the previous one is skipped, so a stream that labels its
    writes with the batch ID can safely replay a batch. Batch IDs are scoped to a checkpoint, so
    a stream with a different checkpoint is rejected.

    Full-table writes are sorted by key. ``in_ranges`` also range-partitions the files by key,
    which maximizes data skipping for small lookups but needs an extra pass to find the ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        *,
        in_ranges: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = list(keys)
        self.in_ranges = in_ranges
        self._last_seen = _Manifest()

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._manifest().version

    @property
    def label(self) -> WriteLabel:
        """The label of the last write."""
        return self._manifest().label

    def has_applied(self, label: WriteLabel) -> bool:
        """Return whether the last write used this label.

        Raises `ForeignCheckpoint` if a label is given and the table belongs to another stream.
        """
        manifest = self._manifest()
        query_id = self._current_stream()
        if label is not None and query_id and manifest.stream not in (None, query_id):
            raise ForeignCheckpoint(
                f"{self.path} belongs to the checkpoint of {manifest.stream}"
            )
        return label is not None and label == manifest.label

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._resolve(self._manifest().writes).drop(_VERSION)

    def lookup(self, df: DataFrame, n_keys: int | None = None) -> DataFrame:
        """Return stored rows that match ``df`` on all key columns, or on the first ``n_keys``."""
        keys = self.keys[:n_keys]
        existing_df = (
            self.read().where(self._may_match(df)) if self.version else self.read()
        )
        return null_safe_join(
            existing_df, df.select(*keys).distinct(), keys, "left_semi"
        )

    def overwrite(
        self, df: DataFrame, label: WriteLabel = None, *, arranged: bool = False
    ) -> None:
        """Replace all rows. Set ``arranged`` to skip the shuffle if ``df`` is clustered by key."""
        if not self.has_applied(label):
            manifest = self._manifest()
            write = _new_write_id(manifest)
            df = _with_next_version(df, self.columns, manifest)
            self._store(df if arranged else self._in_key_order(df), write, "rows")
            self._commit(manifest, [write], label)

    def insert_missing(self, df: DataFrame) -> DataFrame:
        """Append rows that have no exact match in the table, and return the inserted rows."""
        manifest = self._manifest()
        write = _new_write_id(manifest)
        with cached(df):
            existing_df = self.lookup(df).where(self._within_bounds(df))
            missing_df = null_safe_join(
                df, existing_df, list(self.columns), "left_anti"
            )
            self._store_delta(missing_df, manifest, write)
        self._commit(manifest, [*manifest.writes, write], None)
        return self._resolve([write]).drop(_VERSION)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction | None = None,
        label: WriteLabel = None,
        *,
        keys_from: DataFrame | None = None,
    ) -> None:
        """Upsert every key in ``changes``, using either those rows or the output of ``merge_fn``.

        Keys for which ``merge_fn`` returns no rows are deleted. ``keys_from`` supplies the same
        keys from a DataFrame that is cheap to read. When it is given, ``changes`` is not cached
        and the output keeps the partitioning of its last shuffle.
        """
        if self.has_applied(label):
            return
        manifest = self._manifest()
        write = _new_write_id(manifest)
        with (
            cached(changes) if keys_from is None else nullcontext(keys_from)
        ) as key_source_df:
            if manifest.writes:
                self._store(
                    _with_next_version(key_source_df, self.keys, manifest).distinct(),
                    write,
                    "keys",
                )
            merged_df = (
                merge_fn(self.lookup(self._replaced([write])), changes)
                if merge_fn
                else changes
            )
            self._store_delta(merged_df, manifest, write, rebalance=keys_from is None)
        self._commit(manifest, [*manifest.writes, write], label)

    def retired_folders(self) -> list[str]:
        """List directories of superseded or failed writes. Cleanup is left to a retention job."""
        manifest = self._manifest()
        return [
            f"{self.path}/data/{write}"
            for write in files.list_names(self.spark, f"{self.path}/data")
            if int(write.partition("-")[0]) <= manifest.version
            and write not in manifest.writes
        ]

    def _resolve(self, writes: Sequence[str]) -> DataFrame:
        df = self._load([self._folder(write, "rows") for write in writes], self.columns)
        latest_versions_df = (
            self._replaced(writes[1:])
            .groupBy(*self.keys)
            .agg(F.max(_VERSION).alias("_since"))
        )
        is_current = F.col(_VERSION) >= F.coalesce("_since", F.lit(0))
        return (
            null_safe_join(df, latest_versions_df, self.keys, "left")
            .where(is_current)
            .drop("_since")
        )

    def _replaced(self, writes: Sequence[str]) -> DataFrame:
        key_dirs = (self._folder(write, "keys") for write in writes)
        existing_dirs = [
            key_dir for key_dir in key_dirs if files.exists(self.spark, key_dir)
        ]
        return self._load(existing_dirs, select_columns(self.columns, *self.keys))

    def _may_match(self, df: DataFrame) -> Column:
        """Build a pushdown filter on the first key so small batches skip most of the table."""
        first_key = self.keys[0]
        if self.columns[first_key] != "bigint":
            return F.lit(True)
        values = [
            value
            for (value,) in df.select(first_key).distinct().take(_MAX_PUSHED_VALUES + 1)
        ]
        if len(values) > _MAX_PUSHED_VALUES:
            return F.lit(True)
        in_values = F.col(first_key).isin(
            [value for value in values if value is not None]
        )
        return in_values | F.col(first_key).isNull() if None in values else in_values

    def _within_bounds(self, df: DataFrame) -> Column:
        """Build a min/max filter from the bigint and timestamp columns of ``df``.

        Any duplicate must fall within these bounds. The filter is pushed down to the scan, so a
        recent batch of any size avoids shuffling older rows.
        """
        column_types = {
            name: kind for name, kind in self.columns.items() if kind in _BOUNDED_TYPES
        }
        predicate = F.lit(True)
        if not (column_types and self.version):
            return predicate
        bounds = df.agg(
            *(_column_bounds(name, kind) for name, kind in column_types.items())
        ).first()
        for (name, kind), (low, high, has_null) in zip(
            column_types.items(), bounds, strict=True
        ):
            low = F.lit(low).cast("bigint")
            high = F.lit(high).cast("bigint")
            if kind == "timestamp":
                low = F.timestamp_micros(low)
                high = F.timestamp_micros(high)
            in_range = F.col(name).between(low, high)
            predicate &= in_range | F.col(name).isNull() if has_null else in_range
        return predicate

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        """Cluster and sort by key. The rebalance hint or row hash splits hot keys across tasks."""
        if not self.in_ranges:
            return df.hint("rebalance", *self.keys).sortWithinPartitions(self.keys)
        hashable_columns = (
            name for name, kind in self.columns.items() if "map<" not in kind
        )
        partitioned_df = df.repartitionByRange(*self.keys, F.hash(*hashable_columns))
        return partitioned_df.sortWithinPartitions(self.keys)

    def _compact(self, manifest: _Manifest, writes: list[str]) -> list[str]:
        """Compact recent writes, skipping leading writes larger than all later ones combined."""
        sizes = [
            files.size(self.spark, f"{self.path}/data/{write}") for write in writes
        ]
        start = 0
        while start < len(writes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        compacted_write = _new_write_id(manifest)
        self._store(
            self._in_key_order(self._resolve(writes[start:])), compacted_write, "rows"
        )
        if start:
            replaced_by_key = self._replaced(writes[start:]).groupBy(*self.keys)
            self._store(
                replaced_by_key.agg(F.max(_VERSION).alias(_VERSION)),
                compacted_write,
                "keys",
            )
        return [*writes[:start], compacted_write]

    def _commit(
        self, manifest: _Manifest, writes: list[str], label: WriteLabel
    ) -> None:
        if len(writes) > MAX_WRITES:
            writes = self._compact(manifest, writes)
        new_manifest = replace(
            manifest, version=manifest.version + 1, label=label, writes=writes
        )
        if label is not None:
            new_manifest = replace(
                new_manifest, stream=self._current_stream() or manifest.stream
            )
        path = self._manifest_path(new_manifest.version)
        files.write_text(self.spark, path, json.dumps(asdict(new_manifest)))
        self._last_seen = new_manifest

    def _manifest(self) -> _Manifest:
        if files.exists(self.spark, self._manifest_path(self._last_seen.version + 1)):
            latest_file = files.list_names(self.spark, f"{self.path}/manifests")[-1]
            manifest_json = files.read_text(
                self.spark, f"{self.path}/manifests/{latest_file}"
            )
            self._last_seen = _Manifest(**json.loads(manifest_json))
        return self._last_seen

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:012}.json"

    def _current_stream(self) -> str | None:
        """Return the query ID inside ``foreachBatch``. It is stable for a given checkpoint."""
        return self.spark.sparkContext.getLocalProperty(_STREAM_QUERY_ID_PROPERTY)

    def _folder(self, write: str, subdir: str) -> str:
        return f"{self.path}/data/{write}/{subdir}"

    def _store(self, df: DataFrame, write: str, subdir: str) -> None:
        df.write.parquet(self._folder(write, subdir))

    def _store_delta(
        self, df: DataFrame, manifest: _Manifest, write: str, rebalance: bool = True
    ) -> None:
        df = _with_next_version(df, self.columns, manifest)
        self._store(df.hint("rebalance") if rebalance else df, write, "rows")

    def _load(self, paths: Sequence[str], columns: Columns) -> DataFrame:
        columns = {**columns, _VERSION: "int"}
        if not paths:
            return empty_table(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)


def _new_write_id(manifest: _Manifest) -> str:
    return f"{manifest.version + 1}-{uuid.uuid4().hex[:8]}"


def _column_bounds(name: str, kind: str) -> Column:
    # Collect timestamps as epoch microseconds: Python datetimes use local time and end at year 9999.
    value = F.unix_micros(name) if kind == "timestamp" else F.col(name)
    return F.struct(F.min(value), F.max(value), F.bool_or(value.isNull()))


def _with_next_version(
    df: DataFrame, column_names: Sequence[str], manifest: _Manifest
) -> DataFrame:
    return df.select(*column_names, F.lit(manifest.version + 1).alias(_VERSION))
