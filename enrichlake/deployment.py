"""Topic and table configuration for a deployment, loaded from a TOML file.

See ``deployment.example.toml`` for all settings. ``${NAME}`` in a value expands to that
environment variable, which keeps credentials out of the file.
"""

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from enrichlake.operators.averages import STREAM_RULES, PairAverages
from enrichlake.operators.messages import decode
from enrichlake.schemas import BIO_CHANGE_COLUMNS, CHANGE_ORDER
from enrichlake.sources.batch_log import BatchLog, ParquetLog
from enrichlake.sources.database import Database, DatabaseLog
from enrichlake.sources.tables import stream_parquet
from enrichlake.sources.topics import FolderTopic, KafkaTopic, Topic
from enrichlake.streaming.sinks import SnapshotSink, snapshot_columns

_ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)\}")


class DeploymentError(ValueError):
    """Raised for a missing or unknown config entry, or an unset environment variable."""


@dataclass(frozen=True)
class Deployment:
    """Factory for configured sources and sinks. A section with ``path`` is a Parquet directory."""

    spark: SparkSession
    entries: Mapping[str, Any] = field(repr=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Deployment":
        """Load the configuration from a local TOML file."""
        return cls(spark, _expand_env_vars(tomllib.loads(Path(path).read_text())))

    def entry(self, *keys: str) -> Any:
        """Return the config value at a top-level key or a nested key path."""
        value = self.entries
        for key in keys:
            if key not in value:
                raise DeploymentError(f"The deployment file lacks {'.'.join(keys)}")
            value = value[key]
        return value

    def rules(self) -> PairAverages:
        """Return the enrichment's default aggregation rules with any ``[averages]`` overrides."""
        overrides = self.entries.get("averages", {})
        unknown_keys = overrides.keys() - vars(STREAM_RULES).keys()
        if unknown_keys:
            raise DeploymentError(
                f"The section averages does not take {sorted(unknown_keys)}"
            )
        return replace(STREAM_RULES, **overrides)

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint directory for a streaming job."""
        return f"{self.entry('checkpoints')}/{job}"

    def topic(self, section: str) -> Topic:
        """Return a Kafka topic, or a file-backed topic if the section sets ``path``."""
        config = self.entry(section)
        if "path" in config:
            return FolderTopic(
                self.spark, config["path"], config.get("files_per_batch")
            ).create()
        return KafkaTopic(
            self.spark,
            self.entry(section, "name"),
            self.entry("kafka", "servers"),
            self.entry("kafka").get("client", {}),
            config.get("messages_per_batch"),
        )

    def folder_limit(self, section: str) -> int | None:
        """Return ``messages_per_batch`` for a file-backed topic. The consumer must enforce it."""
        config = self.entry(section)
        return config.get("messages_per_batch") if "path" in config else None

    def source_table(self, section: str) -> DataFrame:
        """Read a Parquet table, or a database table using parallel range-partitioned reads."""
        config = self.entry(section)
        if "path" in config:
            return self.spark.read.parquet(config["path"])
        database = self._database(section)
        table = self.entry(section, "table")
        column = self.entry(section, "split_by")
        if "cuts" in config:
            return database.read_at_cuts(table, column, config["cuts"])
        return database.read_in_ranges(
            table, column, config.get("ranges", 10), config.get("bounds")
        )

    def bio_changes(self) -> DataFrame:
        """Stream bio changes from a Parquet directory or a topic of JSON messages."""
        config = self.entry("bio_changes")
        if "path" in config:
            max_files = config.get("files_per_batch")
            return stream_parquet(
                self.spark, config["path"], BIO_CHANGE_COLUMNS, max_files
            )
        changes = decode(self.topic("bio_changes").stream(), BIO_CHANGE_COLUMNS)
        required_cols = ("athlete_id", "change_kind", *CHANGE_ORDER)
        return changes.select(*BIO_CHANGE_COLUMNS).dropna(subset=required_cols)

    def snapshot_sink(self) -> SnapshotSink:
        """Build the sink that writes enrichment snapshots to the output topic and table."""
        rules = self.rules()
        table = self._snapshot_log("output_table", rules)
        return SnapshotSink(self.topic("output_topic"), table, rules)

    def _snapshot_log(self, section: str, rules: PairAverages) -> BatchLog:
        config = self.entry(section)
        if "path" in config:
            return ParquetLog(self.spark, config["path"], snapshot_columns(rules))
        return DatabaseLog(
            self._database(section), self.entry(section, "table"), rules.groups
        )

    def _database(self, section: str) -> Database:
        options = self.entry("databases", self.entry(section, "database"))
        return Database(self.spark, {key: str(value) for key, value in options.items()})


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    return (
        _ENV_VAR_PATTERN.sub(_resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(variable: re.Match) -> str:
    if variable[1] not in os.environ:
        raise DeploymentError(f"The environment variable {variable[1]} is not set")
    return os.environ[variable[1]]
