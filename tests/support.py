"""Helpers for building small test DataFrames and comparing rows."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from enrichlake import settings
from enrichlake.schemas import (
    BIO_CHANGE_COLUMNS,
    BIO_COLUMNS,
    MESSAGE_COLUMNS,
    RESULT_COLUMNS,
    Columns,
    to_ddl,
)

NAN = float("nan")
INF = float("inf")

LARGE_DATA_CONF = {
    settings.MAX_GROUP_ROWS: 12,
    settings.MAX_BROADCAST_BYTES: 0,
    settings.FILES_PER_BATCH: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string without a time zone as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark: SparkSession, columns: Columns, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from mappings, filling omitted columns with null."""
    rows = list(rows)
    assert all(row.keys() <= columns.keys() for row in rows)
    return create_df(
        spark,
        to_ddl(columns),
        [tuple(row.get(name) for name in columns) for row in rows],
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def results(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, RESULT_COLUMNS, ({"result_id": 1, **row} for row in rows))


def bios(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, BIO_COLUMNS, rows)


def changes(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(
        spark, BIO_CHANGE_COLUMNS, ({"change_kind": "update", **row} for row in rows)
    )


def make_message(
    offset: int, value: Mapping | str | None, time: str = "2024-01-01", **overrides
) -> dict:
    """Build a message row, serializing ``value`` to JSON if it is a mapping."""
    payload = json.dumps(value) if isinstance(value, Mapping) else value
    defaults = {
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_value": payload,
        "msg_time": parse_utc(time),
    }
    return defaults | overrides


def create_messages_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, MESSAGE_COLUMNS, rows)


def lines(spark: SparkSession, **files: list[str]) -> DataFrame:
    """Create a CSV archive DataFrame from lists of lines keyed by file name."""
    rows = [
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    return create_df(spark, "file_name string, line_no bigint, line_text string", rows)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC."""
    return [tuple(map(_normalize_value, row)) for row in df.collect()]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
        result = conn.sql(query)
        return result.columns, [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def assert_rows(
    actual_df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match ``expected`` in any order, comparing doubles within ``tolerance``."""
    actual_rows = sorted(collect_rows(actual_df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(
            expected_row
        ), f"found {actual_row}, expected {expected_row}"
        rows_match = all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra: {actual_rows[len(expected_rows):][:3]}{expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the columns and rows match the result of running ``query`` in DuckDB."""
    columns, expected = run_sql(data_dir, query)
    assert (
        actual_df.columns == columns
    ), f"found {actual_df.columns}, expected {columns}"
    assert_rows(actual_df, expected)


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    task_counts += [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]


@contextmanager
def planned_writes() -> Iterator[dict[str, str]]:
    """Capture the initial physical plan of each Parquet write in the block, keyed by path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        f"{value:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            or a != a
            and b != b
        )
    return a == b
