"""Data quality checks for delivered CSV files, read as raw lines so errors can report line numbers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.concurrency import run_concurrently
from enrichlake.functions import csv_text
from enrichlake.functions.values import as_boolean, as_double, as_integer, as_timestamp
from enrichlake.operators.cleaning import cast_to_schema, union_with_source
from enrichlake.plans.medallion import Layer
from enrichlake.schemas import (
    BIOS,
    LINE_ARCHIVE_TABLES,
    RESULTS,
    SOURCE_TABLES,
    Columns,
)
from enrichlake.scratch import new_scratch_path
from enrichlake.sources.landing import filter_data_lines
from enrichlake.sources.tables import read_table

# Number of required ID fields at the start of each line, per table.
LEADING_ID_COUNTS = {RESULTS: 2, BIOS: 1}

# Parsers for the non-text types that can be inferred, narrowest first.
_TYPE_PARSERS = {
    "integer": as_integer,
    "double": as_double,
    "boolean": as_boolean,
    "time": as_timestamp,
}


def validate_lines(
    lines: DataFrame, columns: Columns, n_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split the data lines into typed rows and rejected lines with the first failure ``reason``.

    Validation uses only pattern matching, so only accepted lines go through the CSV parser.
    """
    line = F.col("line_text")
    malformed_reason = F.when(csv_text.has_open_quote(line), "open_quote").otherwise(
        "field_count"
    )
    is_well_formed = csv_text.has_field_count(line, len(columns))
    is_valid = is_well_formed & csv_text.begins_with_integers(line, n_ids)
    reason = (
        F.when(is_well_formed, "bad_id").otherwise(malformed_reason).alias("reason")
    )
    data_lines = filter_data_lines(lines)
    accepted = cast_to_schema(
        _parse_fields(data_lines.where(is_valid), columns), columns
    )
    return accepted, data_lines.where(~is_valid).select(
        "file_name", "line_no", reason, "line_text"
    )


def profile_columns(lines: DataFrame, columns: Columns) -> DataFrame:
    """Profile each column: inferred type, maximum length, and row, null and distinct counts.

    Values are grouped first, so each distinct value is type-checked only once.
    """
    unpivoted = _parse_fields(filter_data_lines(lines), columns).unpivot(
        [], list(columns), "column_name", "value"
    )
    value = F.col("value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # Add a zero-count row per column so a delivery without data lines still gets a profile.
    zero_counts = lines.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    type_candidates = (
        F.when(
            F.bool_and(F.when(value.isNotNull(), parse(value).isNotNull())), type_name
        )
        for type_name, parse in _TYPE_PARSERS.items()
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.coalesce(*type_candidates, F.lit("text")).alias("inferred_kind"),
            F.sum("count").alias("n_rows"),
            F.sum(F.when(value.isNull(), F.col("count"))).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def _parse_fields(lines: DataFrame, columns: Columns) -> DataFrame:
    fields = csv_text.parse_csv_fields(F.col("line_text"), columns)
    return lines.select(fields.alias("fields")).select("fields.*")


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid CSV lines to bronze, quarantine malformed ones and return the quarantine table."""
    root = new_scratch_path(spark, "lake")
    bronze = Layer(spark, f"{root}/bronze")
    quarantine = Layer(spark, f"{root}/quarantine")
    write_tasks, rejects = [], {}
    for table, columns in SOURCE_TABLES.items():
        lines = read_table(spark, data_dir, LINE_ARCHIVE_TABLES[table])
        accepted, rejects[table] = validate_lines(
            lines, columns, LEADING_ID_COUNTS[table]
        )
        write_tasks.append(partial(bronze.overwrite, table, accepted))
    return run_concurrently(
        spark,
        partial(quarantine.overwrite, "lines", union_with_source(rejects)),
        *write_tasks,
    )[0]


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and completeness of each column in the delivered files."""
    return union_with_source(
        {
            table: profile_columns(
                read_table(spark, data_dir, LINE_ARCHIVE_TABLES[table]), columns
            )
            for table, columns in SOURCE_TABLES.items()
        }
    )
