"""Read CSV files with headers from the landing zone and restore them from the line-level archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichlake.functions.csv_text import CSV_FORMAT, is_blank
from enrichlake.functions.text import safe_partition_value
from enrichlake.operators.cleaning import cast_to_schema
from enrichlake.schemas import Columns, as_string_columns, to_ddl
from enrichlake.sources import files

LINES_PER_PART = 500_000

_CSV_READ_OPTIONS = {
    **CSV_FORMAT,
    "header": True,
    "recursiveFileLookup": True,
    "timeZone": "UTC",
}


class MissingDeliveryError(FileNotFoundError):
    """Raised when a table has no files in the landing zone."""


def require_delivery(spark: SparkSession, folder: str) -> None:
    """Raise `MissingDeliveryError` if the folder is missing or empty."""
    if not files.list_names(spark, folder):
        raise MissingDeliveryError(f"No landing file in {folder}")


def read_inferred(spark: SparkSession, folder: str, declared: Columns) -> DataFrame:
    """Read the CSV files under a folder, taking column names from the header and inferring types.

    ``declared`` may cover any subset of the columns. If a column's inferred type differs from its
    declared type, it stays a string to preserve the source values. Otherwise a single ``5.7`` would
    widen all ids to doubles, and a delivery of all-numeric heights would turn ``180`` into ``180.0``.
    If the types match, the string is cast with `cast_to_schema`, as it would be downstream, so a
    parsed value never depends on other rows.
    """
    inferred_types = {
        name: "bigint" if dtype == "int" else dtype
        for name, dtype in spark.read.options(**_CSV_READ_OPTIONS)
        .csv(folder, inferSchema=True)
        .dtypes
    }
    read_types = {
        name: "string" if name in declared else dtype
        for name, dtype in inferred_types.items()
    }
    matching_types = dict(inferred_types.items() & declared.items())
    return cast_to_schema(
        spark.read.options(**_CSV_READ_OPTIONS).csv(folder, schema=to_ddl(read_types)),
        matching_types,
    )


def read_declared(spark: SparkSession, folder: str, columns: Columns) -> DataFrame:
    """Read the CSV files under a folder in one pass. Values that cannot be cast become null."""
    raw_df = spark.read.options(**_CSV_READ_OPTIONS).csv(
        folder, schema=to_ddl(as_string_columns(columns))
    )
    return cast_to_schema(raw_df, columns)


def stream_with_schema(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of `read_declared` that processes each file once, as it arrives."""
    reader = spark.readStream.options(**_CSV_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return cast_to_schema(
        reader.csv(folder, schema=to_ddl(as_string_columns(columns))), columns
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines from the archived lines."""
    return lines.where((F.col("line_no") != 1) & ~is_blank(F.col("line_text")))


def restore_files(
    lines: DataFrame,
    folder: str,
    columns: Columns,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Rebuild CSV files from archived lines (``file_name``, ``line_no``, ``line_text``).

    Large files are split into parts, so no task sorts a whole file. Each part gets a header built
    from ``columns``, so no data line is lost if the archive lacks a file's first line.
    """
    part_index = F.floor(F.col("line_no") / lines_per_part)
    is_first_line = (
        F.row_number().over(Window.partitionBy("file").orderBy("line_no")) == 1
    )
    header = F.when(is_first_line, CSV_FORMAT["sep"].join(columns))
    data_line = F.when(F.col("line_no") != 1, F.col("line_text"))
    (
        lines.withColumn(
            "file", F.concat_ws("-", safe_partition_value("file_name"), part_index)
        )
        .withColumn("text", F.concat_ws("\n", header, data_line))
        .sortWithinPartitions("file", "line_no")
        .select("file", "text")
        .write.mode("append")
        .partitionBy("file")
        .text(folder)
    )
