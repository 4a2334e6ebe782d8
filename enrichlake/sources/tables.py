"""Helpers to read, stream, write and verify plain Parquet tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.schemas import Columns, to_ddl
from enrichlake.sources import files

# By default, Spark's file split size is at least _MIN_SPLIT_BYTES. Compressed JSON is expensive
# enough to justify a separate task from _MIN_BYTES_PER_TASK upwards.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 256 * 2**10


class VerificationError(RuntimeError):
    """Raised when a table's row count or schema does not match the data just written."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in columns.items()
    ]
    return spark.range(1).select(*null_columns).where(F.lit(False))


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame read from ``path`` to parallelize expensive per-row work.

    Only applies to a single file that would leave most cores idle, so the shuffle is small.
    """
    spark = df.sparkSession
    if not files.is_file(spark, path):
        return df
    n_bytes = files.size(spark, path)
    n_cores = spark.sparkContext.defaultParallelism
    n_splits = n_bytes // _MIN_SPLIT_BYTES + 1
    n_tasks = min(n_bytes // _MIN_BYTES_PER_TASK, n_cores)
    return df.repartition(n_tasks) if n_tasks > 2 * n_splits else df


def stream_parquet(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table starting from its oldest file, skipping files that have expired."""
    reader = spark.readStream.schema(to_ddl(columns)).option("ignoreMissingFiles", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        return repartition_small_file(reader.parquet(f"{path[:-1]}[{path[-1]}]"), path)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, columns: Columns
) -> DataFrame:
    """Stream a table directly from ``data_dir``, without copying it."""
    path = table_path(data_dir, name)
    return stream_parquet(spark, path, columns, settings.files_per_batch(spark))


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a path that must not exist yet, then read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_verified(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table, verify its schema and row count, and return the stored table.

    Rows are counted during the write, so verification only reads Parquet footers.
    """
    observation = Observation()
    df.observe(observation, F.count("*").alias("n_rows")).write.mode(
        "overwrite"
    ).parquet(path)
    stored_df = df.sparkSession.read.parquet(path)
    expected = (observation.get["n_rows"], df.dtypes)
    actual = (stored_df.count(), stored_df.dtypes)
    if actual != expected:
        raise VerificationError(
            f"{path} should have rows and types {expected}, but has {actual}"
        )
    return stored_df
