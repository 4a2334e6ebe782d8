"""Library settings, read from the Spark session configuration and set with ``--conf``."""

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.enrichlake.maxGroupRows"
ROWS_PER_TASK = "spark.enrichlake.rowsPerTask"
MAX_BROADCAST_BYTES = "spark.enrichlake.maxBroadcastBytes"
FILES_PER_BATCH = "spark.enrichlake.filesPerBatch"
DATABASE_PREFIX = "spark.enrichlake.database."


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per aggregation task for jobs that fan out their input."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to split a hot key across.

    The core count alone is unreliable while the cluster is still scaling up.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, n_partitions)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a stream's dimension table."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))


def files_per_batch(spark: SparkSession) -> int | None:
    """Return the maximum number of files per micro-batch, or None to read all pending files."""
    limit = spark.conf.get(FILES_PER_BATCH, None)
    return int(limit) if limit else None


def database_options(spark: SparkSession) -> dict[str, str]:
    """Return JDBC options such as ``url``, ``user`` and ``password``, with the prefix removed."""
    return {
        key.removeprefix(DATABASE_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(DATABASE_PREFIX)
    }
