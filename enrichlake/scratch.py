"""Scratch directories and intermediate tables on shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from enrichlake.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="enrichlake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/enrichlake/{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a shared scratch directory and deletes it on exit."""
    return files.folder_for_now(spark, get_scratch_root(spark), prefix)


def materialize(
    rows: DataFrame,
    prefix: str,
    partition_by: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Write the DataFrame to a new scratch directory and read it back.

    This truncates lineage in a way that survives executor loss and gives the planner accurate
    size statistics. Without ``rebalance``, each task writes its own file per partition, which
    avoids a shuffle and lets the same number of tasks read a single partition.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    output_df = (
        rows.hint("rebalance", partition_by) if partition_by and rebalance else rows
    )
    output_df.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse, unpersisting it on exit unless it was already cached."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
