"""Repartitioning that scales the partition count with data size to bound memory per task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from enrichlake import settings


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition by ``keys`` into enough partitions to group ``n_rows`` rows in total.

    Adaptive query execution only coalesces shuffle partitions based on compressed size. It neither
    adds partitions nor accounts for row expansion within a task, so it is left to choose the
    partition count only when all rows would fit in one task.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / settings.rows_per_task(spark))
    if n_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )
