"""Detection of hot keys, which have too many rows for one task.

The detected keys only affect how work is partitioned, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.scratch import materialize

_SAMPLED_ROWS_AT_LIMIT = 200


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a materialized table of keys that may exceed the session's per-group row limit.

    Keys are counted on a small sample to minimize the shuffle. A key at the limit has 200 expected
    sampled rows and is flagged above 100, so the chance of a false negative is negligible.
    """
    limit = settings.max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    sample_counts = df.sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = sample_counts.where(F.col("count") > limit * fraction / 2)
    return materialize(hot_keys.select(*keys), "hot-keys")
