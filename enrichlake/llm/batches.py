"""Per-partition Python transforms with Arrow serialization and bounded memory use."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterable[tuple]
BatchTransform = Callable[[Iterator], Iterator]

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_INPUT_BATCH_BYTES = 2 * 2**20
_ROWS_PER_SLICE = 256
_MAX_BATCH_ITEMS = 2**20
_ITEMS_PER_ROW = 128
_SEQUENCE_TYPES = (str, bytes, list, np.ndarray)


def map_batches(
    df: DataFrame, step: BatchTransform, schema: StructType | str
) -> DataFrame:
    """Apply `DataFrame.mapInArrow` with a small memory footprint.

    Sets the session's Arrow batch byte limit if none is configured. Spark's default allows text
    batches of up to 64 MB, and both the JVM and the Python worker hold multiple copies of each.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        conf.set(_ARROW_MAX_BYTES_CONF, str(_MAX_INPUT_BATCH_BYTES))
    return df.mapInArrow(releasing_memory(step), schema)


def releasing_memory(step: BatchTransform) -> BatchTransform:
    """Wrap ``step`` to release unused memory to the OS afterwards, since workers are reused."""

    @wraps(step)
    def wrapper(batches: Iterator) -> Iterator:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def map_rows(df: DataFrame, step: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Apply ``step`` to each partition as an iterator of tuples.

    Rows are converted to Python objects in small slices and emitted in batches of about a million
    characters or elements, so memory use scales with the largest row, not the partition size.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_items = [], 0
        for row in step(_iter_tuples(batches)):
            buffer.append(row)
            n_items += _ITEMS_PER_ROW + sum(
                len(v) for v in row if isinstance(v, _SEQUENCE_TYPES)
            )
            if n_items >= _MAX_BATCH_ITEMS:
                yield _to_record_batch(buffer, arrow_schema)
                buffer, n_items = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    return map_batches(df, process_partition, spark_schema)


def slices(batch: pa.RecordBatch | pa.Array) -> Iterator:
    """Split a batch into slices, for transforms that need far more memory than their input."""
    return (
        batch.slice(start, _ROWS_PER_SLICE)
        for start in range(0, len(batch), _ROWS_PER_SLICE)
    )


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for batch_slice in slices(batch):
            yield from zip(*(column.to_pylist() for column in batch_slice.columns))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
