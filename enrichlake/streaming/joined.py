"""Stream-static joins with a dimension table of any size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake.operators.joins import fits_broadcast, prefilter_dimension
from enrichlake.scratch import cached, materialize, new_scratch_path
from enrichlake.sources.batch_log import BATCH_ID, ParquetLog
from enrichlake.streaming.runner import BatchWriter, Runner


@dataclass(frozen=True)
class JoinedStream:
    """An inner or left join of a stream with a dimension, followed by the ``finish`` transform.

    The join is replanned for each batch, whereas a stateful query would fix the plan at startup.
    A large dimension is therefore filtered to the batch's join keys before it is shuffled, and
    adaptive query execution splits skewed keys in whichever batch they occur.
    """

    stream: DataFrame
    dimension: DataFrame
    key: str = "athlete_id"
    how: str = "inner"
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def plain(self) -> DataFrame:
        """Return the same result using a standard stream-static join."""
        return self.finish(self.stream.join(self.dimension, self.key, self.how))

    def joining(self, write: BatchWriter) -> BatchWriter:
        """Snapshot the dimension and wrap ``write`` to join each batch with that snapshot."""
        dimension = materialize(self.dimension, "dimension")
        can_broadcast = fits_broadcast(dimension)

        def join_and_write(batch: DataFrame, batch_id: int) -> None:
            if can_broadcast:
                write(
                    self.finish(batch.join(F.broadcast(dimension), self.key, self.how)),
                    batch_id,
                )
                return
            with cached(batch):
                filtered_dimension = prefilter_dimension(dimension, batch, self.key)
                write(
                    self.finish(batch.join(filtered_dimension, self.key, self.how)),
                    batch_id,
                )

        return join_and_write

    def start(self, write: BatchWriter, runner: Runner) -> StreamingQuery:
        """Start a query that passes each joined batch to ``write``."""
        return runner.on_rows(self.stream, self.joining(write))

    def append_to(self, path: str, runner: Runner) -> StreamingQuery:
        """Append each row exactly once to a Parquet table partitioned by ``batch_id``."""
        return self.start(self._log(path).write, runner)

    def drain(self, purpose: str) -> DataFrame:
        """Process all available input into a new table and return that table."""
        spark = self.stream.sparkSession
        path = new_scratch_path(spark, purpose)
        self.append_to(path, Runner.from_start(spark)).awaitTermination()
        return self._log(path).read().drop(BATCH_ID)

    def _log(self, path: str) -> ParquetLog:
        return ParquetLog(self.stream.sparkSession, path, dict(self.plain().dtypes))
