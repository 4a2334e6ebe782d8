"""Replay an archived topic in batches to reconstruct how a stream's results changed over time."""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake import settings
from enrichlake.functions.times import start_of_year, utc_year
from enrichlake.schemas import MESSAGE_ID
from enrichlake.scratch import new_scratch_path
from enrichlake.sources import files
from enrichlake.sources.topics import FolderTopic, Topic


class YearlyReplay:
    """Replays archived messages oldest first, with batch n containing the UTC year ``years[n]``.

    Every year is written as the same number of files, which is also the topic's limit per batch.
    """

    def __init__(self, messages: DataFrame, min_messages_per_file: int = 5000):
        spark = messages.sparkSession
        counts_by_year = dict(messages.groupBy(utc_year("msg_time")).count().collect())
        n_files = max(counts_by_year.values(), default=0) // min_messages_per_file
        limit = max(1, min(n_files, settings.parallelism(spark)))
        self.years = sorted(counts_by_year)
        self._messages = messages
        self._topic = FolderTopic(
            spark, new_scratch_path(spark, "topic"), files_per_batch=limit
        )

    def year_by_year(self) -> Iterator[Topic]:
        """Publish one year at a time, yielding the topic after each for the caller to consume."""
        for year in self.years:
            self._send(year)
            yield self._topic

    def run(self, start_query: Callable[[Topic], StreamingQuery]) -> None:
        """Publish all years and wait for the query returned by ``start_query`` to process them.

        A year with fewer files than the batch limit would share a batch with the next year. Only
        in that case is the query run to completion between years and restarted from its checkpoint.
        """
        for year in self.years:
            fills_batch = self._send(year) == self._topic.files_per_batch
            if year == self.years[-1] or not fills_batch:
                start_query(self._topic).awaitTermination()

    def _send(self, year: int) -> int:
        topic = self._topic
        year_messages = self._messages.where(F.col("msg_time") >= start_of_year(year))
        if year < self.years[-1]:
            year_messages = year_messages.where(
                F.col("msg_time") < start_of_year(year + 1)
            )
        n_existing_files = len(files.list_names(topic.spark, topic.path))
        topic.replay(year_messages.repartition(topic.files_per_batch, *MESSAGE_ID))
        return len(files.list_names(topic.spark, topic.path)) - n_existing_files


def create_batched_topic(messages: DataFrame, n_batches: int) -> FolderTopic:
    """Create a topic that streams the messages in approximately ``n_batches`` batches."""
    spark = messages.sparkSession
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    topic.replay(messages, messages_per_file=math.ceil(messages.count() / n_batches))
    n_files = topic.read().select("_metadata.file_path").distinct().count()
    return replace(topic, files_per_batch=math.ceil(n_files / n_batches))
