"""Detect hot keys in the input topic using bounded state.

Only a Misra-Gries summary is stored between batches. These summaries are mergeable (Agarwal et
al., "Mergeable Summaries", PODS 2012): sum the counts, then subtract the (k + 1)-th largest count
from the rest. With k counters and N messages, each count is underestimated by at most N / (k + 1).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake.operators.messages import parse_results
from enrichlake.schemas import RESULT_MESSAGES
from enrichlake.scratch import new_scratch_path
from enrichlake.sources.keyed_table import KeyedTable
from enrichlake.sources.topics import Topic, open_archived_topic
from enrichlake.streaming.runner import Runner

TRACKED_FIELDS = ("athlete_id", "sport", "country_noc")

# A synthetic field with a constant value. Its single counter is the exact message count, N.
_ALL_MESSAGES = "*"


class FrequentKeys:
    """Approximate message counts for the most frequent values of each tracked field."""

    COLUMNS = {
        "field_name": "string",
        "field_value": "string",
        "approx_messages": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str, counters_per_field: int = 400):
        self.counters_per_field = counters_per_field
        self.summary = KeyedTable(spark, path, self.COLUMNS, ["field_name"])

    def start(self, topic: Topic, runner: Runner) -> StreamingQuery:
        """Start a query that updates the summary from an input topic."""
        fields = {name: F.col(name).cast("string") for name in TRACKED_FIELDS}
        fields[_ALL_MESSAGES] = F.lit("")
        field_map = F.map_from_arrays(
            F.array(*map(F.lit, fields)), F.array(*fields.values())
        )
        values = parse_results(topic.stream(), *TRACKED_FIELDS).select(
            F.explode(field_map).alias("field_name", "field_value"),
            F.lit(1).alias("approx_messages"),
        )
        return runner.on_rows(values.dropna(subset="field_value"), self._add)

    def read(self, min_share: float = 0.015) -> DataFrame:
        """Return the values whose approximate count is at least ``min_share`` of all messages."""
        summary = self.summary.read()
        is_total = F.col("field_name") == _ALL_MESSAGES
        n_messages = summary.where(is_total).agg(F.sum("approx_messages")).scalar()
        return summary.where(
            ~is_total & (F.col("approx_messages") >= n_messages * min_share)
        )

    def _add(self, values: DataFrame, batch_id: int) -> None:
        count = F.col("approx_messages")
        field_window = Window.partitionBy("field_name")
        overflow_count = F.when(
            F.col("rank") > self.counters_per_field, count
        ).otherwise(0)
        merged = (
            values.unionByName(self.summary.read())
            .groupBy("field_name", "field_value")
            .agg(F.sum(count).alias("approx_messages"))
            # Spark applies this limit in every task before it shuffles for the window.
            .withColumn("rank", F.row_number().over(field_window.orderBy(count.desc())))
            .where(F.col("rank") <= self.counters_per_field + 1)
            .withColumn(
                "approx_messages", count - F.max(overflow_count).over(field_window)
            )
        )
        self.summary.overwrite(merged.where(count > 0), batch_id)


def stream_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent athletes, sports and countries in the input topic."""
    frequent_keys = FrequentKeys(spark, new_scratch_path(spark, "frequent-keys"))
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    frequent_keys.start(topic, Runner.from_start(spark)).awaitTermination()
    return frequent_keys.read()
