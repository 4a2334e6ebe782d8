"""Streaming jobs that parse topic messages into columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake.functions.json_text import (
    parse_json_object,
    quote_numbers,
    strip_escapes,
)
from enrichlake.operators.messages import parse_results, flatten_payload
from enrichlake.schemas import (
    MESSAGE_ID,
    RESULT_MESSAGES,
    STATS_FIELDS,
    STATS_MESSAGES,
    as_string_columns,
)
from enrichlake.sources.topics import Topic, open_archived_topic
from enrichlake.streaming.runner import Runner, drain_to_table


def stream_published_stats(topic: Topic) -> DataFrame:
    """Stream an output topic's fields as strings, preserving the original number formatting."""
    json_text = quote_numbers(strip_escapes(F.col("msg_value")), STATS_FIELDS)
    return flatten_payload(
        topic.stream(), parse_json_object(json_text, as_string_columns(STATS_FIELDS))
    ).select(*STATS_FIELDS)


def start_read_back(
    topic: Topic, runner: Runner, sink_format: str = "console", **sink_options: str
) -> StreamingQuery:
    """Replay an output topic into any streaming sink. Console output is not truncated."""
    writer = runner.writer(stream_published_stats(topic)).format(sink_format)
    return writer.option("truncate", False).options(**sink_options).start()


def parse_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the input topic to a typed table, using the same parser as the enrichment."""
    fields = ("athlete_id", "sport", "medal", "timestamp")
    messages = open_archived_topic(spark, data_dir, RESULT_MESSAGES).stream()
    return drain_to_table(
        parse_results(messages, *fields).select(*MESSAGE_ID, *fields), "parsed"
    )


def read_back_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the output topic into string columns to inspect what was published."""
    topic = open_archived_topic(spark, data_dir, STATS_MESSAGES)
    return drain_to_table(stream_published_stats(topic), "read-back")
