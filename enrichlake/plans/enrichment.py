"""Batch jobs for each enrichment step: publish, decode, validate, join and average."""

from pyspark.sql import DataFrame, SparkSession

from enrichlake.operators.averages import STREAM_RULES
from enrichlake.operators.cleaning import all_numeric
from enrichlake.operators.messages import decode, encode
from enrichlake.schemas import (
    BIO_VALUE_COLUMNS,
    BIOS,
    MESSAGE_ID,
    RESULT_FIELDS,
    RESULT_MESSAGES,
    RESULTS,
    select_columns,
)
from enrichlake.scratch import new_scratch_path
from enrichlake.sources.tables import (
    read_table,
    read_tables,
    repartition_small_file,
    table_path,
)
from enrichlake.sources.topics import FolderTopic, Topic


def publish_table(df: DataFrame, topic: Topic, key_col: str = "result_id") -> None:
    """Publish each row to a topic as a JSON message keyed by ``key_col``."""
    topic.publish(encode(df, key_col))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str = "athlete_id",
    prefix: str = "bio_",
) -> DataFrame:
    """Inner join facts to a dimension, adding ``prefix`` to conflicting dimension column names.

    Adaptive query execution (AQE) broadcasts the dimension if it is small enough, and otherwise
    splits skewed partitions.
    """
    conflicting_columns = (set(dimension.columns) & set(facts.columns)) - {join_key}
    return facts.join(
        dimension.withColumnsRenamed(
            {name: prefix + name for name in conflicting_columns}
        ),
        join_key,
    )


def create_results_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Create a topic and publish the results table from ``data_dir`` to it."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    path = table_path(data_dir, RESULTS)
    publish_table(repartition_small_file(spark.read.parquet(path), path), topic)
    return topic


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results table to a new topic and read back the message keys and values."""
    return (
        create_results_topic(spark, data_dir)
        .read()
        .select("msg_key", "msg_value")
        .toDF("key", "value")
    )


def decode_messages_losslessly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode plain and double-encoded result messages, preserving quotes, tabs and accents."""
    fields = select_columns(
        RESULT_FIELDS,
        "result_id",
        "athlete_id",
        "athlete_name",
        "sport",
        "medal",
        "country_noc",
    )
    messages = read_table(spark, data_dir, RESULT_MESSAGES)
    return decode(messages, fields).select(*MESSAGE_ID, "was_wrapped", *fields)


def valid_athlete_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to bios with numeric height and weight, leaving the values unchanged."""
    bios = read_table(spark, data_dir, BIOS)
    return bios.where(all_numeric()).select(
        "athlete_id", "full_name", *BIO_VALUE_COLUMNS
    )


def join_results_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to every bio with the same ``athlete_id``, keeping both country columns."""
    results, bios = read_tables(spark, data_dir, RESULTS, BIOS)
    return join_dimension(
        results.select("athlete_id", "result_id", "sport", "medal", "country_noc"),
        bios.select("athlete_id", "full_name", *BIO_VALUE_COLUMNS),
    )


def avg_stats_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming averages directly from the source tables."""
    return STREAM_RULES.means(
        STREAM_RULES.totals(*read_tables(spark, data_dir, RESULTS, BIOS))
    )
