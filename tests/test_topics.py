"""Tests for folder-backed topics and the options passed to Spark's Kafka connector."""

from unittest.mock import MagicMock

from enrichlake.plans.enrichment import publish_table
from enrichlake.schemas import MESSAGE_COLUMNS
from enrichlake.sources.topics import FolderTopic, KafkaTopic
from tests.support import assert_rows, parse_utc, create_df, results

# Dummy broker address and credentials for testing.
BOOTSTRAP_SERVERS = "broker.invalid:9093"
CLIENT_CONFIG = {"sasl.jaas.config": "made-up login"}
CONNECTION_OPTIONS = {
    "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
    "kafka.sasl.jaas.config": "made-up login",
}


def test_publish_serializes_row_as_compact_json_without_nulls(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    held_at = parse_utc("2024-07-14T09:30:00.9999")
    row = {"sport": ' É"\\\t', "medal": "", "is_team": False, "held_at": held_at}
    publish_table(results(spark, row), topic)
    expected_json = (
        r'{"result_id":1,"sport":" É\"\\\t","medal":"","is_team":false,'
        r'"held_at":"2024-07-14T09:30:00.999Z"}'
    )
    assert_rows(topic.read().select("msg_key", "msg_value"), [("1", expected_json)])


def test_folder_topic_offsets_are_unique_and_increase_across_batches(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for result_id in (1, 2):
        publish_table(results(spark, *[{"result_id": result_id}] * 10), topic)
    messages = topic.read().orderBy("msg_offset").collect()
    assert len({(row.msg_partition, row.msg_offset) for row in messages}) == 20
    assert [row.msg_key for row in messages] == ["1"] * 10 + ["2"] * 10


def test_kafka_stream_reads_from_earliest_with_rate_limit_and_tolerates_data_loss(
    spark,
):
    mock_spark = MagicMock()
    mock_reader = mock_spark.readStream.option.return_value
    mock_reader.load.return_value = create_df(
        spark,
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
        [(None, "é".encode(), "results", 1, 2**33, parse_utc("2024-01-01"))],
    )
    topic = KafkaTopic(
        mock_spark, "results", BOOTSTRAP_SERVERS, CLIENT_CONFIG, messages_per_batch=5
    )
    stream_df = topic.stream()

    mock_spark.readStream.option.assert_called_once_with("maxOffsetsPerTrigger", 5)
    mock_reader.load.assert_called_once_with(
        format="kafka",
        subscribe="results",
        startingOffsets="earliest",
        failOnDataLoss=False,
        minPartitions=mock_spark.sparkContext.defaultParallelism,
        **CONNECTION_OPTIONS,
    )
    assert stream_df.dtypes == list(MESSAGE_COLUMNS.items())
    assert_rows(stream_df, [(1, 2**33, None, "é", parse_utc("2024-01-01"))])
    assert "made-up" not in repr(topic)


def test_kafka_publish_writes_key_and_value_columns(spark):
    mock_df = MagicMock()
    KafkaTopic(spark, "averages", BOOTSTRAP_SERVERS, CLIENT_CONFIG).publish(mock_df)
    mock_format = mock_df.select.return_value.write.format
    mock_options = mock_format.return_value.mode.return_value.options
    mock_df.select.assert_called_once_with("key", "value")
    mock_format.assert_called_once_with("kafka")
    mock_options.assert_called_once_with(topic="averages", **CONNECTION_OPTIONS)
    mock_options.return_value.save.assert_called_once_with()
