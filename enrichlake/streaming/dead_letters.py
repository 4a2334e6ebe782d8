"""Capture messages dropped by the enrichment as dead letters, and replay the recoverable ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.functions.values import as_integer
from enrichlake.operators.cleaning import all_numeric
from enrichlake.operators.joins import null_safe_join
from enrichlake.operators.messages import (
    PAYLOAD,
    decode,
    parse_stripped_payload,
    with_payload,
)
from enrichlake.plans.bio_changes import apply_changes, get_latest_changes
from enrichlake.plans.enrichment import publish_table
from enrichlake.schemas import (
    BIO_CHANGES,
    BIO_VALUE_COLUMNS,
    BIOS,
    MESSAGE_COLUMNS,
    MESSAGE_ID,
    RESULT_FIELDS,
    RESULT_MESSAGES,
    select_columns,
)
from enrichlake.scratch import new_scratch_path
from enrichlake.sources.tables import read_table, read_tables
from enrichlake.sources.topics import FolderTopic, Topic, open_archived_topic
from enrichlake.streaming.joined import JoinedStream

# Keep timestamps as strings so they are replayed in their original format.
_RAW_RESULT_FIELDS = {**RESULT_FIELDS, "held_at": "string"}

# Schema of a replayed message: original partition and offset, failure reason and result fields.
REPLAY_FIELDS = {
    **select_columns(MESSAGE_COLUMNS, *MESSAGE_ID),
    "reason": "string",
    **_RAW_RESULT_FIELDS,
}


def lost_messages(topic: Topic, bios: DataFrame) -> JoinedStream:
    """Stream the messages that match no valid bio, tagged with the first applicable ``reason``."""
    messages = with_payload(
        topic.stream(),
        parse_stripped_payload(select_columns(RESULT_FIELDS, "athlete_id")),
    )
    keyed_messages = messages.withColumn("athlete_id", F.col(PAYLOAD)["athlete_id"])
    athletes = bios.groupBy("athlete_id").agg(
        F.bool_or(all_numeric()).alias("has_measures")
    )
    reason = (
        F.when(F.coalesce("msg_value", F.lit("")) == "", "empty")
        .when(F.col(PAYLOAD).isNull(), "broken")
        .when(F.col("athlete_id").isNull(), "bad_id")
        .when(F.col("has_measures").isNull(), "unknown_athlete")
        .when(~F.col("has_measures"), "no_measures")
    )

    def select_dead_letters(joined: DataFrame) -> DataFrame:
        return joined.select(*MESSAGE_COLUMNS, reason.alias("reason")).dropna(
            subset="reason"
        )

    return JoinedStream(
        keyed_messages, athletes, how="left", finish=select_dead_letters
    )


def replay_dead_letters(
    dead_letters: DataFrame, bios: DataFrame, retry_topic: Topic
) -> None:
    """Publish the dead letters that now match a valid bio and are not yet in ``retry_topic``.

    Messages are decoded losslessly, and athlete ids may be quoted or have a ``.0`` suffix.
    All result fields are republished. Most parse failures are caused by quotes in names, so
    consumers of ``retry_topic`` should also use `decode`.
    """
    decoded = decode(dead_letters, {**_RAW_RESULT_FIELDS, "athlete_id": "string"})
    normalized_id = F.regexp_replace("athlete_id", r"\.0+\z", "")
    repaired = decoded.withColumn("athlete_id", as_integer(normalized_id)).select(
        *REPLAY_FIELDS
    )
    valid_athlete_ids = bios.where(all_numeric()).select("athlete_id").distinct()
    matched = null_safe_join(repaired, valid_athlete_ids, ["athlete_id"], "left_semi")
    replayed_ids = read_replayed_messages(retry_topic).select(*MESSAGE_ID)
    publish_table(
        null_safe_join(matched, replayed_ids, MESSAGE_ID, "left_anti"), retry_topic
    )


def read_replayed_messages(retry_topic: Topic) -> DataFrame:
    """Read the messages published by `replay_dead_letters`, decoded into `REPLAY_FIELDS`."""
    return decode(retry_topic.read().select("msg_value"), REPLAY_FIELDS).select(
        *REPLAY_FIELDS
    )


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every message the enrichment would drop to a dead-letter table, with the reason."""
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    return lost_messages(topic, read_table(spark, data_dir, BIOS)).drain("dead-letters")


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish dead letters to a retry topic if lossless decoding or a bio change recovers them."""
    bios, changes = read_tables(spark, data_dir, BIOS, BIO_CHANGES)
    current_bios = apply_changes(
        bios.select("athlete_id", *BIO_VALUE_COLUMNS), get_latest_changes(changes)
    )
    retry_topic = FolderTopic(spark, new_scratch_path(spark, "retries")).create()
    replay_dead_letters(
        message_dead_letters(spark, data_dir), current_bios, retry_topic
    )
    return read_replayed_messages(retry_topic)
