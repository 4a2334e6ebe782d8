"""Detect schema drift between producer payloads and the schemas that consumers declare."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.functions.json_text import json_fields, json_string, json_type
from enrichlake.operators.cleaning import union_with_source
from enrichlake.schemas import (
    AVERAGE_COLUMNS,
    GROUP_COLUMNS,
    RESULT_MESSAGES,
    STATS_MESSAGES,
)
from enrichlake.sources.topics import read_messages

DeclaredSchema = Mapping[str, Sequence[str]]
"""Maps each field name to its allowed JSON types."""

DECLARED_FIELDS: dict[str, DeclaredSchema] = {
    RESULT_MESSAGES: {
        "athlete_id": ["integer"],
        **dict.fromkeys(("sport", "medal", "timestamp"), ["string"]),
    },
    STATS_MESSAGES: {
        **dict.fromkeys((*GROUP_COLUMNS, "timestamp"), ["string"]),
        **dict.fromkeys(AVERAGE_COLUMNS, ["number", "integer"]),
    },
}


def detect_schema_drift(messages: DataFrame, schema: DeclaredSchema) -> DataFrame:
    """Return ``status``, count and first/last seen times per ``field_name`` and ``json_type``.

    Only valid JSON objects are inspected. Double-encoded payloads are decoded losslessly.
    """
    payload = F.coalesce(json_string(F.col("msg_value")), "msg_value").alias("text")
    fields = (
        messages.select("msg_time", payload)
        .select("msg_time", json_fields(F.col("text")).alias("fields"))
        # With a plain explode, the optimizer would infer a filter that parses the JSON again.
        .select("msg_time", F.explode_outer("fields").alias("field_name", "value"))
        .dropna(subset="field_name")
    )
    return (
        fields.groupBy("field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("n_messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .select(
            "field_name",
            "json_type",
            _drift_status(schema),
            "n_messages",
            "first_seen",
            "last_seen",
        )
    )


def _drift_status(schema: DeclaredSchema) -> Column:
    name = F.col("field_name")
    status = F.when(F.lower(name).isin(*schema), "wrong_case").otherwise("undeclared")
    for field, allowed_types in schema.items():
        type_status = F.when(
            F.col("json_type").isin("null", *allowed_types), "ok"
        ).otherwise("wrong_type")
        status = F.when(name == field, type_status).otherwise(status)
    return status.alias("status")


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renamed, retyped and new fields in both topics, which parsing silently drops."""
    return union_with_source(
        {
            topic: detect_schema_drift(read_messages(spark, data_dir, topic), schema)
            for topic, schema in DECLARED_FIELDS.items()
        },
        "topic",
    )
