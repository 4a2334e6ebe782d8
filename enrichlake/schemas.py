"""Names and schemas of the tables and messages that the jobs read and write."""

from collections.abc import Mapping

Columns = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in schema order."""

RESULTS = "athlete_event_results"
BIOS = "athlete_bio"
BIO_CHANGES = "bio_changes"
EDITIONS = "editions"
RESULT_MESSAGES = "result_messages"
STATS_MESSAGES = "stats_messages"
AVG_STATS = "avg_stats"

RESULT_COLUMNS = {
    "result_id": "bigint",
    "athlete_id": "bigint",
    "athlete_name": "string",
    "edition_id": "bigint",
    "sport": "string",
    "event_name": "string",
    "country_noc": "string",
    "place": "string",
    "medal": "string",
    "is_team": "boolean",
    "held_at": "timestamp",
}

BIO_COLUMNS = {
    "athlete_id": "bigint",
    "full_name": "string",
    "sex": "string",
    "born": "string",
    "height": "string",
    "weight": "string",
    "country_noc": "string",
    "description": "string",
}

BIO_CHANGE_COLUMNS = {
    "change_id": "bigint",
    "athlete_id": "bigint",
    "change_kind": "string",
    "changed_at": "timestamp",
    "sex": "string",
    "height": "string",
    "weight": "string",
    "country_noc": "string",
}

MESSAGE_COLUMNS = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "msg_key": "string",
    "msg_value": "string",
    "msg_time": "timestamp",
}

# JSON payload schema for the input topic. `timestamp` is the contest end time.
RESULT_FIELDS = {**RESULT_COLUMNS, "timestamp": "string"}

# JSON payload schema for the output topic. `timestamp` is the snapshot time.
STATS_FIELDS = {
    "sport": "string",
    "medal": "string",
    "sex": "string",
    "country_noc": "string",
    "avg_height": "double",
    "avg_weight": "double",
    "timestamp": "string",
}

SOURCE_TABLES = {RESULTS: RESULT_COLUMNS, BIOS: BIO_COLUMNS}

# Archive tables for each source table's raw CSV files, with one row per line.
LINE_ARCHIVE_TABLES = {RESULTS: "landing_results", BIOS: "landing_bio"}

GROUP_COLUMNS = ("sport", "medal", "sex", "country_noc")
MEASURES = ("height", "weight")
AVERAGE_COLUMNS = ("avg_height", "avg_weight")
BIO_VALUE_COLUMNS = ("sex", "height", "weight", "country_noc")
MEDALS = ("gold", "silver", "bronze")

# In centimetres and kilograms. Out-of-range values use other units or are placeholders.
PLAUSIBLE_RANGES = {"height": (100, 250), "weight": (25, 250)}

# Sentinel athlete_id shared by all unregistered entrants.
UNREGISTERED_ID = 1

MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_time", *MESSAGE_ID)
CHANGE_ORDER = ("changed_at", "change_id")


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def select_columns(columns: Columns, *names: str) -> dict[str, str]:
    """Return the named columns and their types, in the order given."""
    return {name: columns[name] for name in names}


def as_string_columns(columns: Columns) -> dict[str, str]:
    """Return a copy of the schema with every column typed as string."""
    return dict.fromkeys(columns, "string")
