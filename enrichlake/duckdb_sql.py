"""Shared common table expressions (CTEs) for the DuckDB reference queries.

Each package has a ``duckdb_sql`` module that defines the expected output of its jobs in simple,
unoptimized SQL. These queries are used only by the tests to verify job results.
"""

from enrichlake.schemas import BIO_COLUMNS, RESULT_COLUMNS, Columns

MEDALS = "('gold', 'silver', 'bronze')"
AVG_MEASURES = """avg(TRY_CAST(height AS DOUBLE)) AS avg_height,
    avg(TRY_CAST(weight AS DOUBLE)) AS avg_weight"""
PLACE = r"TRY_CAST(regexp_extract(trim(place, ' '), '^=?(\d{1,9})$', 1) AS INTEGER)"


def normalize_text(expr: str) -> str:
    """Return SQL that lowercases a string and trims leading and trailing spaces."""
    return f"trim(lower({expr}), ' ')"


def finite(expr: str) -> str:
    """Return SQL that casts a string to a double, yielding null if invalid or non-finite."""
    return f"CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def to_utc(expr: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def normalize_columns(columns: Columns) -> str:
    """Return a select list that normalizes all string columns."""
    return ", ".join(
        f"{normalize_text(c)} AS {c}" if t == "string" else c
        for c, t in columns.items()
    )


def cast_columns(columns: Columns) -> str:
    """Return a select list that casts string columns to their declared types."""
    sql_types = {
        c: "TIMESTAMPTZ" if t == "timestamp" else t for c, t in columns.items()
    }
    return ", ".join(
        f"TRY_CAST({name} AS {dtype}) AS {name}" for name, dtype in sql_types.items()
    )


def json_integer(name: str) -> str:
    """Return SQL that extracts a field of ``doc``, yielding null unless it is a 64-bit integer."""
    return f"""CASE WHEN json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(doc ->> '$.{name}' AS BIGINT) END AS {name}"""


def json_strings(*names: str) -> str:
    """Return a select list that extracts fields of ``doc`` as strings."""
    return ", ".join(f"doc ->> '$.{name}' AS \"{name}\"" for name in names)


def json_object(expr: str) -> str:
    """Return SQL that yields the string if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\\s*[{{]') THEN {expr} END"


def silver(results: str = "athlete_event_results", bios: str = "athlete_bio") -> str:
    """Build the ``silver_results`` and ``silver_bios`` CTEs from two bronze tables."""
    return f"""
silver_results AS (SELECT DISTINCT {normalize_columns(RESULT_COLUMNS)} FROM {results}),
silver_bios AS (SELECT DISTINCT {normalize_columns(BIO_COLUMNS)} FROM {bios})"""


def gold(results: str = "silver_results", bios: str = "silver_bios") -> str:
    """Build the ``gold`` CTE of group averages, taking the country from the results table."""
    return f"""
gold AS (
    SELECT sport, medal, sex, r.country_noc, count(*) AS n_pairs, {AVG_MEASURES}
    FROM {results} r JOIN {bios} b USING (athlete_id) GROUP BY ALL)"""


def _json_number(name: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(doc ->> '$.{name}' AS DOUBLE) END AS {name}"""


def _parse_json_messages(topic: str) -> str:
    return f"""(
        SELECT *, {json_object("stripped")} AS doc
        FROM (SELECT *, regexp_replace(replace(msg_value, '\\', ''), '^"|"$', '', 'g') AS stripped
              FROM {topic}))"""


def _csv_fields(table: str, columns: Columns) -> str:
    fields = ", ".join(
        f"nullif(fields[{i}], '') AS {c}" for i, c in enumerate(columns, start=1)
    )
    return rf"""(
    SELECT file_name, line_no, line_text, raw, {fields}
    FROM (
        SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '\"', '"') ELSE f END FOR f IN raw]
            AS fields
        FROM (SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1) AS raw
              FROM {table} WHERE line_no <> 1 AND trim(line_text) <> '')))"""


_EVENT_TIMESTAMP = r"""CASE WHEN regexp_matches(doc ->> '$.timestamp', '^\d{4}-.*T.*(Z|[+-]\d\d:\d\d)$')
        THEN TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMPTZ) END"""

MESSAGES = f"""
messages AS (
    SELECT *, {json_integer("result_id")}, {json_integer("athlete_id")},
        {json_strings("sport", "medal", "country_noc", "timestamp")}, {_EVENT_TIMESTAMP} AS event_time
    FROM {_parse_json_messages("result_messages")})"""

DECODED = f"""
unwrapped AS (
    SELECT *, coalesce(json_type(v) = 'VARCHAR', false) AS was_wrapped,
        CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' ELSE v END AS payload
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS v FROM result_messages)),
decoded AS (
    SELECT *, {json_integer("result_id")}, {json_integer("athlete_id")},
        {json_strings("athlete_name", "sport", "medal", "country_noc", "timestamp")}
    FROM (SELECT *, {json_object("payload")} AS doc FROM unwrapped))"""

STATS = f"""
stats AS (
    SELECT *, {json_strings("sport", "medal", "sex", "country_noc")},
        {_json_number("avg_height")}, {_json_number("avg_weight")}, {_EVENT_TIMESTAMP} AS snapshot_at
    FROM {_parse_json_messages("stats_messages")})"""

VALID_BIOS = """
valid_bios AS (
    SELECT * FROM athlete_bio
    WHERE TRY_CAST(height AS DOUBLE) IS NOT NULL AND TRY_CAST(weight AS DOUBLE) IS NOT NULL)"""

LANDED_RESULTS = f"""
result_fields AS {_csv_fields("landing_results", RESULT_COLUMNS)},
landed_results AS (SELECT {cast_columns(RESULT_COLUMNS)} FROM result_fields)"""

LANDED_BIOS = f"""
bio_fields AS {_csv_fields("landing_bio", BIO_COLUMNS)},
landed_bios AS (SELECT {cast_columns(BIO_COLUMNS)} FROM bio_fields)"""

SILVER_PAIRS = f"""{silver()},
pairs AS (
    SELECT r.*, sex, {finite("height")} AS height, {finite("weight")} AS weight,
        CAST(coalesce(medal IN {MEDALS}, false) AS INTEGER) AS won
    FROM silver_results r JOIN silver_bios USING (athlete_id))"""

EXAMPLES = f"""{SILVER_PAIRS},
examples AS (
    SELECT *, CAST(year({to_utc("held_at")}) AS INTEGER) AS held_year FROM pairs
    WHERE sport IS NOT NULL AND height BETWEEN 100 AND 250 AND weight BETWEEN 25 AND 250)"""
