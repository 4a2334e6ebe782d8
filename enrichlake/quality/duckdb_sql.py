"""DuckDB reference queries used to test the data quality audits."""

from enrichlake.duckdb_sql import (
    DECODED,
    LANDED_BIOS,
    LANDED_RESULTS,
    AVG_MEASURES,
    MEDALS,
    MESSAGES,
    PLACE,
    STATS,
    VALID_BIOS,
    normalize_columns,
    gold,
    json_object,
    json_strings,
    silver,
    normalize_text,
)
from enrichlake.schemas import BIO_COLUMNS, BIOS, RESULT_COLUMNS, RESULTS, SOURCE_TABLES

LANDING_QUARANTINE = rf"""
WITH {LANDED_RESULTS}, {LANDED_BIOS},
lines AS (
    SELECT 'athlete_event_results' AS table_name, file_name, line_no, line_text, raw,
        11 AS n_fields, [result_id, athlete_id] AS ids
    FROM result_fields
    UNION ALL
    SELECT 'athlete_bio', file_name, line_no, line_text, raw, 8, [athlete_id] FROM bio_fields)
SELECT table_name, file_name, line_no,
    CASE WHEN len([f FOR f IN raw IF f LIKE '"%' AND NOT regexp_matches(f, '^"([^"\\]|\\.)*"')]) > 0
            THEN 'open_quote'
         WHEN len(raw) <> n_fields THEN 'field_count'
         WHEN len([id FOR id IN ids
                   IF TRY_CAST(id AS BIGINT) IS NULL
                       OR NOT regexp_matches(id, '^ *[+-]?\d+ *$')]) > 0
            THEN 'bad_id' END AS reason,
    line_text
FROM lines WHERE reason IS NOT NULL"""

LANDING_COLUMN_PROFILE = rf"""
WITH {LANDED_RESULTS}, {LANDED_BIOS},
cells AS (
    SELECT 'athlete_event_results' AS table_name, column_name, v
    FROM result_fields UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(RESULT_COLUMNS)}))
    UNION ALL
    SELECT 'athlete_bio', column_name, v
    FROM bio_fields UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(BIO_COLUMNS)})))
SELECT table_name, column_name,
    CASE count(v)
        WHEN 0 THEN 'text'
        WHEN count(TRY_CAST(v AS BIGINT)) FILTER (regexp_matches(v, '^ *[+-]?\d+ *$'))
            THEN 'integer'
        WHEN count(TRY_CAST(v AS DOUBLE)) THEN 'double'
        WHEN count(*) FILTER (lower(v) IN ('true', 'false')) THEN 'boolean'
        WHEN count(TRY_CAST(v AS TIMESTAMP)) FILTER (regexp_matches(v, '^\d+-\d\d-\d\d(T|$)'))
            THEN 'time'
        ELSE 'text' END AS inferred_kind,
    count(*) AS n_rows, count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct,
    CAST(max(length(v)) AS INTEGER) AS max_length
FROM cells GROUP BY table_name, column_name"""


def _row_counts_sql(table: str, silver_table: str, join_table: str) -> str:
    string_cols = (
        name for name, dtype in SOURCE_TABLES[table].items() if dtype == "string"
    )
    is_changed = " OR ".join(
        f"{name} <> {normalize_text(name)}" for name in string_cols
    )
    is_matched = f"coalesce(athlete_id IN (SELECT athlete_id FROM {join_table}), false)"
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_bronze,
    (SELECT count(*) FROM {table} WHERE {is_changed}) AS n_changed,
    (SELECT count(*) FROM {table}) - count(*) AS n_duplicates, count(*) AS n_silver,
    count(*) FILTER ({is_matched}) AS n_matched, count(*) FILTER (NOT {is_matched}) AS n_unmatched,
    (SELECT count(*) FROM {silver_table} JOIN {join_table} USING (athlete_id)) AS n_pairs
FROM {silver_table}"""


LAYER_ROW_COUNTS = f"""
WITH {silver()}
{_row_counts_sql(RESULTS, "silver_results", "silver_bios")}
UNION ALL
{_row_counts_sql(BIOS, "silver_bios", "silver_results")}"""

DUPLICATE_RESULTS = f"""
SELECT * EXCLUDE (spelling), count(*) AS n_rows, count(DISTINCT spelling) AS n_spellings
FROM (SELECT {normalize_columns(RESULT_COLUMNS)}, r AS spelling FROM athlete_event_results r)
GROUP BY ALL HAVING count(*) > 1"""

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{c}]) > 1 THEN '{c}' END" for c in BIO_COLUMNS
)

BIO_KEY_CONFLICTS = f"""
WITH {silver()}
SELECT *, n_results * (n_profiles - 1) AS extra_pairs
FROM (SELECT athlete_id, count(*) AS n_profiles, concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing,
          (SELECT count(*) FROM silver_results r WHERE r.athlete_id = b.athlete_id) AS n_results
      FROM silver_bios b GROUP BY athlete_id HAVING count(*) > 1)"""

ENRICHMENT_COVERAGE = f"""
WITH {VALID_BIOS},
classed AS (
    SELECT edition_id, {normalize_text("sport")} AS sport,
        CASE WHEN athlete_id IS NULL THEN 'no_id'
             WHEN athlete_id NOT IN (SELECT athlete_id FROM athlete_bio) THEN 'no_bio'
             WHEN athlete_id IN (SELECT athlete_id FROM valid_bios) THEN 'usable'
             ELSE 'no_measures' END AS class
    FROM athlete_event_results)
SELECT edition_id, sport, count(*) AS n_results, count(*) FILTER (class = 'no_id') AS n_no_id,
    count(*) FILTER (class = 'no_bio') AS n_no_bio,
    count(*) FILTER (class = 'no_measures') AS n_no_measures,
    count(*) FILTER (class = 'usable') AS n_usable,
    count(*) FILTER (class = 'usable') / count(*) AS usable_share
FROM classed GROUP BY ALL"""

STREAM_BATCH_PARITY = f"""
WITH {VALID_BIOS}, {silver()}, {gold()},
live AS (
    SELECT {normalize_text("sport")} AS sport, {normalize_text("medal")} AS medal, {normalize_text("sex")} AS sex,
        {normalize_text("b.country_noc")} AS country_noc, count(*) AS n_pairs, {AVG_MEASURES}
    FROM athlete_event_results JOIN valid_bios b USING (athlete_id) GROUP BY ALL)
SELECT coalesce(s.sport, g.sport) AS sport, coalesce(s.medal, g.medal) AS medal,
    coalesce(s.sex, g.sex) AS sex, coalesce(s.country_noc, g.country_noc) AS country_noc,
    coalesce(s.n_pairs, 0) AS n_stream, coalesce(g.n_pairs, 0) AS n_batch,
    s.avg_height AS stream_height, g.avg_height AS batch_height,
    s.avg_weight AS stream_weight, g.avg_weight AS batch_weight
FROM live s FULL JOIN gold g
    ON [s.sport, s.medal, s.sex, s.country_noc]
        IS NOT DISTINCT FROM [g.sport, g.medal, g.sex, g.country_noc]"""

TOPIC_OFFSET_GAPS = """
SELECT topic, msg_partition, lag(msg_offset) OVER log + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER log - 1 AS n_missing,
    lag(msg_time) OVER log AS time_before, msg_time AS time_after
FROM (SELECT 'result_messages' AS topic, * FROM result_messages
      UNION ALL
      SELECT 'stats_messages', * FROM stats_messages)
WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0"""

TOPIC_TABLE_RECONCILIATION = f"""
WITH {MESSAGES},
counted AS (
    SELECT result_id, athlete_id, count(*) FILTER (side = 'table') AS n_table,
        count(*) FILTER (side = 'topic') AS n_topic
    FROM (SELECT result_id, athlete_id, 'table' AS side FROM athlete_event_results
          UNION ALL
          SELECT result_id, athlete_id, 'topic' FROM messages)
    WHERE result_id IN (SELECT result_id FROM messages) GROUP BY ALL)
SELECT *, CASE WHEN n_topic = 0 THEN 'only_table' WHEN n_table = 0 THEN 'only_topic'
               WHEN n_topic > n_table THEN 'more_in_topic' ELSE 'more_in_table' END AS status
FROM counted WHERE n_table <> n_topic"""

MESSAGE_DELAY_PROFILE = f"""
WITH {MESSAGES}, limits AS (SELECT unnest([1, 10, 60, 360, 1440, 10080, 43200]) AS limit_minutes)
SELECT *, n_late / n_messages AS late_share
FROM (SELECT {normalize_text("sport")} AS sport, limit_minutes, count(*) AS n_messages,
          count(*) FILTER (msg_time > event_time + to_minutes(limit_minutes)) AS n_late
      FROM messages, limits WHERE event_time IS NOT NULL GROUP BY ALL)"""

SNAPSHOT_COMPLETENESS = f"""
WITH {STATS},
sent AS (
    SELECT snapshot_at, [sport, medal, sex, country_noc] AS g, count(*) AS n,
        count(DISTINCT [avg_height, avg_weight]) AS n_means
    FROM stats WHERE snapshot_at IS NOT NULL GROUP BY ALL),
debuts AS (SELECT min(snapshot_at) AS debut FROM sent GROUP BY g)
SELECT snapshot_at, CAST(sum(n) AS BIGINT) AS n_messages, count(*) AS n_groups,
    (SELECT count(*) FROM debuts WHERE debut = snapshot_at) AS n_new,
    count(*) FILTER (n_means > 1) AS n_ambiguous,
    (SELECT count(*) FROM debuts WHERE debut <= snapshot_at) - count(*) AS n_missing
FROM sent GROUP BY snapshot_at"""

_TRIMMED_COLUMNS = ", ".join(
    f"trim({name}, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS {name}"
    for name in ("place", "medal", "athlete_name")
)
_MEDAL = f"CASE WHEN {normalize_text('medal')} IN {MEDALS} THEN {normalize_text('medal')} END"

CONTEST_INTEGRITY = f"""
WITH entries AS (
    SELECT *, {_MEDAL} AS given,
        CASE {PLACE} WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' END AS due
    FROM (SELECT * REPLACE ({_TRIMMED_COLUMNS}) FROM athlete_event_results)),
contests AS (
    SELECT result_id, count(*) AS n_rows, count(*) FILTER (due = 'gold') = 0 AS no_winner,
        count(given) FILTER (given IS DISTINCT FROM due) > 0 AS medal_not_earned,
        count(due) FILTER (given IS NULL) > 0 AS medal_withheld,
        count(DISTINCT edition_id) > 1 AS several_editions,
        count(DISTINCT held_at) > 1 AS several_times,
        count(DISTINCT is_team) > 1 AS teams_and_individuals
    FROM entries GROUP BY result_id)
SELECT result_id, fault, n_rows
FROM contests UNPIVOT (applies FOR fault IN (no_winner, medal_not_earned, medal_withheld,
    several_editions, several_times, teams_and_individuals))
WHERE applies"""

RESULT_CORRECTIONS = f"""
WITH {DECODED},
sent AS (
    SELECT *, CASE WHEN athlete_id = 1 THEN {normalize_text("athlete_name")} END AS unregistered_name,
        {PLACE} AS placed, {_MEDAL} AS given,
        row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS turn
    FROM (SELECT * REPLACE ({_TRIMMED_COLUMNS}) FROM (SELECT *, {json_strings("place")} FROM decoded))
    WHERE result_id IS NOT NULL AND athlete_id IS NOT NULL)
SELECT result_id, athlete_id, unregistered_name,
    first(placed ORDER BY turn) FILTER (place <> '') AS first_place,
    last(placed ORDER BY turn) FILTER (place <> '') AS last_place,
    first(given ORDER BY turn) AS first_medal, last(given ORDER BY turn) AS last_medal,
    min(msg_time) AS first_time, max(msg_time) AS last_time
FROM sent GROUP BY ALL
HAVING first_place IS DISTINCT FROM last_place OR first_medal IS DISTINCT FROM last_medal"""

MESSAGE_SCHEMA_DRIFT = f"""
WITH sent AS (
    SELECT topic, msg_time, CASE WHEN json_valid(msg_value) THEN msg_value END AS v
    FROM (SELECT 'result_messages' AS topic, * FROM result_messages
          UNION ALL SELECT 'stats_messages', * FROM stats_messages)),
objects AS (
    SELECT topic, msg_time, {json_object("payload")} AS doc
    FROM (SELECT *, CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' ELSE v END AS payload
          FROM sent)),
fields AS (
    SELECT topic, msg_time, unnest(json_keys(doc)) AS field_name,
        unnest(json_extract(doc, '$.*')) AS content
    FROM objects),
typed AS (
    SELECT *, CASE
        WHEN coalesce(json_type(content), 'NULL') = 'NULL' THEN 'null'
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(json_type(content))
        WHEN json_type(content) <> 'DOUBLE' AND TRY_CAST(content::TEXT AS BIGINT) IS NOT NULL
            THEN 'integer'
        ELSE 'number' END AS kind,
        CASE topic WHEN 'result_messages' THEN ['athlete_id', 'sport', 'medal', 'timestamp']
            ELSE ['sport', 'medal', 'sex', 'country_noc', 'timestamp', 'avg_height', 'avg_weight']
            END AS declared
    FROM fields)
SELECT topic, field_name, kind AS json_type,
    CASE WHEN NOT list_contains(declared, lower(field_name)) THEN 'undeclared'
         WHEN NOT list_contains(declared, field_name) THEN 'wrong_case'
         WHEN kind = 'null' OR CASE WHEN field_name = 'athlete_id' THEN kind = 'integer'
             WHEN field_name LIKE 'avg%' THEN kind IN ('integer', 'number')
             ELSE kind = 'string' END THEN 'ok'
         ELSE 'wrong_type' END AS status,
    count(*) AS n_messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM typed GROUP BY ALL"""


def _repair_measure_sql(measure: str, unit: str, low: int, high: int) -> str:
    def cast_double(expr: str) -> str:
        return f"TRY_CAST({expr} AS DOUBLE)"

    bounds = (
        cast_double(f"regexp_extract({measure}, '^([0-9. ]+)-([0-9. ]+)$', {n})")
        for n in (1, 2)
    )
    candidates = {
        "as_given": cast_double(measure),
        "decimal_comma": cast_double(f"replace({measure}, ',', '.')"),
        "unit_suffix": cast_double(
            f"regexp_replace(lower({measure}), '{unit} *$', '')"
        ),
        "range_middle": f"({' + '.join(bounds)}) / 2",
        "tenfold": f"{cast_double(measure)} / 10",
        "metres": f"{cast_double(measure)} * 100" if measure == "height" else "NULL",
    }
    when_clauses = {
        rule: f"WHEN {value} BETWEEN {low} AND {high}"
        for rule, value in candidates.items()
    }
    return f"""
    CASE {" ".join(f"{when_clauses[r]} THEN {candidates[r]}" for r in when_clauses)} END AS {measure}_{unit},
    CASE {" ".join(f"{when_clauses[r]} THEN '{r}'" for r in when_clauses)}
        WHEN trim({measure}, ' ') <> '' THEN 'unreadable' ELSE 'missing' END AS {measure}_rule"""


BIO_MEASURE_REPAIR = f"""
SELECT athlete_id, height, weight,
    {_repair_measure_sql("height", "cm", 100, 250)}, {_repair_measure_sql("weight", "kg", 25, 250)}
FROM athlete_bio"""
