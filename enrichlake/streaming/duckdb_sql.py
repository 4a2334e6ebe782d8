"""DuckDB reference queries for tests: each stream's expected output after consuming all input."""

from enrichlake.duckdb_sql import (
    DECODED,
    AVG_MEASURES,
    MEDALS,
    MESSAGES,
    STATS,
    VALID_BIOS,
    normalize_columns,
    finite,
    gold,
    json_integer,
    json_object,
    json_strings,
    normalize_text,
    to_utc,
)
from enrichlake.plans.duckdb_sql import PUBLISH_RESULTS
from enrichlake.schemas import BIO_COLUMNS

MESSAGE_PAIRS = f"""{MESSAGES}, {VALID_BIOS},
pairs AS (
    SELECT m.* EXCLUDE (country_noc), sex, b.country_noc, height, weight
    FROM messages m JOIN valid_bios b USING (athlete_id))"""

_IS_LATEST_PER_ENTRY = """row_number() OVER (
        PARTITION BY result_id, athlete_id
        ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1"""

PARSE_RESULT_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, athlete_id, sport, medal, "timestamp" FROM messages"""

READ_BACK_STATS = f"""
WITH {STATS}
SELECT sport, medal, sex, country_noc, {json_strings("avg_height", "avg_weight", "timestamp")}
FROM stats"""

MESSAGE_DEAD_LETTERS = f"""
WITH {MESSAGES}, {VALID_BIOS}
SELECT msg_partition, msg_offset, msg_key, msg_value, msg_time,
    CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
         WHEN doc IS NULL THEN 'broken'
         WHEN athlete_id IS NULL THEN 'bad_id'
         WHEN athlete_id NOT IN (SELECT athlete_id FROM athlete_bio) THEN 'unknown_athlete'
         ELSE 'no_measures' END AS reason
FROM messages ANTI JOIN valid_bios USING (athlete_id)"""

ENRICHMENT_STREAM = f"""
WITH {MESSAGE_PAIRS}
SELECT sport, medal, sex, country_noc, {AVG_MEASURES} FROM pairs GROUP BY ALL"""

ENRICHMENT_BOOTSTRAP = f"""
WITH {MESSAGES}, {VALID_BIOS},
sent AS (
    SELECT result_id, athlete_id, sport, medal FROM messages
    WHERE result_id IS NOT NULL AND athlete_id IS NOT NULL QUALIFY {_IS_LATEST_PER_ENTRY}),
entries AS (
    SELECT DISTINCT result_id, athlete_id, sport, medal
    FROM athlete_event_results ANTI JOIN sent USING (result_id, athlete_id)
    UNION ALL FROM sent)
SELECT sport, medal, sex, country_noc, count(*) AS n_pairs, {AVG_MEASURES}
FROM entries JOIN valid_bios USING (athlete_id) GROUP BY ALL"""

PAIRS_PER_MESSAGE = f"""
WITH {MESSAGES}, {VALID_BIOS}
SELECT msg_partition, msg_offset, count(height) AS n_pairs
FROM messages LEFT JOIN valid_bios USING (athlete_id) GROUP BY ALL"""

PUBLISH_AND_ENRICH = f"""
WITH {VALID_BIOS},
stripped AS (SELECT replace(value, '\\', '') AS text FROM ({PUBLISH_RESULTS})),
parsed AS (
    SELECT {json_integer("athlete_id")}, {json_strings("sport", "medal")}
    FROM (SELECT {json_object("text")} AS doc FROM stripped))
SELECT sport, medal, sex, country_noc, {AVG_MEASURES}
FROM parsed JOIN valid_bios USING (athlete_id) GROUP BY ALL"""

SNAPSHOT_HISTORY = f"""
WITH {MESSAGE_PAIRS},
years AS (SELECT DISTINCT CAST(year({to_utc("msg_time")}) AS INTEGER) AS batch_year FROM messages)
SELECT batch_year, sport, medal, sex, country_noc, count(*) AS n_pairs, {AVG_MEASURES}
FROM years JOIN pairs ON year({to_utc("msg_time")}) <= batch_year GROUP BY ALL"""

STREAM_ENRICHED_RESULTS = f"""
WITH {MESSAGE_PAIRS}
SELECT msg_partition, msg_offset, athlete_id, sport, medal, sex, country_noc,
    CAST(height AS DOUBLE) AS height, CAST(weight AS DOUBLE) AS weight
FROM pairs"""

STREAM_CHANGED_GROUPS_UPSERT = f"""
WITH {MESSAGE_PAIRS}
SELECT sport, medal, sex, country_noc, count(*) AS n_pairs, {AVG_MEASURES}, max(msg_time) AS last_msg_time
FROM pairs GROUP BY ALL"""

CURRENT_STATS_UPSERT = f"""
WITH {STATS}
SELECT sport, medal, sex, country_noc, avg_height, avg_weight, snapshot_at
FROM stats WHERE snapshot_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sport, medal, sex, country_noc
                           ORDER BY snapshot_at DESC, msg_partition DESC, msg_offset DESC) = 1"""

BIO_APPLY_CHANGES = """
SELECT DISTINCT athlete_id, sex, height, weight, country_noc, CAST(NULL AS BIGINT) AS change_id
FROM athlete_bio ANTI JOIN bio_changes USING (athlete_id)
UNION ALL
SELECT athlete_id, sex, height, weight, country_noc, change_id FROM bio_changes
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_kind <> 'delete'"""

STREAM_AVG_STATS_ONCE = f"""
WITH {MESSAGES}, {VALID_BIOS}
SELECT sport, medal, sex, country_noc, count(*) AS n_pairs, {AVG_MEASURES}
FROM (SELECT DISTINCT result_id, athlete_id, sport, medal FROM messages)
JOIN valid_bios USING (athlete_id) GROUP BY ALL"""

STREAM_TOPIC_TO_GOLD = f"""
WITH {MESSAGES},
silver_results AS (
    SELECT DISTINCT result_id, athlete_id, {normalize_text("sport")} AS sport, {normalize_text("medal")} AS medal,
        {normalize_text("country_noc")} AS country_noc
    FROM messages),
silver_bios AS (SELECT DISTINCT {normalize_columns(BIO_COLUMNS)} FROM athlete_bio),
{gold()}
SELECT * EXCLUDE (n_pairs) FROM gold"""

STREAM_DAILY_AVG_STATS = f"""
WITH {MESSAGE_PAIRS}
SELECT CAST({to_utc("event_time")} AS DATE) AS event_day, sport, sex, count(*) AS n_pairs, {AVG_MEASURES}
FROM pairs WHERE {to_utc("msg_time")} <= {to_utc("event_time")} + INTERVAL 24 HOURS GROUP BY ALL"""

STREAM_SLIDING_MEDAL_RATE = f"""
WITH {MESSAGES},
windowed AS (
    SELECT to_timestamp((floor(epoch(event_time) / 86400) - unnest(range(7))) * 86400)
            AS window_start,
        {normalize_text("country_noc")} AS country_noc, coalesce({normalize_text("medal")} IN {MEDALS}, false) AS won
    FROM messages WHERE event_time IS NOT NULL)
SELECT window_start, country_noc, count(*) AS n_messages, count(*) FILTER (won) AS n_medals,
    count(*) FILTER (won) / count(*) AS medal_rate
FROM windowed GROUP BY ALL"""

STREAM_CONTEST_BURSTS = """
WITH marked AS (
    SELECT msg_key, msg_time,
        epoch_us(msg_time) - lag(epoch_us(msg_time)) OVER (PARTITION BY msg_key ORDER BY msg_time)
            > 600000000 AS follows_pause
    FROM result_messages WHERE msg_key IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY msg_key ORDER BY msg_time) AS burst
    FROM marked)
SELECT msg_key, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS n_messages
FROM numbered GROUP BY msg_key, burst"""

STREAM_MEDAL_TABLE = f"""
WITH {MESSAGES},
entries AS (
    SELECT result_id, {normalize_text("medal")} AS medal, {normalize_text("country_noc")} AS country_noc
    FROM messages WHERE result_id IS NOT NULL AND athlete_id IS NOT NULL
    QUALIFY {_IS_LATEST_PER_ENTRY})
SELECT country_noc, count(*) FILTER (medal = 'gold') AS gold,
    count(*) FILTER (medal = 'silver') AS silver, count(*) FILTER (medal = 'bronze') AS bronze,
    count(*) AS total
FROM (SELECT DISTINCT * FROM entries WHERE medal IN {MEDALS}) GROUP BY ALL"""

STREAM_ATHLETE_FORM = f"""
WITH {MESSAGES},
starts AS (
    SELECT athlete_id, event_time, coalesce({normalize_text("medal")} IN {MEDALS}, false) AS won
    FROM messages WHERE result_id IS NOT NULL AND athlete_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY {_IS_LATEST_PER_ENTRY})
SELECT athlete_id, count(*) AS n_starts, count(*) FILTER (won) AS n_medals,
    max(event_time) AS last_start_at, last_medal_at,
    count(*) FILTER (last_medal_at IS NULL OR event_time > last_medal_at) AS starts_since_medal
FROM (SELECT *, max(event_time) FILTER (won) OVER (PARTITION BY athlete_id) AS last_medal_at
      FROM starts)
GROUP BY ALL"""

STREAM_AWAIT_BIO = f"""
WITH {MESSAGES},
inserts AS (SELECT DISTINCT * FROM bio_changes WHERE change_kind = 'insert')
SELECT msg_partition, msg_offset, m.athlete_id, sport, medal, change_id, sex, height, weight,
    i.country_noc
FROM messages m LEFT JOIN inserts i
    ON m.athlete_id = i.athlete_id AND abs(epoch_us(changed_at) - epoch_us(msg_time)) <= 86400000000
WHERE m.athlete_id IS NOT NULL AND m.athlete_id NOT IN (SELECT athlete_id FROM athlete_bio)"""

ENRICHMENT_LOSSLESS = f"""
WITH {DECODED}
SELECT sport, medal, sex, b.country_noc, count(*) AS n_pairs, {AVG_MEASURES}
FROM decoded JOIN athlete_bio b USING (athlete_id)
WHERE {finite("height")} IS NOT NULL AND {finite("weight")} IS NOT NULL GROUP BY ALL"""

DEAD_LETTER_REPLAY = rf"""
WITH {DECODED}, letters AS ({MESSAGE_DEAD_LETTERS}), current_bios AS ({BIO_APPLY_CHANGES}),
mended AS (
    SELECT msg_partition, msg_offset, reason, result_id,
        TRY_CAST(regexp_extract(doc ->> '$.athlete_id', '^ *([+-]?\d+)(\.0+| *)$', 1) AS BIGINT)
            AS athlete_id,
        athlete_name, {json_integer("edition_id")}, sport, {json_strings("event_name")}, country_noc,
        {json_strings("place")}, medal,
        CASE WHEN json_type(doc, '$.is_team') = 'BOOLEAN' THEN (doc ->> '$.is_team') = 'true' END
            AS is_team,
        {json_strings("held_at")}, "timestamp"
    FROM letters JOIN decoded USING (msg_partition, msg_offset))
SELECT * FROM mended WHERE athlete_id IN (
    SELECT athlete_id FROM current_bios
    WHERE TRY_CAST(height AS DOUBLE) IS NOT NULL AND TRY_CAST(weight AS DOUBLE) IS NOT NULL)"""
