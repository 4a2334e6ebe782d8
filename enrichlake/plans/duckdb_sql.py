"""DuckDB reference queries that define the expected output of the batch jobs in tests."""

from enrichlake.duckdb_sql import (
    DECODED,
    LANDED_BIOS,
    LANDED_RESULTS,
    AVG_MEASURES,
    STATS,
    VALID_BIOS,
    normalize_columns,
    finite,
    gold,
    silver,
    normalize_text,
    to_utc,
)
from enrichlake.schemas import RESULT_COLUMNS

_JSON_VALUES = {
    **{name: name for name in RESULT_COLUMNS},
    "held_at": f"strftime({to_utc('held_at')}, '%Y-%m-%dT%H:%M:%S.%gZ')",
}
_JSON_MEMBERS = ", ".join(
    f"'\"{name}\":' || to_json({expr})" for name, expr in _JSON_VALUES.items()
)

PUBLISH_RESULTS = f"""
SELECT CAST(result_id AS VARCHAR) AS key, '{{' || concat_ws(',', {_JSON_MEMBERS}) || '}}' AS value
FROM athlete_event_results"""

DECODE_MESSAGES_LOSSLESSLY = f"""
WITH {DECODED}
SELECT msg_partition, msg_offset, was_wrapped, result_id, athlete_id, athlete_name, sport, medal,
    country_noc
FROM decoded"""

VALID_ATHLETE_BIO = f"""
WITH {VALID_BIOS}
SELECT athlete_id, full_name, sex, height, weight, country_noc FROM valid_bios"""

JOIN_RESULTS_BIO = """
SELECT athlete_id, result_id, sport, medal, r.country_noc, full_name, sex, height, weight,
    b.country_noc AS bio_country_noc
FROM athlete_event_results r JOIN athlete_bio b USING (athlete_id)"""

AVG_STATS_RUNNING = f"""
WITH {VALID_BIOS}
SELECT sport, medal, sex, b.country_noc, count(*) AS n_pairs, {AVG_MEASURES}
FROM athlete_event_results JOIN valid_bios b USING (athlete_id) GROUP BY ALL"""

LANDING_TO_BRONZE = f"""
WITH {LANDED_RESULTS}, {LANDED_BIOS}
SELECT 'athlete_event_results' AS table_name, * FROM landed_results
UNION ALL BY NAME
SELECT 'athlete_bio' AS table_name, * FROM landed_bios"""

BRONZE_TO_SILVER = f"""
WITH {silver()}
SELECT 'athlete_event_results' AS table_name, * FROM silver_results
UNION ALL BY NAME
SELECT 'athlete_bio' AS table_name, * FROM silver_bios"""

SILVER_TO_GOLD = f"""
WITH {gold("athlete_event_results", "athlete_bio")}
SELECT * EXCLUDE (n_pairs) FROM gold"""

MEDALLION_RUN = f"""
WITH {LANDED_RESULTS}, {LANDED_BIOS}, {silver("landed_results", "landed_bios")}, {gold()}
SELECT * EXCLUDE (n_pairs) FROM gold"""

SILVER_MERGE_DELIVERY = f"""
WITH {LANDED_RESULTS},
delivered AS (SELECT * FROM landed_results WHERE result_id IS NOT NULL)
SELECT DISTINCT {normalize_columns(RESULT_COLUMNS)}
FROM (SELECT * FROM delivered
      UNION ALL
      SELECT * FROM athlete_event_results ANTI JOIN delivered USING (result_id))"""

GOLD_AFTER_DELIVERY = f"""
WITH merged AS ({SILVER_MERGE_DELIVERY}), {silver("merged")}, {gold()}
SELECT * FROM gold"""

GOLD_AFTER_BIO_CHANGES = f"""
WITH {silver()},
decisive AS (
    SELECT * FROM bio_changes
    QUALIFY row_number() OVER (PARTITION BY athlete_id
                               ORDER BY changed_at DESC, change_id DESC) = 1),
changed_bios AS (
    SELECT athlete_id, sex, height, weight FROM silver_bios ANTI JOIN decisive USING (athlete_id)
    UNION ALL
    SELECT athlete_id, {normalize_text("sex")}, height, weight FROM decisive
    WHERE {normalize_text("change_kind")} <> 'delete'),
{gold(bios="changed_bios")}
SELECT * FROM gold"""

BIO_HISTORY = """
WITH effective AS (
    SELECT *, CASE WHEN change_kind <> 'delete' THEN [sex, height, weight, country_noc] END AS state
    FROM bio_changes
    QUALIFY row_number() OVER (PARTITION BY athlete_id, changed_at ORDER BY change_id DESC) = 1),
turns AS (
    SELECT * FROM effective
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY athlete_id ORDER BY changed_at)),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY athlete_id ORDER BY changed_at) AS valid_to
    FROM turns)
SELECT athlete_id,
    CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY changed_at) AS INTEGER) AS version_no,
    change_id, changed_at AS valid_from, valid_to, sex, height, weight, country_noc
FROM periods WHERE state IS NOT NULL"""

RESULTS_WITH_BIO_AS_OF = """
WITH numbered AS (SELECT *, row_number() OVER () AS row_no FROM athlete_event_results),
dated AS (
    SELECT result_id, r.athlete_id, held_at, sport, medal, c.* EXCLUDE (athlete_id)
    FROM numbered r LEFT JOIN bio_changes c ON r.athlete_id = c.athlete_id AND changed_at <= held_at
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT result_id, athlete_id, held_at, sport, medal, change_id, sex, height, weight,
    country_noc AS bio_country_noc
FROM dated WHERE change_kind <> 'delete'
UNION ALL
SELECT result_id, athlete_id, held_at, sport, medal, NULL, b.sex, b.height, b.weight, b.country_noc
FROM dated JOIN athlete_bio b USING (athlete_id) WHERE change_id IS NULL"""

LATEST_SNAPSHOT = f"""
WITH {STATS}
SELECT DISTINCT sport, medal, sex, country_noc, avg_height, avg_weight, snapshot_at
FROM stats WHERE snapshot_at = (SELECT max(snapshot_at) FROM stats)"""

SNAPSHOT_COMPACTION = f"""
WITH {STATS},
kept AS (
    SELECT *, [sport, medal, sex, country_noc] AS grp, [avg_height, avg_weight] AS means
    FROM stats WHERE snapshot_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sport, medal, sex, country_noc, snapshot_at
                               ORDER BY msg_partition DESC, msg_offset DESC) = 1),
marked AS (
    SELECT *,
        means IS DISTINCT FROM lag(means) OVER (PARTITION BY grp ORDER BY snapshot_at) AS turns
    FROM kept),
numbered AS (
    SELECT *, count_if(turns) OVER (PARTITION BY grp ORDER BY snapshot_at) AS run FROM marked),
runs AS (
    SELECT sport, medal, sex, country_noc, grp, run, avg_height, avg_weight,
        min(snapshot_at) AS valid_from, count(*) AS n_snapshots
    FROM numbered GROUP BY ALL)
SELECT sport, medal, sex, country_noc, valid_from,
    lead(valid_from) OVER (PARTITION BY grp ORDER BY run) AS valid_to,
    avg_height, avg_weight, n_snapshots
FROM runs"""

DATABASE_EXTRACT = """
SELECT 'athlete_event_results' AS table_name, result_id, athlete_id, sport, medal, country_noc
FROM athlete_event_results
UNION ALL BY NAME
SELECT 'athlete_bio' AS table_name, athlete_id, country_noc, sex, height, weight FROM athlete_bio"""

DATABASE_APPEND_STATS = f"""
WITH {VALID_BIOS},
covered AS (
    SELECT 1 AS snapshot_no, * FROM athlete_event_results WHERE year({to_utc("held_at")}) < 2025
    UNION ALL
    SELECT 2, * FROM athlete_event_results)
SELECT * REPLACE ({finite("avg_height")} AS avg_height, {finite("avg_weight")} AS avg_weight)
FROM (SELECT snapshot_no, sport, medal, sex, b.country_noc, {AVG_MEASURES}
      FROM covered JOIN valid_bios b USING (athlete_id) GROUP BY ALL)"""
