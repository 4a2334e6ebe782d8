"""DuckDB reference queries used to test the feature jobs."""

from enrichlake.duckdb_sql import (
    EXAMPLES,
    MEDALS,
    MESSAGES,
    SILVER_PAIRS,
    finite,
    silver,
    normalize_text,
    to_utc,
)

MEDAL_FEATURE_TABLE = f"""
WITH {EXAMPLES}
SELECT sport, result_id, athlete_id, sex, country_noc, height, weight,
    avg(height) OVER grp AS avg_height, avg(weight) OVER grp AS avg_weight, won
FROM examples WINDOW grp AS (PARTITION BY sport, sex, country_noc)"""

PRIOR_AVG_FEATURES = f"""
WITH {SILVER_PAIRS},
dated AS (
    SELECT *, [sport, sex, country_noc] AS grp FROM pairs JOIN editions USING (edition_id)
    WHERE start_date IS NOT NULL)
SELECT g.edition_id, g.sport, g.sex, g.country_noc, count(p.won) AS n_prior,
    avg(p.won) AS prior_medal_rate, avg(p.height) AS prior_avg_height,
    avg(p.weight) AS prior_avg_weight
FROM (SELECT DISTINCT edition_id, sport, sex, country_noc, grp, start_date FROM dated) g
LEFT JOIN dated p ON g.grp IS NOT DISTINCT FROM p.grp AND p.start_date < g.start_date
GROUP BY ALL"""

PRIOR_FORM_FEATURES = f"""
WITH {silver()},
moments AS (
    SELECT athlete_id, held_at, count(*) AS n, count(*) FILTER (medal IN {MEDALS}) AS medals
    FROM silver_results GROUP BY ALL),
records AS (
    SELECT m.athlete_id, m.held_at, coalesce(sum(p.n), 0)::BIGINT AS prior_starts,
        coalesce(sum(p.medals), 0)::BIGINT AS prior_medals,
        coalesce(sum(p.n) FILTER (epoch_us(m.held_at) - epoch_us(p.held_at) <= 365 * 86400000000),
            0)::BIGINT AS recent_starts,
        max(p.held_at) AS previous_at
    FROM moments m LEFT JOIN moments p ON m.athlete_id = p.athlete_id AND p.held_at < m.held_at
    GROUP BY ALL)
SELECT result_id, athlete_id, sport, medal, held_at, prior_starts, prior_medals, recent_starts,
    previous_at
FROM silver_results JOIN records USING (athlete_id, held_at)
UNION ALL BY NAME
SELECT result_id, athlete_id, sport, medal, held_at
FROM silver_results WHERE athlete_id IS NULL OR held_at IS NULL"""

FIELD_RELATIVE_FEATURES = f"""
WITH entrants AS (
    SELECT result_id, athlete_id, max(h) AS height, max(w) AS weight
    FROM athlete_event_results
    JOIN (SELECT athlete_id, {finite("height")} AS h, {finite("weight")} AS w FROM athlete_bio)
        USING (athlete_id)
    WHERE h IS NOT NULL AND w IS NOT NULL GROUP BY ALL)
SELECT e.*, count(o.athlete_id) AS n_others, count(*) FILTER (o.height > e.height) AS n_taller,
    count(*) FILTER (o.weight > e.weight) AS n_heavier,
    avg(o.height) AS others_height, avg(o.weight) AS others_weight
FROM entrants e LEFT JOIN entrants o ON e.result_id = o.result_id AND e.athlete_id <> o.athlete_id
GROUP BY ALL"""

FEATURE_DRIFT = f"""
WITH {MESSAGES},
starts AS (
    SELECT athlete_id, sport, false AS is_live FROM athlete_event_results
    WHERE year({to_utc("held_at")}) < 2023
    UNION ALL
    SELECT athlete_id, sport, true FROM messages),
pairs AS (
    SELECT {normalize_text("sport")} AS sport, is_live, {normalize_text("sex")} AS sex,
        {normalize_text("country_noc")} AS country_noc,
        CAST(floor({finite("height")} / 5) AS VARCHAR) AS height,
        CAST(floor({finite("weight")} / 5) AS VARCHAR) AS weight
    FROM starts JOIN athlete_bio b USING (athlete_id)
    WHERE sport IS NOT NULL AND {finite("b.height")} BETWEEN 100 AND 250
        AND {finite("b.weight")} BETWEEN 25 AND 250),
bins AS (
    SELECT sport, feature, bin, count(*) FILTER (NOT is_live) AS a, count(*) FILTER (is_live) AS b
    FROM pairs UNPIVOT INCLUDE NULLS (bin FOR feature IN (sex, country_noc, height, weight))
    GROUP BY ALL),
shares AS (
    SELECT *, (a + 0.5) / sum(a + 0.5) OVER whole AS p, (b + 0.5) / sum(b + 0.5) OVER whole AS q
    FROM bins WINDOW whole AS (PARTITION BY sport, feature))
SELECT sport, feature, CAST(sum(a) AS BIGINT) AS n_trained, CAST(sum(b) AS BIGINT) AS n_live,
    CASE WHEN sum(a) > 0 AND sum(b) > 0 THEN sum((q - p) * ln(q / p)) END AS psi
FROM shares GROUP BY sport, feature"""
