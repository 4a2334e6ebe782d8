"""DuckDB reference queries used to test the reports."""

from enrichlake.duckdb_sql import (
    MEDALS,
    PLACE,
    SILVER_PAIRS,
    finite,
    normalize_text,
    to_utc,
)

_MEASUREMENTS = f"""
readings AS (
    SELECT athlete_id, sport, sex, measure, amount
    FROM (SELECT athlete_id, {normalize_text("sport")} AS sport, {normalize_text("sex")} AS sex,
              {finite("height")} AS height, {finite("weight")} AS weight
          FROM athlete_event_results JOIN athlete_bio USING (athlete_id))
    UNPIVOT (amount FOR measure IN (height, weight)))"""

AVG_STATS_CUBE = f"""
WITH {SILVER_PAIRS}
SELECT CAST(grouping(sport, medal, sex, country_noc) AS INTEGER) AS rolled_up,
    sport, medal, sex, country_noc, count(*) AS n_pairs, count(DISTINCT athlete_id) AS n_athletes,
    avg(height) AS avg_height, avg(weight) AS avg_weight
FROM pairs GROUP BY CUBE (sport, medal, sex, country_noc) HAVING count(*) > 0"""

AVG_STATS_PER_ATHLETE = f"""
WITH {SILVER_PAIRS}
SELECT sport, medal, sex, country_noc, count(*) AS n_athletes,
    avg(height) AS avg_height, avg(weight) AS avg_weight,
    median(height) AS median_height, median(weight) AS median_weight
FROM (SELECT sport, medal, sex, country_noc, athlete_id,
          max(height) AS height, max(weight) AS weight
      FROM pairs GROUP BY ALL)
GROUP BY ALL"""

PHYSIQUE_TREND = f"""
WITH {SILVER_PAIRS},
dated AS (
    SELECT *, CAST(year({to_utc("held_at")}) AS INTEGER) AS held_year
    FROM pairs WHERE held_at IS NOT NULL),
lately AS (
    SELECT [sport, sex] AS grp, held_year + back AS held_year,
        avg(height) AS height_3y, avg(weight) AS weight_3y
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM dated) GROUP BY 1, 2),
smoothed AS (
    SELECT d.*, height_3y, weight_3y FROM dated d
    JOIN lately l ON [sport, sex] IS NOT DISTINCT FROM grp AND d.held_year = l.held_year)
SELECT sport, sex, held_year, count(*) AS n_pairs,
    avg(height) FILTER (won = 1) AS medal_height, avg(weight) FILTER (won = 1) AS medal_weight,
    avg(height) FILTER (won = 0) AS other_height, avg(weight) FILTER (won = 0) AS other_weight,
    any_value(height_3y) AS height_3y, any_value(weight_3y) AS weight_3y
FROM smoothed GROUP BY ALL"""

PHYSIQUE_QUANTILES = f"""
WITH {_MEASUREMENTS}
SELECT sport, sex, measure, unnest([5, 25, 50, 75, 95]) AS pct, count(*) AS n_values,
    unnest(quantile_disc(amount, [0.05, 0.25, 0.5, 0.75, 0.95])) AS amount
FROM readings GROUP BY sport, sex, measure"""

PHYSIQUE_OUTLIERS = f"""
WITH {_MEASUREMENTS},
centred AS (
    SELECT *, median(amount) OVER (PARTITION BY sport, sex, measure) AS group_median
    FROM (SELECT DISTINCT * FROM readings)),
scaled AS (
    SELECT *,
        median(abs(amount - group_median)) OVER (PARTITION BY sport, sex, measure) AS group_mad
    FROM centred)
SELECT *, 0.6745 * (amount - group_median) / group_mad AS score
FROM scaled WHERE group_mad > 0 AND abs(score) > 3.5"""

MEDAL_TABLE = f"""
WITH counted AS (
    SELECT edition_id, country_noc, count(DISTINCT result_id) FILTER (medal = 'gold') AS gold,
        count(DISTINCT result_id) FILTER (medal = 'silver') AS silver,
        count(DISTINCT result_id) FILTER (medal = 'bronze') AS bronze
    FROM (SELECT edition_id, result_id, {normalize_text("country_noc")} AS country_noc,
              {normalize_text("medal")} AS medal
          FROM athlete_event_results)
    WHERE medal IN {MEDALS} AND country_noc <> '' GROUP BY ALL)
SELECT counted.*,
    CAST(rank() OVER (PARTITION BY edition_id ORDER BY gold DESC, silver DESC, bronze DESC)
        AS INTEGER) AS medal_rank,
    coalesce(country_noc = {normalize_text("host_noc")}, false) AS is_host
FROM counted JOIN editions USING (edition_id)"""

HEAD_TO_HEAD = f"""
WITH entries AS (
    SELECT result_id, athlete_id, min({PLACE}) AS best FROM athlete_event_results
    WHERE NOT is_team GROUP BY ALL HAVING best IS NOT NULL)
SELECT a.athlete_id AS athlete_a, b.athlete_id AS athlete_b, count(*) AS n_meetings,
    count(*) FILTER (a.best < b.best) AS wins_a, count(*) FILTER (a.best > b.best) AS wins_b,
    count(*) FILTER (a.best = b.best) AS n_ties
FROM entries a JOIN entries b ON a.result_id = b.result_id AND a.athlete_id < b.athlete_id
GROUP BY ALL HAVING count(*) > 1"""

TEAMMATE_GROUPS = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT result_id, {normalize_text("country_noc")} AS country, athlete_id
    FROM athlete_event_results WHERE is_team AND athlete_id IS NOT NULL AND country <> ''),
mates AS (
    SELECT DISTINCT a.athlete_id, b.athlete_id AS mate
    FROM members a JOIN members b USING (result_id, country)),
reach(athlete_id, reached) AS (
    SELECT athlete_id, athlete_id FROM members
    UNION
    SELECT mate, reached FROM reach JOIN mates USING (athlete_id) WHERE reached < mate)
SELECT athlete_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_teammates
FROM (SELECT athlete_id, min(reached) AS group_id FROM reach GROUP BY ALL)
JOIN (SELECT athlete_id, count(*) - 1 AS n_teammates FROM mates GROUP BY ALL) USING (athlete_id)"""
