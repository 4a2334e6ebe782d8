"""DuckDB reference queries for testing the closed-form models."""

from enrichlake.duckdb_sql import SILVER_PAIRS

WEIGHT_FROM_HEIGHT_MODEL = f"""
WITH {SILVER_PAIRS},
cases AS (
    SELECT DISTINCT athlete_id, sport, sex, height,
        CASE WHEN weight BETWEEN 25 AND 250 THEN weight END AS weight
    FROM pairs WHERE height BETWEEN 100 AND 250),
lines AS (
    SELECT sport, sex, count(weight) AS n_train,
        count(DISTINCT height) FILTER (weight IS NOT NULL) AS n_heights,
        regr_intercept(weight, height) AS intercept, regr_slope(weight, height) AS slope
    FROM cases GROUP BY ALL)
SELECT athlete_id, c.sport, c.sex, height, n_train,
    CASE WHEN n_heights > 1 THEN intercept + slope * height END AS predicted_weight
FROM cases c JOIN lines l ON [c.sport, c.sex] IS NOT DISTINCT FROM [l.sport, l.sex]
WHERE weight IS NULL"""
