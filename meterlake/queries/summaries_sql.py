"""DuckDB SQL equivalents of the queries in :mod:`meterlake.queries.summaries`."""

from meterlake.queries import common_sql as sql
from meterlake.queries.common_sql import (
    COUNT_COLUMNS,
    DATE,
    DAY_COUNT,
    TOTAL_KWH_DECIMAL,
    KWH_METRICS,
    PEAKS_CTE,
    TOTAL_KWH,
)

HOURLY_ROLLUP = f"""
SELECT h AS reading_hour, year(h)::INT AS year, month(h)::INT AS month, day(h)::INT AS day,
       hour(h)::INT AS hour, isodow(h)::INT AS day_of_week, (isodow(h) > 5)::INT AS is_weekend,
       {KWH_METRICS}, {COUNT_COLUMNS}
FROM (SELECT *, date_trunc('hour', reading_datetime) AS h FROM meter_readings) GROUP BY h
"""

DAILY_ROLLUP = f"""
WITH {PEAKS_CTE}
SELECT reading_date, year(reading_date)::INT AS year, month(reading_date)::INT AS month,
       day(reading_date)::INT AS day, isodow(reading_date)::INT AS day_of_week,
       dayname(reading_date) AS day_name, (isodow(reading_date) > 5)::INT AS is_weekend,
       {KWH_METRICS}, {COUNT_COLUMNS}, peak_hour
FROM meter_readings JOIN peaks ON reading_date = {DATE} GROUP BY reading_date, peak_hour
"""

MONTHLY_ROLLUP = f"""
SELECT year(m)::INT AS year, month(m)::INT AS month, monthname(m) AS month_name,
       {sql.season("month(m)")} AS season, {TOTAL_KWH} AS total_kwh,
       {sql.rounded_ratio(TOTAL_KWH_DECIMAL, DAY_COUNT)} AS avg_daily_kwh, {sql.AVG_KWH} AS avg_kwh,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh, {COUNT_COLUMNS}
FROM (SELECT *, date_trunc('month', reading_datetime) AS m FROM meter_readings) GROUP BY m
"""

HOUSEHOLD_SUMMARY = f"""
SELECT lcl_id, min(reading_datetime) AS first_reading, max(reading_datetime) AS last_reading,
       {DAY_COUNT}::INT AS days_active, {TOTAL_KWH} AS total_kwh, {sql.AVG_KWH} AS avg_kwh_per_reading,
       {sql.rounded_ratio(TOTAL_KWH_DECIMAL, DAY_COUNT)} AS avg_daily_kwh, min(kwh) AS min_kwh,
       max(kwh) AS max_kwh, count(*) AS reading_count,
       {sql.tier(TOTAL_KWH_DECIMAL, DAY_COUNT)} AS consumer_tier
FROM meter_readings GROUP BY lcl_id
"""

BUILD_AGGREGATES_JOB = f"""
SELECT table_name, row_key, total_kwh, avg_kwh, min_kwh, max_kwh, reading_count, household_count,
       peak_hour, season, consumer_tier
FROM (
    SELECT 'hourly' AS table_name, strftime(reading_hour, '%Y-%m-%d %H') AS row_key, *
    FROM ({HOURLY_ROLLUP})
    UNION ALL BY NAME
    SELECT 'daily' AS table_name, reading_date::VARCHAR AS row_key, * FROM ({DAILY_ROLLUP})
    UNION ALL BY NAME
    SELECT 'monthly' AS table_name, printf('%04d-%02d', year, month) AS row_key, *
    FROM ({MONTHLY_ROLLUP})
    UNION ALL BY NAME
    SELECT 'household' AS table_name, lcl_id AS row_key, avg_kwh_per_reading AS avg_kwh,
           1 AS household_count, *
    FROM ({HOUSEHOLD_SUMMARY})
)
"""

# An incremental refresh must produce the same result as a full rebuild.
SUMMARIES_REFRESH_JOB = BUILD_AGGREGATES_JOB

POPULATE_AGGREGATES_JOB = f"""
WITH {PEAKS_CTE},
periods AS (
    SELECT *, date_trunc(grain, reading_datetime) AS period_start
    FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM meter_readings)
)
SELECT grain, period_start, {TOTAL_KWH} AS total_kwh, {TOTAL_KWH} / count(*) AS avg_kwh,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh, {COUNT_COLUMNS},
       CASE WHEN grain <> 'month' THEN isodow(period_start)::INT END AS day_of_week,
       CASE WHEN grain = 'day' THEN min(peak_hour) END AS peak_hour,
       CASE WHEN grain = 'month' THEN {TOTAL_KWH} / {DAY_COUNT} END AS avg_daily_kwh
FROM periods JOIN peaks ON reading_date = {DATE} GROUP BY grain, period_start
"""

HOUSEHOLD_TERCILE_JOB = f"""
WITH households AS (
    SELECT * REPLACE (total_kwh / reading_count AS avg_kwh_per_reading,
                      round(total_kwh * 10000) / (days_active * 10000) AS avg_daily_kwh)
    FROM ({HOUSEHOLD_SUMMARY})
)
SELECT * REPLACE (
    CASE WHEN avg_daily_kwh < quantile_cont(avg_daily_kwh, 0.33) OVER () - 1e-12 THEN 'Low'
         WHEN avg_daily_kwh < quantile_cont(avg_daily_kwh, 0.66) OVER () - 1e-12 THEN 'Medium'
         ELSE 'High' END AS consumer_tier)
FROM households
"""

DAILY_ANALYTICS_RUN = f"""
WITH {sql.anomalies()},
counts AS (
    SELECT count(*) AS raw, count(DISTINCT date_trunc('hour', reading_datetime)) AS hourly,
           {DAY_COUNT} AS daily, count(DISTINCT {sql.YEAR_MONTH}) AS monthly,
           count(DISTINCT lcl_id) AS household, (SELECT count(*) FROM anomalies) AS anomalies,
           CASE WHEN {DAY_COUNT} >= 7 THEN {DAY_COUNT} + 30 ELSE 0 END AS forecast
    FROM meter_readings
)
UNPIVOT counts ON COLUMNS(*) INTO NAME table_name VALUE row_count
"""
