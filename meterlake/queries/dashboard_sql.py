"""DuckDB reference queries for :mod:`meterlake.queries.dashboard`."""

from meterlake.queries import common_sql as sql
from meterlake.queries.common_sql import DATE, DAY_COUNT, TOTAL_KWH_DECIMAL, TOTAL_KWH
from meterlake.queries.forecasts_sql import FORECAST_MEASURES
from meterlake.queries.summaries_sql import (
    DAILY_ROLLUP,
    HOURLY_ROLLUP,
    HOUSEHOLD_SUMMARY,
    MONTHLY_ROLLUP,
)


def build_kpi_query(readings_table: str) -> str:
    """Build the KPI view query for the given readings table."""
    return f"""
WITH {sql.anomalies(readings_table, readings_table)}
SELECT count(*) AS total_readings, count(DISTINCT lcl_id) AS total_households,
       {TOTAL_KWH} AS total_consumption_kwh, {TOTAL_KWH} / count(*) AS avg_consumption_kwh,
       min(reading_datetime) AS min_reading_date, max(reading_datetime) AS max_reading_date,
       (SELECT count(*) FROM anomalies) AS total_anomalies
FROM {readings_table}
"""


KPI_VIEW = build_kpi_query("meter_readings")

EXECUTIVE_KPIS = f"""
SELECT count(*) AS total_readings, count(DISTINCT lcl_id) AS total_households,
       round({TOTAL_KWH_DECIMAL}, 2)::DOUBLE AS total_consumption_kwh, {sql.AVG_KWH} AS avg_kwh_per_reading,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh, min(reading_datetime) AS dataset_start,
       max(reading_datetime) AS dataset_end
FROM meter_readings
"""

HOURLY_PROFILE = f"""
SELECT hour, is_weekend,
       {sql.rounded_ratio("sum(avg_kwh::DECIMAL(28, 4))", "count(*)")} AS avg_hourly_kwh,
       round(sum(total_kwh::DECIMAL(28, 4)), 2)::DOUBLE AS total_kwh,
       sum(reading_count)::BIGINT AS total_readings
FROM ({HOURLY_ROLLUP}) GROUP BY hour, is_weekend
"""

MONTHLY_TREND = (
    f"SELECT * EXCLUDE (min_kwh, max_kwh, reading_count) FROM ({MONTHLY_ROLLUP})"
)

SEASON_MONTH_TOTALS = f"""
SELECT season, month, month_name, sum(total_kwh) AS total_kwh,
       sum(sum(total_kwh)) OVER (PARTITION BY season) AS season_kwh
FROM ({MONTHLY_ROLLUP}) GROUP BY season, month, month_name
"""

_HOUR_PIVOT_COLUMNS = ", ".join(
    f"count(*) FILTER (peak_hour = {hour}) AS h{hour:02}" for hour in range(24)
)
PEAK_HOUR_HEATMAP = f"SELECT day_of_week, {_HOUR_PIVOT_COLUMNS} FROM ({DAILY_ROLLUP}) GROUP BY day_of_week"

PEAK_HOUR_DISTRIBUTION = f"""
SELECT day_of_week, day_name, peak_hour, count(*) AS days FROM ({DAILY_ROLLUP}) GROUP BY ALL
"""

LATEST_DAYS = f"""
SELECT row_number() OVER (ORDER BY reading_date DESC)::INT AS position, reading_date, total_kwh,
       avg_kwh, min_kwh, max_kwh, reading_count, household_count, peak_hour
FROM ({DAILY_ROLLUP}) QUALIFY position <= 10
"""

DASHBOARD_MEASURES = f"""
WITH {sql.anomalies()},
days AS (
    SELECT {DATE} AS reading_date, {TOTAL_KWH} AS day_total FROM meter_readings GROUP BY ALL
),
periods AS (
    SELECT *,
           unnest(['all', strftime(reading_date, '%Y'), strftime(reading_date, '%Y-%m')]) AS period
    FROM days
),
flagged AS (SELECT period, z FROM anomalies JOIN periods ON reading_date = {DATE})
SELECT period, {TOTAL_KWH} AS total_kwh, {TOTAL_KWH} / {DAY_COUNT} AS avg_daily_kwh,
       max(day_total) AS peak_daily_kwh, count(DISTINCT lcl_id) AS total_households,
       count(*) AS total_readings,
       ({TOTAL_KWH_DECIMAL} FILTER (isodow(reading_date) > 5))::DOUBLE AS weekend_kwh,
       ({TOTAL_KWH_DECIMAL} FILTER (isodow(reading_date) <= 5))::DOUBLE AS weekday_kwh,
       (SELECT count(*) FROM flagged f WHERE f.period = p.period) AS total_anomalies,
       (SELECT count(*) FROM flagged f WHERE f.period = p.period AND z >= 5) AS critical_anomalies
FROM meter_readings JOIN periods p ON reading_date = {DATE} GROUP BY period
"""

STORED_DASHBOARD_CARDS = f"""
SELECT total_kwh, avg_daily_kwh, peak_daily_kwh, total_readings, weekend_kwh, weekday_kwh,
       total_households, total_anomalies, critical_anomalies,
       (SELECT demand_30d_kwh FROM ({FORECAST_MEASURES})) AS future_demand_kwh,
       (SELECT variance FROM ({FORECAST_MEASURES})) AS forecast_variance
FROM ({DASHBOARD_MEASURES}) WHERE period = 'all'
"""

TIER_MONTH_SLICES = f"""
WITH {sql.HOUSEHOLD_DAYS_CTE},
tiered AS (
    SELECT d.*, consumer_tier,
           sum(total) OVER (PARTITION BY consumer_tier, reading_date) AS day_total
    FROM household_days d JOIN ({HOUSEHOLD_SUMMARY}) USING (lcl_id)
)
SELECT consumer_tier, year(reading_date)::INT AS year, month(reading_date)::INT AS month,
       sum(total)::DOUBLE AS total_kwh, total_kwh / count(DISTINCT reading_date) AS avg_daily_kwh,
       max(day_total)::DOUBLE AS peak_daily_kwh, count(DISTINCT lcl_id) AS household_count,
       sum(reading_count)::BIGINT AS reading_count
FROM tiered GROUP BY 1, 2, 3
"""
