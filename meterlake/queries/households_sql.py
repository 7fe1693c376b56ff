"""DuckDB reference queries for :mod:`meterlake.queries.households`."""

from meterlake.queries import common_sql as sql
from meterlake.queries.common_sql import DATE, DAY_COUNT, TOTAL_KWH_DECIMAL, TOTAL_KWH
from meterlake.queries.summaries_sql import HOUSEHOLD_SUMMARY

HOUSEHOLD_RANKING = f"""
SELECT row_number() OVER (ORDER BY total_kwh DESC, lcl_id) AS position, lcl_id, first_reading,
       last_reading, days_active, total_kwh, avg_daily_kwh, reading_count, consumer_tier
FROM ({HOUSEHOLD_SUMMARY})
"""

TOP_CONSUMERS = f"""
SELECT position::INT AS position, lcl_id, total_kwh, avg_daily_kwh, consumer_tier
FROM ({HOUSEHOLD_RANKING}) WHERE position <= 10
"""

TIER_DISTRIBUTION = f"""
SELECT consumer_tier, count(*) AS household_count,
       count(*) / sum(count(*)) OVER () AS household_share, sum(total_kwh) AS total_kwh
FROM ({HOUSEHOLD_SUMMARY}) GROUP BY consumer_tier
"""

TIER_MIGRATION = f"""
WITH tiers AS (
    SELECT lcl_id, date_trunc('month', reading_datetime) AS m, {sql.tier(TOTAL_KWH_DECIMAL, DAY_COUNT)} AS tier
    FROM meter_readings GROUP BY 1, 2
)
SELECT strftime(this.m, '%Y%m')::INT AS year_month, coalesce(earlier.tier, 'None') AS from_tier,
       this.tier AS to_tier, count(*) AS household_count
FROM tiers this
LEFT JOIN tiers earlier ON earlier.lcl_id = this.lcl_id AND earlier.m = this.m - INTERVAL 1 MONTH
GROUP BY ALL
"""

HOUSEHOLD_SEASONALITY = f"""
WITH {sql.HOUSEHOLD_DAYS_CTE}
SELECT lcl_id, avg(total) FILTER (season = 'Winter') AS winter_kwh,
       avg(total) FILTER (season = 'Spring') AS spring_kwh,
       avg(total) FILTER (season = 'Summer') AS summer_kwh,
       avg(total) FILTER (season = 'Autumn') AS autumn_kwh,
       winter_kwh / nullif(summer_kwh, 0) AS winter_summer_ratio
FROM (SELECT *, {sql.season("month(reading_date)")} AS season FROM household_days) GROUP BY lcl_id
"""

HOUSEHOLD_SEARCH = f"""
WITH {sql.HOUSEHOLD_DAYS_CTE}
SELECT lcl_id, reading_date, total::DOUBLE AS total_kwh, reading_count,
       avg(total) OVER (PARTITION BY reading_date) AS average_household_kwh
FROM household_days QUALIFY regexp_matches(lcl_id, '[eE][mM]0000')
"""

PEAK_HOUR_CONTRIBUTION = f"""
WITH {sql.PEAKS_CTE},
households AS (
    SELECT lcl_id, {TOTAL_KWH} AS total_kwh,
           coalesce({TOTAL_KWH_DECIMAL} FILTER (peak_hour IS NOT NULL), 0)::DOUBLE AS peak_kwh,
           count(DISTINCT reading_date) AS peak_days
    FROM meter_readings
    LEFT JOIN peaks ON reading_date = {DATE} AND peak_hour = hour(reading_datetime)
    GROUP BY lcl_id
)
SELECT *, peak_kwh / nullif(total_kwh, 0) AS own_share,
       peak_kwh / nullif(sum(peak_kwh) OVER (), 0) AS grid_share
FROM households
"""
