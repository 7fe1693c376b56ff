"""DuckDB SQL equivalents of the queries in :mod:`meterlake.queries.maintenance`, as full rebuilds."""

from meterlake.queries import common_sql as sql
from meterlake.queries.common_sql import (
    COUNT_COLUMNS,
    DATE,
    DAY_COUNT,
    TOTAL_KWH_DECIMAL,
    TOTAL_KWH,
    YEAR_MONTH,
)

_LOADS_CTE = """loads AS (
    SELECT *, ingested_at > max(ingested_at) OVER () - INTERVAL 168 HOUR AS is_new
    FROM meter_readings
)"""
_CHANGE_TYPE = """CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'replaced'
                  ELSE 'kept' END"""
_PREVIOUS_TOTAL_KWH = f"coalesce({TOTAL_KWH_DECIMAL} FILTER (NOT is_new), 0)::DOUBLE"

READINGS_DEDUPLICATE = f"""
WITH {sql.LATEST_READINGS_CTE}
SELECT lcl_id, reading_datetime, latest.kwh, latest.ingested_at, count(*) AS copies,
       count(DISTINCT meter_readings.kwh) > 1 AS conflicting
FROM latest JOIN meter_readings USING (lcl_id, reading_datetime) GROUP BY ALL
"""

BACKLOG_MERGE = f"""
WITH {sql.VALID_MESSAGES_CTE}, {sql.LATEST_READINGS_CTE}
SELECT lcl_id, reading_datetime, valid.kwh, latest.kwh AS previous_kwh,
       CASE WHEN latest.kwh IS NULL THEN 'inserted' WHEN latest.kwh = valid.kwh THEN 'unchanged'
            ELSE 'updated' END AS action
FROM valid LEFT JOIN latest USING (lcl_id, reading_datetime)
QUALIFY row_number() OVER (PARTITION BY lcl_id, reading_datetime
                           ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC) = 1
"""

FORECAST_LATEST_VERSIONS = f"WITH {sql.LATEST_FORECASTS_CTE} SELECT * FROM newest"

DAILY_ROLLUP_UPSERT = f"""
WITH {_LOADS_CTE}, {sql.PEAKS_CTE}
SELECT reading_date, {TOTAL_KWH} AS total_kwh, {sql.AVG_KWH} AS avg_kwh, {COUNT_COLUMNS}, peak_hour,
       {_CHANGE_TYPE} AS change
FROM loads JOIN peaks ON reading_date = {DATE} GROUP BY reading_date, peak_hour
"""

HOURLY_MONTH_REBUILD = f"""
WITH {_LOADS_CTE}
SELECT {YEAR_MONTH} AS year_month, bool_or(is_new) AS rebuilt,
       count(DISTINCT date_trunc('hour', reading_datetime)) FILTER (NOT is_new) AS hours_before,
       count(DISTINCT date_trunc('hour', reading_datetime)) AS hours_after,
       count(*) FILTER (NOT is_new) AS readings_before, count(*) AS readings_after,
       {_PREVIOUS_TOTAL_KWH} AS kwh_before, {TOTAL_KWH} AS kwh_after
FROM loads GROUP BY ALL
"""

HOUSEHOLD_SUMMARY_UPSERT = f"""
WITH {_LOADS_CTE},
earlier AS (
    SELECT lcl_id, {sql.tier(TOTAL_KWH_DECIMAL, DAY_COUNT)} AS previous_tier
    FROM loads WHERE NOT is_new GROUP BY lcl_id
)
SELECT lcl_id, max(reading_datetime) AS last_reading, {DAY_COUNT}::INT AS days_active,
       count(*) AS reading_count, {TOTAL_KWH} AS total_kwh,
       {sql.rounded_ratio(TOTAL_KWH_DECIMAL, DAY_COUNT)} AS avg_daily_kwh,
       {sql.tier(TOTAL_KWH_DECIMAL, DAY_COUNT)} AS consumer_tier, previous_tier, {_CHANGE_TYPE} AS change
FROM loads LEFT JOIN earlier USING (lcl_id) GROUP BY lcl_id, previous_tier
"""

LAYER_PARITY_CHECK = f"""
WITH {_LOADS_CTE},
layers AS (
    SELECT *, unnest(['hourly', 'daily', 'monthly']) AS layer,
           unnest(['hour', 'day', 'month']) AS grain
    FROM loads
)
SELECT layer, {YEAR_MONTH} AS year_month,
       count(DISTINCT date_trunc(grain, reading_datetime)) FILTER (NOT is_new) AS layer_rows,
       count(*) FILTER (NOT is_new) AS layer_readings, {_PREVIOUS_TOTAL_KWH} AS layer_kwh,
       count(*) AS raw_readings, {TOTAL_KWH} AS raw_kwh, NOT bool_or(is_new) AS in_parity
FROM layers GROUP BY ALL
"""
