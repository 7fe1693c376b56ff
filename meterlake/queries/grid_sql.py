"""DuckDB reference queries for :mod:`meterlake.queries.grid`."""

from meterlake.queries.anomalies_sql import DAILY_GRID_REPORT, POWER_SWINGS
from meterlake.queries.common_sql import (
    DATE,
    TOTAL_KWH_DECIMAL,
    LATEST_READINGS_CTE,
    YEAR_MONTH,
)
from meterlake.queries.ingest_sql import DUMP_INTEGRITY_CHECK, DUMP_LOAD_JOB

DUMPS_TO_GRID_REPORT_JOB = f"""
WITH appended AS (
    SELECT lcl_id, reading_datetime, kwh, TIMESTAMP '9999-01-01' AS ingested_at
    FROM ({DUMP_LOAD_JOB}) JOIN ({DUMP_INTEGRITY_CHECK}) USING (file_id) WHERE status = 'ok'
),
enlarged AS (FROM meter_readings UNION ALL BY NAME FROM appended),
swings AS ({POWER_SWINGS.replace("meter_readings", "enlarged")})
SELECT reading_date, total_kwh, reading_count,
       (SELECT count(*) FROM appended WHERE {DATE} = reading_date) AS loaded_count,
       household_count, peak_hour, anomaly_count, critical_count, alert,
       (SELECT count(*) FROM swings WHERE {DATE} = reading_date) AS swing_count, true AS in_parity
FROM ({DAILY_GRID_REPORT.replace("meter_readings", "enlarged")})
"""

GRID_CAPACITY_REPORT = f"""
WITH {LATEST_READINGS_CTE},
demands AS (
    SELECT {YEAR_MONTH} AS year_month, lcl_id,
           time_bucket(INTERVAL 30 MINUTE, reading_datetime) AS slot, 2 * {TOTAL_KWH_DECIMAL} AS kw
    FROM latest GROUP BY ALL
),
grid AS (
    SELECT year_month, count(*) AS slot_count, max(kw)::DOUBLE AS peak_kw,
           first(slot ORDER BY kw DESC, slot) AS peak_start, avg(kw) AS mean_kw
    FROM (SELECT year_month, slot, sum(kw) AS kw FROM demands GROUP BY ALL) GROUP BY ALL
),
households AS (
    SELECT year_month, count(*) AS household_count, sum(kw)::DOUBLE AS household_peaks_kw
    FROM (SELECT year_month, lcl_id, max(kw) AS kw FROM demands GROUP BY ALL) GROUP BY ALL
)
SELECT year_month, household_count, slot_count, peak_kw, peak_start, mean_kw, household_peaks_kw,
       mean_kw / nullif(peak_kw, 0) AS load_factor,
       nullif(peak_kw, 0) / household_peaks_kw AS coincidence_factor
FROM grid JOIN households USING (year_month)
"""
