"""DuckDB reference queries for :mod:`meterlake.queries.anomalies`."""

from meterlake.queries import common_sql as sql
from meterlake.queries.common_sql import DATE, LATEST_READINGS_CTE
from meterlake.queries.summaries_sql import (
    DAILY_ROLLUP,
    HOURLY_ROLLUP,
    HOUSEHOLD_SUMMARY,
)

_ANOMALIES_CTE = sql.anomalies()

HOUSEHOLD_HOUR_BASELINE = f"""
WITH {_ANOMALIES_CTE}
SELECT lcl_id, hour_of_day, mean AS avg_kwh, std AS std_kwh, n AS reading_count FROM baselines
"""

ANOMALY_DETECTION_JOB = f"""
WITH {_ANOMALIES_CTE}
SELECT lcl_id, reading_datetime, kwh, expected_kwh, {sql.rounded("std", 4)} AS baseline_std,
       {sql.rounded("z", 2)} AS z_score, 'Z-Score (Household-Hour Baseline)' AS anomaly_method,
       severity
FROM anomalies
"""

ANOMALY_SEVERITY_BREAKDOWN = f"""
WITH {_ANOMALIES_CTE}
SELECT severity, count(*) AS anomaly_count, count(DISTINCT lcl_id) AS household_count,
       count(*) / sum(count(*)) OVER () AS share
FROM anomalies GROUP BY severity
"""

TOP_CRITICAL_ANOMALIES = f"""
SELECT row_number() OVER (ORDER BY z_score DESC, lcl_id, reading_datetime, kwh DESC)::INT
           AS position,
       lcl_id, reading_datetime, kwh, expected_kwh, z_score
FROM ({ANOMALY_DETECTION_JOB}) WHERE severity = 'Critical' QUALIFY position <= 10
"""

ANOMALOUS_HOUSEHOLDS = f"""
WITH {_ANOMALIES_CTE}
SELECT lcl_id, (SELECT count(*) FROM meter_readings r WHERE r.lcl_id = a.lcl_id) AS reading_count,
       count(*) AS anomaly_count, count(*) FILTER (severity = 'Critical') AS critical_count,
       count(*) FILTER (severity = 'High') AS high_count, min(reading_datetime) AS first_anomaly,
       max(reading_datetime) AS last_anomaly, max(z) AS max_z, sum(kwh - mean) AS excess_kwh
FROM anomalies a GROUP BY lcl_id
"""

ANOMALY_EPISODES = f"""
WITH {_ANOMALIES_CTE},
marked AS (
    SELECT *, reading_datetime > lag(reading_datetime) OVER (
        PARTITION BY lcl_id ORDER BY reading_datetime) + INTERVAL 60 MINUTE AS apart
    FROM anomalies
),
numbered AS (
    SELECT *,
           count(*) FILTER (apart) OVER (PARTITION BY lcl_id ORDER BY reading_datetime) AS episode
    FROM marked
)
SELECT lcl_id, min(reading_datetime) AS episode_start, max(reading_datetime) AS episode_end,
       count(*) AS anomaly_count, sum(kwh - mean) AS excess_kwh, max(z) AS max_z,
       {sql.severity("max(z)")} AS severity
FROM numbered GROUP BY lcl_id, episode
"""

GRID_SURGES = f"""
WITH {_ANOMALIES_CTE}
SELECT reading_hour, household_count, count(DISTINCT lcl_id) AS surging_households,
       sum(kwh - mean) AS excess_kwh, surging_households / household_count AS share
FROM anomalies JOIN ({HOURLY_ROLLUP}) ON reading_hour = date_trunc('hour', reading_datetime)
GROUP BY reading_hour, household_count
HAVING surging_households >= 3 AND surging_households * 5 >= household_count
"""

DAILY_GRID_REPORT = f"""
WITH {_ANOMALIES_CTE}, {sql.PEAKS_CTE}
SELECT reading_date, total_kwh, reading_count, household_count, peak_hour,
       peak_total::DOUBLE AS peak_kwh, count(z) AS anomaly_count,
       count(*) FILTER (z >= 5) AS critical_count, critical_count * 100 > reading_count AS alert
FROM ({DAILY_ROLLUP}) JOIN peaks USING (reading_date, peak_hour)
LEFT JOIN anomalies ON reading_date = {DATE}
GROUP BY 1, 2, 3, 4, 5, 6
"""

IQR_ANOMALIES = """
WITH quartiles AS (
    SELECT lcl_id, reading_datetime, kwh, quantile_cont(kwh, 0.25) OVER same_hour AS q1,
           quantile_cont(kwh, 0.75) OVER same_hour AS q3
    FROM meter_readings WINDOW same_hour AS (PARTITION BY lcl_id, hour(reading_datetime))
)
SELECT *, q3 + 1.5 * (q3 - q1) AS upper_fence FROM quartiles WHERE kwh - upper_fence > 1e-9
"""

CLIPPED_BASELINE_ANOMALIES = """
WITH RECURSIVE passes AS (
    SELECT lcl_id, reading_datetime, kwh, 0 AS found_in_round, 0::DOUBLE AS expected_kwh,
           0::DOUBLE AS z_score, false AS flagged
    FROM meter_readings
    UNION ALL
    SELECT lcl_id, reading_datetime, kwh, found_in_round + 1, mean, (kwh - mean) / std,
           std > 0.01 AND kwh > mean + 0.5 AND (kwh - mean) / std >= 3
    FROM (
        SELECT *, avg(kwh) OVER same_hour AS mean, stddev_pop(kwh) OVER same_hour AS std
        FROM passes WHERE NOT flagged AND found_in_round < 5
        WINDOW same_hour AS (PARTITION BY lcl_id, hour(reading_datetime))
    )
)
SELECT * EXCLUDE (flagged) FROM passes WHERE flagged
"""

POWER_SWINGS = f"""
WITH {LATEST_READINGS_CTE},
changes AS (
    SELECT this.lcl_id, this.reading_datetime, earlier.kwh AS previous_kwh, this.kwh,
           (this.kwh::DECIMAL(28, 4) - earlier.kwh::DECIMAL(28, 4))::DOUBLE AS change_kwh
    FROM latest this JOIN latest earlier ON earlier.lcl_id = this.lcl_id
     AND earlier.reading_datetime = this.reading_datetime - INTERVAL 30 MINUTE
),
spreads AS (
    SELECT lcl_id, avg(change_kwh) AS mean, stddev_pop(change_kwh) AS std FROM changes GROUP BY ALL
)
SELECT changes.*, (change_kwh - mean) / std AS z_score
FROM changes JOIN spreads USING (lcl_id)
WHERE std > 0.01 AND abs(change_kwh) > 0.5 AND abs(z_score) >= 3
"""

STUCK_METER_RUNS = f"""
WITH {LATEST_READINGS_CTE},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY lcl_id ORDER BY reading_datetime)
              - row_number() OVER (PARTITION BY lcl_id, kwh ORDER BY reading_datetime) AS run
    FROM latest
)
SELECT lcl_id, min(reading_datetime) AS run_start, max(reading_datetime) AS run_end, kwh,
       count(*) AS reading_count
FROM runs GROUP BY lcl_id, kwh, run HAVING count(*) >= 12
"""

CONSUMPTION_DROPS = f"""
WITH {sql.HOUSEHOLD_DAYS_CTE},
lookback AS (
    SELECT lcl_id, d.reading_date, d.reading_date - e.reading_date AS age, e.total
    FROM household_days d JOIN household_days e USING (lcl_id) WHERE age BETWEEN 0 AND 34
)
SELECT lcl_id, reading_date, avg(total) FILTER (age < 7) AS recent_avg_kwh,
       avg(total) FILTER (age >= 7) AS earlier_avg_kwh,
       (count(*) FILTER (age >= 7))::INT AS earlier_days
FROM lookback GROUP BY lcl_id, reading_date
HAVING count(*) FILTER (age < 7) = 7 AND earlier_days >= 7
   AND earlier_avg_kwh / 2 - recent_avg_kwh > 1e-9
"""

SILENT_METERS = f"""
WITH heard AS (
    SELECT lcl_id, max(least(reading_datetime, ingested_at)) AS last_heard
    FROM meter_readings GROUP BY lcl_id
)
SELECT lcl_id, last_heard AS last_reading, avg_daily_kwh,
       date_diff('second', last_heard, max(last_heard) OVER ()) / 3600 AS silent_hours,
       CASE WHEN silent_hours > 720 THEN 'departed' ELSE 'silent' END AS status,
       CASE WHEN status = 'silent' THEN avg_daily_kwh * silent_hours / 24 END AS unmetered_kwh
FROM ({HOUSEHOLD_SUMMARY}) JOIN heard USING (lcl_id) QUALIFY silent_hours >= 48
"""
