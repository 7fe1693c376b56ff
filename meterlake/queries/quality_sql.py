"""DuckDB SQL equivalents of the queries in :mod:`meterlake.queries.quality`."""

from meterlake.queries.common_sql import TOTAL_KWH_DECIMAL, TOTAL_KWH, YEAR_MONTH

_SLOTS_CTE = """slots AS (
    SELECT DISTINCT lcl_id, time_bucket(INTERVAL 30 MINUTE, reading_datetime) AS slot
    FROM meter_readings
)"""

INGESTION_GATE = f"""
SELECT count(*) AS raw_count, min(reading_datetime) AS first_reading,
       max(reading_datetime) AS last_reading, {TOTAL_KWH} / count(*) AS avg_kwh,
       count(DISTINCT lcl_id) AS household_count
FROM meter_readings
"""

MISSING_INTERVAL_GAPS = f"""
WITH {_SLOTS_CTE}
SELECT lcl_id, slot + INTERVAL 30 MINUTE AS gap_start,
       lead(slot) OVER (PARTITION BY lcl_id ORDER BY slot) AS gap_end,
       date_diff('minute', gap_start, gap_end) // 30 AS missing_slots
FROM slots QUALIFY gap_end > gap_start
"""

DAILY_COMPLETENESS = f"""
WITH {_SLOTS_CTE},
filled AS (SELECT lcl_id, slot::DATE AS d, count(*) AS n FROM slots GROUP BY ALL),
lives AS (SELECT min(d) AS since, max(d) AS until FROM filled GROUP BY lcl_id),
dates AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS reading_date FROM filled
),
counted AS (
    SELECT reading_date,
           (SELECT count(*) FROM lives WHERE reading_date BETWEEN since AND until)
               AS expected_households,
           count(n) AS reporting_households, count(*) FILTER (n = 48) AS complete_households,
           coalesce(sum(n), 0)::BIGINT AS filled_slots
    FROM dates LEFT JOIN filled ON d = reading_date GROUP BY reading_date
)
SELECT *, filled_slots / nullif(48 * expected_households, 0) AS completeness FROM counted
"""

GAP_FILLED_DEMAND = f"""
WITH filled AS (
    SELECT lcl_id, time_bucket(INTERVAL 30 MINUTE, reading_datetime) AS slot,
           {TOTAL_KWH_DECIMAL} AS total, count(*) AS n, min(reading_datetime) AS first
    FROM meter_readings GROUP BY ALL
),
regular AS (
    SELECT lcl_id, slot::DATE AS day, min(slot) AS first, max(slot) AS last
    FROM filled GROUP BY ALL HAVING count(*) FILTER (filled.first = slot) >= 24
),
owed AS (
    SELECT DISTINCT a.lcl_id, unnest(generate_series(a.first, b.last, INTERVAL 30 MINUTE)) AS slot,
           true AS is_owed
    FROM regular a JOIN regular b ON a.lcl_id = b.lcl_id AND b.day - a.day BETWEEN 0 AND 15
),
all_slots AS (
    SELECT lcl_id, unnest(range(day, day + 1, INTERVAL 30 MINUTE)) AS slot
    FROM (SELECT lcl_id, slot::DATE AS day FROM filled UNION SELECT lcl_id, slot::DATE FROM owed)
),
usual AS (SELECT lcl_id, slot::TIME AS clock, sum(total) / sum(n) AS mean FROM filled GROUP BY ALL),
overall AS (SELECT lcl_id, sum(total) / sum(n) AS any_time FROM filled GROUP BY ALL)
SELECT slot::DATE AS reading_date, coalesce(sum(total), 0)::DOUBLE AS metered_kwh,
       count(is_owed) FILTER (total IS NULL) AS missing_slots,
       coalesce(sum(coalesce(mean, any_time)) FILTER (total IS NULL AND is_owed), 0)
           AS estimated_kwh,
       count(*) - count(total) - missing_slots AS unestimated_slots,
       metered_kwh + estimated_kwh AS filled_kwh
FROM all_slots LEFT JOIN filled USING (lcl_id, slot) LEFT JOIN owed USING (lcl_id, slot)
JOIN overall USING (lcl_id)
LEFT JOIN usual ON usual.lcl_id = all_slots.lcl_id AND clock = slot::TIME
GROUP BY 1
"""

DELIVERY_QUALITY_REPORT = f"""
WITH ranked AS (
    SELECT *, date_diff('second', reading_datetime, ingested_at) AS lag,
           row_number() OVER (
               PARTITION BY lcl_id, reading_datetime ORDER BY ingested_at DESC, kwh DESC) AS copy,
           count(DISTINCT kwh) OVER (PARTITION BY lcl_id, reading_datetime) AS figures
    FROM meter_readings
)
SELECT {YEAR_MONTH} AS year_month, count(*) AS reading_count,
       count(*) FILTER (copy > 1) AS extra_rows,
       coalesce({TOTAL_KWH_DECIMAL} FILTER (copy > 1), 0)::DOUBLE AS extra_kwh,
       count(*) FILTER (copy = 1 AND figures > 1) AS conflicting_keys,
       count(*) FILTER (lag > 86400) AS late_rows, max(lag) AS max_lag_seconds
FROM ranked GROUP BY ALL
"""

TOPIC_OFFSET_AUDIT = """
WITH gaps AS (
    SELECT *, coalesce(topic_offset - 1 - lag(topic_offset) OVER (
        PARTITION BY topic_partition ORDER BY topic_offset), 0) AS gap
    FROM meter_messages
)
SELECT topic_partition, count(*) AS message_count, count(*) - count(message_key) AS keyless_count,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gap_count, sum(gap)::BIGINT AS missing_offsets,
       max(gap) AS longest_gap
FROM gaps GROUP BY topic_partition
"""
