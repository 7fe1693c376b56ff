"""DuckDB SQL equivalents of the queries in :mod:`meterlake.queries.streams`.

Each query processes the whole topic as a single batch.
"""

from meterlake.queries import common_sql as sql
from meterlake.queries.common_sql import (
    DATE,
    DAY_COUNT,
    TOTAL_KWH_DECIMAL,
    TOTAL_KWH,
    VALID_MESSAGES_CTE,
)

STREAM_LANDING_JOB = (
    f"WITH {VALID_MESSAGES_CTE} SELECT lcl_id, reading_datetime, kwh FROM valid"
)

# Regexes for hex-encoded UTF-8: a continuation byte, the first two bytes of a three- or four-byte
# character, a valid character, and an invalid sequence that is replaced by a single U+FFFD.
_TAIL = "[89AB]."
_OF_THREE = f"(?:E0[AB].|ED[89].|E[1-9A-CEF]{_TAIL})"
_OF_FOUR = f"(?:F0[9AB].|F48.|F[1-3]{_TAIL})"
_CHARACTER = (
    f"[0-7].|(?:C[2-9A-F]|D.){_TAIL}|{_OF_THREE}{_TAIL}|{_OF_FOUR}{_TAIL}{_TAIL}"
)
_BROKEN = f"{_OF_THREE}|{_OF_FOUR}(?:{_TAIL})?|.."

STREAM_TOPIC_INSPECT = f"""
SELECT topic_partition AS partition, topic_offset AS "offset", sent_at AS kafka_timestamp,
       coalesce(try(decode(message_value)), decode(unhex(array_to_string(
           [CASE WHEN regexp_full_match(piece, '{_CHARACTER}') THEN piece ELSE 'EFBFBD' END
            FOR piece IN regexp_extract_all(hex(message_value), '{_CHARACTER}|{_BROKEN}')],
           '')))) AS message
FROM meter_messages
"""

STREAM_DEAD_LETTERS = f"""
WITH {VALID_MESSAGES_CTE}
SELECT topic_partition, topic_offset, reason, octet_length(message_value) AS size_bytes
FROM judged WHERE reason IS NOT NULL
"""

STREAM_DEDUPLICATE = f"SELECT DISTINCT * FROM ({STREAM_LANDING_JOB})"

STREAM_HOURLY_ROLLUP = f"""
WITH {VALID_MESSAGES_CTE}
SELECT date_trunc('hour', reading_datetime) AS reading_hour, {sql.KWH_METRICS}, {sql.COUNT_COLUMNS}
FROM valid GROUP BY ALL
"""

STREAM_DAILY_PEAK = f"""
WITH {VALID_MESSAGES_CTE},
hours AS (
    SELECT {DATE} AS reading_date, hour(reading_datetime)::INT AS h, {TOTAL_KWH_DECIMAL} AS total,
           count(*) AS n, count(*) FILTER (sent_at::DATE > {DATE}) AS late
    FROM valid GROUP BY 1, 2
)
SELECT reading_date, sum(total)::DOUBLE AS total_kwh, sum(n)::BIGINT AS reading_count,
       first(h ORDER BY total DESC, h) AS peak_hour, max(total)::DOUBLE AS peak_kwh,
       sum(late)::BIGINT AS late_count
FROM hours GROUP BY reading_date
"""

STREAM_HOUSEHOLD_SUMMARY = f"""
WITH {VALID_MESSAGES_CTE}
SELECT lcl_id, max(reading_datetime) AS last_reading, {DAY_COUNT}::INT AS days_active,
       count(*) AS reading_count, count(topic_offset) AS streamed_count, {TOTAL_KWH} AS total_kwh,
       {sql.tier(TOTAL_KWH_DECIMAL, DAY_COUNT)} AS consumer_tier
FROM (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM meter_readings) GROUP BY lcl_id
"""

STREAM_ANOMALY_SCORING = f"""
WITH {VALID_MESSAGES_CTE}, {sql.anomalies(scored="valid")}
SELECT topic_partition, topic_offset, lcl_id, reading_datetime, kwh, expected_kwh,
       {sql.rounded("z", 2)} AS z_score, severity
FROM anomalies
"""

STREAM_CRITICAL_ALERTS = f"""
WITH {VALID_MESSAGES_CTE}, {sql.anomalies(scored="valid")},
periods AS (
    SELECT z,
           date_trunc('hour', valid.reading_datetime) - to_hours(unnest([0, 1, 2])) AS period_start
    FROM valid LEFT JOIN anomalies USING (topic_partition, topic_offset)
)
SELECT period_start, count(*) AS reading_count, count(*) FILTER (z >= 5) AS critical_count
FROM periods GROUP BY period_start HAVING critical_count * 20 > reading_count
"""

STREAM_REPORTING_SESSIONS = f"""
WITH {VALID_MESSAGES_CTE},
marked AS (
    SELECT *, reading_datetime >= lag(reading_datetime) OVER (
        PARTITION BY lcl_id ORDER BY reading_datetime) + INTERVAL 60 MINUTE AS apart
    FROM valid
),
numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY lcl_id ORDER BY reading_datetime) AS spell
    FROM marked
)
SELECT lcl_id, min(reading_datetime) AS session_start, max(reading_datetime) AS session_end,
       count(*) AS reading_count, {TOTAL_KWH} AS total_kwh
FROM numbered GROUP BY lcl_id, spell
"""
