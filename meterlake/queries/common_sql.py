"""DuckDB fragments shared by the ``*_sql`` modules.

The SQL is deliberately naive and shares no code with the Spark jobs: it sums decimals, counts
distinct values directly and sorts each household's full history.
"""

TOTAL_KWH_DECIMAL = "sum(kwh::DECIMAL(28, 4))"
TOTAL_KWH = f"{TOTAL_KWH_DECIMAL}::DOUBLE"
DATE = "reading_datetime::DATE"
DAY_COUNT = f"count(DISTINCT {DATE})"
YEAR_MONTH = "(year(reading_datetime) * 100 + month(reading_datetime))::INT"
COUNT_COLUMNS = "count(*) AS reading_count, count(DISTINCT lcl_id) AS household_count"


def rounded_ratio(total: str, count: str) -> str:
    """Return SQL for ``total / count``, rounded half up to 4 decimals using integer arithmetic."""
    return f"((({total} * 20000)::HUGEINT + {count}) // (2 * {count}) / 10000)"


def rounded(expr: str, digits: int) -> str:
    """Return SQL that rounds a double half up by casting it to decimal first."""
    return f"round(({expr})::DECIMAL(38, 12), {digits})::DOUBLE"


def tier(total: str, days: str) -> str:
    """Return SQL that maps a decimal total to a consumer tier using fixed daily thresholds."""
    return f"""CASE WHEN {total} > 15 * {days} THEN 'High Consumer'
                    WHEN {total} >= 5 * {days} THEN 'Medium Consumer' ELSE 'Low Consumer' END"""


def season(month: str) -> str:
    """Return SQL that maps a month number to its season."""
    return f"""CASE WHEN {month} IN (12, 1, 2) THEN 'Winter' WHEN {month} <= 5 THEN 'Spring'
                    WHEN {month} <= 8 THEN 'Summer' ELSE 'Autumn' END"""


def severity(z_score: str) -> str:
    """Return SQL that maps a z-score to a severity level."""
    return f"CASE WHEN {z_score} >= 5 THEN 'Critical' WHEN {z_score} >= 3.5 THEN 'High' ELSE 'Warning' END"


def trimmed(expr: str) -> str:
    """Return SQL that trims Unicode whitespace and converts null to an empty string."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return (
        f"regexp_replace(coalesce({expr}, ''), '^{whitespace}|{whitespace}$', '', 'g')"
    )


def normalised_id(expr: str) -> str:
    """Return SQL that normalises an ID to the format stored in the raw table."""
    return trimmed(f"replace(replace({expr}, chr(9), ''), chr(10), '')")


AVG_KWH = rounded_ratio(TOTAL_KWH_DECIMAL, "count(*)")
KWH_METRICS = f"{TOTAL_KWH} AS total_kwh, {AVG_KWH} AS avg_kwh, min(kwh) AS min_kwh, max(kwh) AS max_kwh"

PEAKS_CTE = f"""peaks AS (
    SELECT * FROM (
        SELECT {DATE} AS reading_date, hour(reading_datetime)::INT AS peak_hour,
               {TOTAL_KWH_DECIMAL} AS peak_total
        FROM meter_readings GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY reading_date ORDER BY peak_total DESC, peak_hour) = 1
)"""

HOUSEHOLD_DAYS_CTE = f"""household_days AS (
    SELECT lcl_id, {DATE} AS reading_date, {TOTAL_KWH_DECIMAL} AS total, count(*) AS reading_count
    FROM meter_readings GROUP BY ALL
)"""

LATEST_READINGS_CTE = """latest AS (
    SELECT * FROM meter_readings
    QUALIFY row_number() OVER (
        PARTITION BY lcl_id, reading_datetime ORDER BY ingested_at DESC, kwh DESC) = 1
)"""

LATEST_FORECASTS_CTE = """newest AS (
    SELECT lcl_id, forecast_date, model_name, actual_kwh, forecast_kwh, lower_bound, upper_bound,
           generated_at, count(*) OVER (PARTITION BY lcl_id, forecast_date, model_name) AS versions
    FROM forecast_versions
    QUALIFY row_number() OVER (
        PARTITION BY lcl_id, forecast_date, model_name
        ORDER BY generated_at DESC, forecast_kwh DESC, lower_bound DESC, upper_bound DESC,
                 actual_kwh DESC NULLS LAST) = 1
)"""


def anomalies(scored: str = "meter_readings", history: str = "meter_readings") -> str:
    """Build CTEs that compute ``baselines`` on ``history`` and find ``anomalies`` in ``scored``."""
    return f"""baselines AS (
    SELECT lcl_id, hour(reading_datetime)::INT AS hour_of_day, {TOTAL_KWH} / count(*) AS mean,
           {AVG_KWH} AS expected_kwh, stddev_pop(kwh) AS std, count(*) AS n
    FROM {history} GROUP BY ALL HAVING std > 0.01
),
anomalies AS (
    SELECT r.*, mean, expected_kwh, std, (kwh - mean) / std AS z, {severity("z")} AS severity
    FROM {scored} r
    JOIN baselines b ON b.lcl_id = r.lcl_id AND hour_of_day = hour(reading_datetime)
    WHERE kwh > mean + 0.5 AND z >= 3
)"""


def build_cleaned_fields_cte(source_table: str) -> str:
    """Build the ``cleaned`` CTE, which parses CSV fields and adds each row's validation outcome."""
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    hhmm_pattern = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
    timestamp_pattern = (
        r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"
        rf"(?:[ T]({hhmm_pattern})(?::([0-5][0-9])(?:\.[0-9]+)?)?(?:Z|[+-]{hhmm_pattern})?)?$"
    )
    return f"""split AS (
    SELECT *, {trimmed("id_text")} AS lcl_id, {trimmed("datetime_text")} AS t,
           {trimmed("kwh_text")} AS k,
           CASE WHEN regexp_full_match(k, '{number_pattern}') THEN try_cast(k AS DOUBLE) END AS number,
           regexp_extract(t, '{timestamp_pattern}', ['d', 'hm', 's']) AS part,
           try_strptime(
               replace(part['d'], '-', '') || ' ' || coalesce(nullif(part['hm'], ''), '00:00')
                   || ':' || coalesce(nullif(part['s'], ''), '00'),
               '%Y%m%d %H:%M:%S') AS reading_datetime
    FROM {source_table}
),
cleaned AS (
    SELECT *, coalesce(try_cast(k AS DECIMAL(38, 4))::DOUBLE, number) AS kwh,
           CASE WHEN lcl_id = '' THEN 'blank_id'
                WHEN t = '' THEN 'blank_time'
                WHEN lower(k) IN ('', 'null', 'none', 'nan', 'na') THEN 'missing_kwh'
                WHEN number IS NULL OR NOT isfinite(number) THEN 'bad_kwh'
                WHEN number < 0 THEN 'negative_kwh'
                WHEN reading_datetime IS NULL OR t LIKE '0000%' THEN 'bad_time'
                ELSE 'sent' END AS outcome
    FROM split
)"""


VALID_MESSAGES_CTE = f"""bodies AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS body
    FROM (SELECT *, try(decode(message_value)) AS text FROM meter_messages)
),
judged AS (
    SELECT *, json_extract_string(body, '$.household_id') AS household_id,
           json_extract_string(body, '$.timestamp') AS time_text,
           json_extract_string(body, '$.energy_consumption') AS energy_text,
           try_cast(energy_text AS DOUBLE) AS energy,
           try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS reading_datetime,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN household_id IS NULL THEN 'no_household'
                WHEN NOT coalesce(reading_datetime::VARCHAR = time_text, false) THEN 'bad_time'
                WHEN NOT coalesce(
                    json_type(body, '$.energy_consumption') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    AND isfinite(energy) AND energy >= 0, false) THEN 'bad_value' END AS reason
    FROM bodies
),
valid AS (
    SELECT topic_partition, topic_offset, sent_at, {normalised_id("household_id")} AS lcl_id,
           reading_datetime,
           coalesce(try_cast(energy_text AS DECIMAL(38, 4))::DOUBLE, energy) AS kwh
    FROM judged WHERE reason IS NULL
)"""
