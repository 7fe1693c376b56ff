"""DuckDB SQL equivalents of the queries in :mod:`meterlake.queries.ingest`."""

from meterlake.queries.common_sql import (
    COUNT_COLUMNS,
    TOTAL_KWH,
    YEAR_MONTH,
    build_cleaned_fields_cte,
    normalised_id,
    trimmed,
)
from meterlake.queries.summaries_sql import DAILY_ROLLUP

CSV_PUBLISH_RESUME = f"""
WITH {build_cleaned_fields_cte("export_rows")},
numbered AS (SELECT *, row_number() OVER (ORDER BY row_no) AS scanned FROM cleaned)
SELECT row_no, scanned, row_number() OVER (ORDER BY row_no) AS sent, lcl_id, reading_datetime, kwh
FROM numbered
WHERE outcome = 'sent' AND scanned > (SELECT count(*) // 3 FROM export_rows)
QUALIFY sent <= 10000
"""

CSV_REJECT_ACCOUNTING = f"""
WITH {build_cleaned_fields_cte("export_rows")}
SELECT outcome, count(*) AS row_count, count(*) / (SELECT count(*) FROM export_rows) AS share,
       min(row_no) AS first_row_no
FROM cleaned GROUP BY outcome
"""

WAREHOUSE_SETUP_JOB = f"""
SELECT {YEAR_MONTH} AS year_month, {COUNT_COLUMNS}, {TOTAL_KWH} AS total_kwh,
       min(reading_datetime) AS first_reading, max(reading_datetime) AS last_reading,
       max(ingested_at) AS last_ingested_at
FROM meter_readings GROUP BY ALL
"""

_DUMP_HEADERS_CTE = f"""lines AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)]
              AS fields
    FROM dump_lines
),
headers AS (
    SELECT file_id, header, list_position(names, 'LCLid') AS id_column,
           list_position(names, 'DateTime') AS time_column,
           list_position(names, 'KWH/hh (per half hour)') AS kwh_column,
           id_column + time_column + kwh_column IS NOT NULL AS usable
    FROM (SELECT DISTINCT file_id FROM lines)
    LEFT JOIN (
        SELECT file_id, line_text AS header, [{trimmed("f")} FOR f IN fields] AS names
        FROM lines WHERE line_no = 1
    ) USING (file_id)
)"""

_DUMP_ROWS_CTE = f"""{_DUMP_HEADERS_CTE},
dump_rows AS (
    SELECT file_id, line_no, fields[id_column] AS id_text, fields[time_column] AS datetime_text,
           fields[kwh_column] AS kwh_text
    FROM lines JOIN headers USING (file_id) WHERE usable AND line_no <> 1
),
{build_cleaned_fields_cte("dump_rows")}"""

DUMP_HEADER_CHECK = f"""
WITH {_DUMP_HEADERS_CTE}
SELECT h.*, (SELECT count(*) FROM dump_lines l
             WHERE l.file_id = h.file_id AND line_no <> 1 AND line_text <> '') AS data_lines
FROM headers h
"""

DUMP_LOAD_JOB = f"""
WITH {_DUMP_ROWS_CTE}
SELECT file_id, line_no, lcl_id, reading_datetime, kwh FROM cleaned WHERE outcome = 'sent'
"""

DUMP_LOAD_REPORT = f"""
WITH {_DUMP_ROWS_CTE}
SELECT file_id, header, NOT usable AS refused,
       count(*) FILTER (line_no <> 1) AS scanned_lines,
       count(*) FILTER (outcome = 'sent') AS loaded_lines,
       scanned_lines - loaded_lines AS skipped_lines
FROM headers JOIN dump_lines USING (file_id) LEFT JOIN cleaned USING (file_id, line_no)
GROUP BY file_id, header, usable
"""

DUMP_INTEGRITY_CHECK = """
WITH arrived AS (
    SELECT file_id, count(*) AS n, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM dump_lines GROUP BY file_id
)
SELECT file_id, file_name, coalesce(n, 0) AS line_count, coalesce(strlen(content), 0) AS size_bytes,
       CASE WHEN dump_files.file_id IS NULL THEN 'unlisted'
            WHEN n IS NULL THEN 'missing'
            WHEN n <> declared_lines THEN 'wrong_length'
            WHEN sha256(content) <> lower(declared_sha256) THEN 'wrong_checksum'
            ELSE 'ok' END AS status
FROM dump_files FULL JOIN arrived USING (file_id)
"""

DUMP_MISSING_DAYS = """
WITH owed AS (
    SELECT collector,
           unnest(generate_series(since, (SELECT max(dump_date) FROM dump_files), INTERVAL 1 DAY))
               ::DATE AS dump_date
    FROM (SELECT collector, min(dump_date) AS since FROM dump_files GROUP BY collector)
)
SELECT collector, dump_date, count(file_id) > 0 AS announced
FROM owed LEFT JOIN dump_files USING (collector, dump_date) LEFT JOIN dump_lines USING (file_id)
GROUP BY collector, dump_date HAVING count(line_no) = 0
"""

TSV_CHUNK_EXPORT = f"""
SELECT concat_ws(chr(9), {normalised_id("lcl_id")}, reading_datetime, kwh::DECIMAL(38, 4)) AS line
FROM meter_readings
"""

DAILY_JSON_EXPORT = (
    f"SELECT * EXCLUDE (day_of_week, min_kwh, max_kwh) FROM ({DAILY_ROLLUP})"
)
