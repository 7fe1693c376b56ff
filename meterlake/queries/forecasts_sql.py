"""DuckDB reference queries for :mod:`meterlake.queries.forecasts`."""

from meterlake.queries import common_sql as sql
from meterlake.queries.common_sql import (
    DATE,
    TOTAL_KWH_DECIMAL,
    HOUSEHOLD_DAYS_CTE,
    rounded,
)

DEMAND_HISTORY = f"""
SELECT {DATE} AS reading_date, round({TOTAL_KWH_DECIMAL}, 2)::DOUBLE AS total_kwh,
       count(DISTINCT lcl_id) AS household_count
FROM meter_readings GROUP BY ALL
"""

# Both fragments below require a preceding demand(series, d, y) CTE.
_MODELS_CTE = """placed AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY d) - 1 AS i FROM demand
),
models AS (
    SELECT series, count(*) AS n, max(d) AS last_date, arg_min(y, d) AS level,
           (arg_max(y, d) - arg_min(y, d)) / (count(*) - 1) AS trend, avg(y) AS mean
    FROM demand GROUP BY series HAVING n >= 7
),
factors AS (
    SELECT series, isodow(d) AS weekday, avg(y) / nullif(mean, 0) AS factor
    FROM demand JOIN models USING (series) GROUP BY series, weekday, mean
)"""

_PROJECTIONS_CTE = f"""{_MODELS_CTE},
days AS (
    SELECT series, d, y, i, 0 AS k FROM placed
    UNION ALL
    SELECT series, last_date + k, NULL, n + k, k
    FROM (SELECT *, unnest(generate_series(1, 30))::INT AS k FROM models)
),
fitted AS (
    SELECT days.*, n, greatest(0, (level + i * trend) * coalesce(factor, 1)) AS f
    FROM days JOIN models USING (series)
    LEFT JOIN factors ON factors.series = days.series AND weekday = isodow(d)
),
projected AS (
    SELECT *, 1.96 * sqrt(avg((y - f) ** 2) OVER (PARTITION BY series ORDER BY d))
              * sqrt(1 + 0.05 * k) AS margin
    FROM fitted
)"""

DEMAND_FORECAST_JOB = f"""
WITH demand AS (SELECT 'grid' AS series, reading_date AS d, total_kwh AS y FROM ({DEMAND_HISTORY})),
{_PROJECTIONS_CTE}
SELECT d AS forecast_date, y AS actual_kwh, {rounded("f", 2)} AS forecast_kwh,
       {rounded("greatest(0, f - margin)", 2)} AS lower_bound,
       {rounded("f + margin", 2)} AS upper_bound, 'Holt-Winters Multiplicative' AS model_name
FROM projected
"""

FORECAST_OUTLOOK = f"""
SELECT forecast_date, row_number() OVER (ORDER BY forecast_date)::INT AS days_ahead, forecast_kwh,
       lower_bound, upper_bound,
       (sum(forecast_kwh::DECIMAL(28, 2)) OVER (ORDER BY forecast_date))::DOUBLE AS cumulative_kwh
FROM ({DEMAND_FORECAST_JOB}) WHERE actual_kwh IS NULL
"""

FORECAST_FAR_END = f"""
SELECT row_number() OVER (ORDER BY forecast_date DESC)::INT AS position, * EXCLUDE (model_name)
FROM ({DEMAND_FORECAST_JOB}) QUALIFY position <= 15
"""

FORECAST_MEASURES = f"""
WITH sums AS (
    SELECT count(*) AS total_records, count(*) FILTER (actual_kwh IS NULL) AS future_days,
           sum(forecast_kwh::DECIMAL(28, 2)) FILTER (actual_kwh IS NULL) AS future,
           sum(actual_kwh::DECIMAL(28, 2)) AS a, sum(forecast_kwh::DECIMAL(28, 2)) AS f
    FROM ({DEMAND_FORECAST_JOB})
)
SELECT total_records, future_days, future::DOUBLE AS demand_30d_kwh,
       CASE WHEN a = 0 THEN 0 ELSE (a - f) / a END AS variance,
       CASE WHEN a = 0 THEN 0 ELSE (a - f + future) / a END AS history_variance
FROM sums
"""

FORECAST_VARIANCE_BY_MODEL = f"""
WITH {sql.LATEST_FORECASTS_CTE},
sums AS (
    SELECT model_name, count(*) AS total_records,
           count(*) FILTER (actual_kwh IS NULL) AS future_records, fsum(actual_kwh) AS actual_kwh,
           fsum(forecast_kwh) AS forecast_kwh,
           fsum(forecast_kwh) FILTER (actual_kwh IS NULL) AS future_demand_kwh
    FROM newest GROUP BY model_name
)
SELECT *, CASE WHEN actual_kwh = 0 THEN 0 ELSE (actual_kwh - forecast_kwh) / actual_kwh END
              AS variance
FROM sums
"""

HOUSEHOLD_FORECAST = f"""
WITH {HOUSEHOLD_DAYS_CTE},
demand AS (
    SELECT lcl_id AS series, reading_date AS d, round(total, 2)::DOUBLE AS y FROM household_days
),
{_PROJECTIONS_CTE}
SELECT series AS lcl_id, d AS forecast_date, y AS actual_kwh, f AS forecast_kwh,
       greatest(0, f - margin) AS lower_bound, f + margin AS upper_bound
FROM projected
"""

FORECAST_BACKTEST = f"""
WITH history AS ({DEMAND_HISTORY}),
origins AS (
    SELECT max(reading_date) AS series FROM history GROUP BY date_trunc('month', reading_date)
),
demand AS (
    SELECT series, reading_date AS d, total_kwh AS y
    FROM origins JOIN history ON reading_date <= series
),
{_PROJECTIONS_CTE}
SELECT series AS origin_date, n::INT AS history_days, count(*)::INT AS scored_days,
       avg(abs(f - total_kwh)) AS mae, avg(f - total_kwh) AS bias,
       avg((abs(f - total_kwh) <= margin)::INT) AS coverage
FROM projected JOIN history ON reading_date = d WHERE k > 0 GROUP BY series, n
"""

STORED_FORECAST_ACCURACY = f"""
WITH {HOUSEHOLD_DAYS_CTE}
SELECT model_name, (forecast_date - generated_at::DATE)::INT AS lead_days, count(*) AS scored_rows,
       avg(abs(forecast_kwh - total)) AS mae, avg(forecast_kwh - total) AS bias,
       sqrt(avg((forecast_kwh - total) ** 2)) AS rmse,
       avg((total BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9)::INT) AS coverage
FROM (SELECT DISTINCT * FROM forecast_versions WHERE actual_kwh IS NULL) runs
JOIN household_days days ON days.lcl_id = runs.lcl_id AND reading_date = forecast_date
GROUP BY ALL
"""


def _build_holt_winters_cte(alphas: str, betas: str) -> str:
    """Build the ``final`` CTE with each household's last smoothing state per (alpha, beta) pair."""
    return f"""{HOUSEHOLD_DAYS_CTE},
demand AS (
    SELECT lcl_id AS series, reading_date AS d, total::DOUBLE AS y
    FROM household_days WHERE total > 0
),
{_MODELS_CTE},
starts AS (
    SELECT *, unnest({betas}::DOUBLE[]) AS beta
    FROM (SELECT *, unnest({alphas}::DOUBLE[]) AS alpha FROM models)
    JOIN (SELECT series, map(list(weekday), list(factor)) AS known FROM factors GROUP BY series)
    USING (series)
),
states AS (
    SELECT series, alpha, beta, 0::BIGINT AS step, level, trend,
           [coalesce(known[w], 1) FOR w IN generate_series(1, 7)] AS s, 0::DOUBLE AS error
    FROM starts
    UNION ALL
    SELECT series, alpha, beta, i, next_level, beta * (next_level - level) + (1 - beta) * trend,
           s[:w - 1] || [0.1 * y / next_level + 0.9 * s[w]] || s[w + 1:],
           error + abs(carried * s[w] - y)
    FROM (
        SELECT states.*, i, y, isodow(d) AS w, greatest(level + trend, 0) AS carried,
               alpha * y / s[w] + (1 - alpha) * carried AS next_level
        FROM states JOIN placed ON placed.series = states.series AND i = step + 1
    )
),
final AS (
    SELECT states.*, last_date FROM states JOIN models USING (series) WHERE step = n - 1
)"""


HOLT_WINTERS_HOUSEHOLD_FORECAST = f"""
WITH RECURSIVE {_build_holt_winters_cte("[0.3]", "[0.1]")}
SELECT series AS lcl_id, last_date + k AS forecast_date, k AS days_ahead,
       greatest(level + k * trend, 0) * s[isodow(forecast_date)] AS forecast_kwh
FROM (SELECT *, unnest(generate_series(1, 30))::INT AS k FROM final)
"""

SMOOTHING_PARAMETER_SEARCH = f"""
WITH RECURSIVE {_build_holt_winters_cte("[0.1, 0.3, 0.5, 0.7]", "[0.01, 0.1, 0.3]")}
SELECT alpha, beta, sum(step)::BIGINT AS predictions, sum(error) / sum(step) AS mae,
       row_number() OVER (ORDER BY mae, alpha, beta)::INT AS position
FROM final GROUP BY alpha, beta
"""
