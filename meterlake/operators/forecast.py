"""Daily demand forecast using a linear trend and weekday seasonality, with 95% prediction intervals.

Supports both the grid total (no ``series_keys``) and any number of series at once.
Readings are first aggregated to daily totals, so a series has at most one entry per date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.energy import to_kwh, to_ticks
from meterlake.functions.totals import count_readings, sum_ticks
from meterlake.operators.lookup import Lookup

# Model parameters, and the model name that dashboards filter on.
MIN_HISTORY_DAYS = 7
HORIZON_DAYS = 30
BAND_Z = 1.96
BAND_GROWTH_PER_DAY = 0.05
FORECAST_DIGITS = 2
MODEL_NAME = "Holt-Winters Multiplicative"

_BAND_COLUMNS = ("forecast_kwh", "lower_bound", "upper_bound")


def daily_demand(
    readings: DataFrame,
    series_keys: Sequence[str] = (),
    digits: int | None = FORECAST_DIGITS,
) -> DataFrame:
    """Return the exact ``kwh`` total and ``reading_count`` per series and ``reading_date``.

    Accepts individual readings or their daily totals.
    """
    return readings.groupBy(
        *series_keys, F.to_date("reading_datetime").alias("reading_date")
    ).agg(
        to_kwh(sum_ticks(readings), digits=digits).alias("kwh"),
        count_readings(readings).alias("reading_count"),
    )


def collect_histories(demand: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Collect each series' daily demand into a ``history`` array sorted by date."""
    day = F.struct("reading_date", F.weekday("reading_date").alias("weekday"), "kwh")
    return demand.groupBy(*series_keys).agg(
        F.sort_array(F.collect_list(day)).alias("history")
    )


def fit(series_histories: DataFrame, min_days: int = MIN_HISTORY_DAYS) -> DataFrame:
    """Fit ``level``, ``trend`` and seven weekday ``factors`` for each series with enough history.

    The trend is the slope from the first day to the last, skipping dates without readings.
    Each factor is the weekday mean divided by the overall mean, or 1 where that is undefined.
    """
    history = F.col("history")
    first_kwh = F.element_at(history, 1).kwh
    last_kwh = F.element_at(history, -1).kwh

    def compute_factor(weekday: Column) -> Column:
        weekday_mean = _mean_kwh(F.filter(history, lambda day: day.weekday == weekday))
        return F.coalesce(F.try_divide(weekday_mean, _mean_kwh(history)), F.lit(1.0))

    return series_histories.filter(F.size(history) >= max(min_days, 2)).select(
        "*",
        F.size(history).alias("history_days"),
        F.element_at(history, -1).reading_date.alias("last_date"),
        first_kwh.alias("level"),
        ((last_kwh - first_kwh) / (F.size(history) - 1)).alias("trend"),
        F.transform(F.sequence(F.lit(0), F.lit(6)), compute_factor).alias("factors"),
    )


def _mean_kwh(days: Column) -> Column:
    total = F.aggregate(days, F.lit(0.0), lambda acc, day: acc + day.kwh)
    return F.try_divide(total, F.size(days))


def evaluate_models(
    models: DataFrame, series_keys: Sequence[str], horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return unrounded predictions for each historical day and the next ``horizon`` days.

    ``days_ahead`` is 0 for historical rows and ``actual_kwh`` is null for future rows. The interval
    ``margin`` is proportional to the cumulative RMSE and widens with ``days_ahead``.
    """
    last_position = F.col("history_days") - 1
    padded_history = F.concat("history", F.array_repeat(F.lit(None), horizon))
    days_ahead = F.greatest(F.col("position") - last_position, F.lit(0))
    # By the model's definition, the trend advances two steps, not one, on the first future day.
    steps = F.col("position") + (days_ahead > 0).cast("int")
    date = F.coalesce("day.reading_date", F.date_add("last_date", days_ahead))
    trend_kwh = F.col("level") + steps * F.col("trend")
    predictions = models.select(
        "*", F.posexplode(padded_history).alias("position", "day")
    ).select(
        *series_keys,
        "history_days",
        date.alias("forecast_date"),
        days_ahead.alias("days_ahead"),
        F.col("day.kwh").alias("actual_kwh"),
        F.greatest(trend_kwh * F.get("factors", F.weekday(date)), F.lit(0.0)).alias(
            "forecast_kwh"
        ),
    )
    forecast = F.col("forecast_kwh")
    margin = F.col("margin")
    cumulative_window = Window.partitionBy(*series_keys).orderBy("forecast_date")
    rmse = F.sqrt(F.avg((F.col("actual_kwh") - forecast) ** 2).over(cumulative_window))
    horizon_scale = F.sqrt(1 + BAND_GROWTH_PER_DAY * F.col("days_ahead"))
    return predictions.withColumn("margin", BAND_Z * rmse * horizon_scale).withColumns(
        {
            "lower_bound": F.greatest(forecast - margin, F.lit(0.0)),
            "upper_bound": forecast + margin,
        }
    )


def seasonal_forecast(
    demand: DataFrame,
    series_keys: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    min_days: int = MIN_HISTORY_DAYS,
    digits: int | None = FORECAST_DIGITS,
) -> DataFrame:
    """Return fitted values, forecasts and intervals for series with at least ``min_days`` of demand."""
    predictions = evaluate_models(
        fit(collect_histories(demand, series_keys), min_days), series_keys, horizon
    )
    band = (
        _BAND_COLUMNS
        if digits is None
        else [F.round(name, digits).alias(name) for name in _BAND_COLUMNS]
    )
    return predictions.select(*series_keys, "forecast_date", "actual_kwh", *band)


def build_outlook(forecast: DataFrame) -> DataFrame:
    """Return the future rows of the grid forecast with ``days_ahead`` and cumulative demand."""
    date_window = Window.orderBy("forecast_date")
    return forecast.filter("actual_kwh IS NULL").select(
        "forecast_date",
        F.row_number().over(date_window).alias("days_ahead"),
        *_BAND_COLUMNS,
        to_kwh(F.sum(to_ticks("forecast_kwh")).over(date_window)).alias(
            "cumulative_kwh"
        ),
    )


def summarize_forecast(forecast: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate forecast rows into record counts, future demand and variance from actuals.

    ``variance`` compares all forecasts, including future ones, with the actuals to match the
    dashboard card; ``history_variance`` uses only days that have an actual. Both are 0 when the
    actuals sum to 0, and null when there are no actuals.
    """
    is_future = F.col("actual_kwh").isNull()
    predicted = F.col("forecast_kwh")
    actual_total = F.sum("actual_kwh")

    def compute_variance(expected: Column) -> Column:
        return F.when(actual_total == 0, 0.0).otherwise(
            F.try_divide(actual_total - expected, actual_total)
        )

    return forecast.groupBy(*by).agg(
        F.count("*").alias("total_records"),
        F.count_if(is_future).alias("future_records"),
        actual_total.alias("actual_kwh"),
        F.sum(predicted).alias("forecast_kwh"),
        F.sum(F.when(is_future, predicted)).alias("future_demand_kwh"),
        compute_variance(F.sum(predicted)).alias("variance"),
        compute_variance(F.sum(F.when(~is_future, predicted))).alias(
            "history_variance"
        ),
    )


def backtest(demand: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Run a rolling-origin backtest of the grid forecast, refitting on each month's last date."""
    date = F.col("reading_date")
    date_window = Window.orderBy("reading_date")
    day = F.struct(date, F.weekday(date).alias("weekday"), "kwh")
    origins = demand.select(
        date.alias("origin_date"),
        F.collect_list(day).over(date_window).alias("history"),
        (F.lead(date).over(date_window) > F.last_day(date)).alias("ends_month"),
    ).filter("ends_month")
    forecasts = evaluate_models(fit(origins), ["origin_date"], horizon).filter(
        F.col("days_ahead") > 0
    )
    error = F.col("forecast_kwh") - F.col("kwh")
    return (
        forecasts.join(
            demand.select(date.alias("forecast_date"), "kwh"), "forecast_date"
        )
        .groupBy("origin_date", "history_days")
        .agg(
            F.count("*").cast("int").alias("scored_days"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
            F.avg((F.abs(error) <= F.col("margin")).cast("double")).alias("coverage"),
        )
    )


def accuracy_by_lead_time(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Score the future rows of stored household forecasts against actuals, by model and lead time."""
    forecasts = runs.filter("actual_kwh IS NULL")
    join_keys = ["lcl_id", "forecast_date"]
    totals = daily_demand(readings, ["lcl_id"], digits=None).select(
        "lcl_id", F.col("reading_date").alias("forecast_date"), "kwh"
    )
    actuals = Lookup.of(
        forecasts.groupBy(join_keys).count().join(totals, join_keys),
        join_keys,
        weight="count",
    )
    error = F.col("forecast_kwh") - F.col("kwh")
    in_interval = F.col("kwh").between(
        F.col("lower_bound") - 1e-9, F.col("upper_bound") + 1e-9
    )
    lead_days = F.datediff("forecast_date", F.to_date("generated_at"))
    return (
        actuals.attach(forecasts.distinct())
        .groupBy("model_name", lead_days.alias("lead_days"))
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(in_interval.cast("double")).alias("coverage"),
        )
    )
