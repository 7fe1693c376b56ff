"""Grid and household demand forecasts and their accuracy metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.energy import to_kwh
from meterlake.operators import forecast, smoothing
from meterlake.operators.ordering import get_top_n
from meterlake.operators.rollups import Rollups
from meterlake.operators.versions import get_latest_forecasts
from meterlake.plans.forecasting import build_forecast
from meterlake.sources.inputs import FORECAST_RUNS, READINGS
from meterlake.sources.tables import FORECAST
from meterlake.sources.warehouse import Warehouse


def _build_grid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.seasonal_forecast(
        forecast.daily_demand(READINGS.read(spark, data_dir))
    )


def demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals used to fit the forecast, with each day's household count."""
    return (
        Rollups.of(READINGS.read(spark, data_dir))
        .days()
        .select(
            "reading_date",
            to_kwh("ticks", digits=forecast.FORECAST_DIGITS).alias("total_kwh"),
            "household_count",
        )
    )


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the grid's fitted history and 30-day forecast with 95% prediction intervals.

    The model is a linear trend multiplied by a weekday factor. Nothing is written if there are
    fewer than seven days of history.
    """
    warehouse = Warehouse.scratch(spark)
    build_forecast(READINGS.read(spark, data_dir), warehouse)
    return warehouse.read(FORECAST).drop("generated_at")


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day grid forecast with prediction intervals and a running total.

    The running total is the energy to procure up to each day.
    """
    return forecast.build_outlook(_build_grid_forecast(spark, data_dir))


def forecast_far_end(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the grid forecast's last ``limit`` days, where intervals are widest, latest first."""
    return get_top_n(
        _build_grid_forecast(spark, data_dir), [F.desc("forecast_date")], limit
    )


def forecast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast page's cards: record counts, 30-day demand and variance.

    To match the dashboard card, ``variance`` includes future days in the comparison with actuals.
    Use ``history_variance``, which excludes them, to assess model fit.
    """
    return forecast.summarize_forecast(_build_grid_forecast(spark, data_dir)).select(
        "total_records",
        F.col("future_records").alias("future_days"),
        F.col("future_demand_kwh").alias("demand_30d_kwh"),
        "variance",
        "history_variance",
    )


def forecast_variance_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute future demand and variance per model from the latest version of each forecast."""
    latest_forecasts = get_latest_forecasts(FORECAST_RUNS.read(spark, data_dir))
    return forecast.summarize_forecast(latest_forecasts, by=["model_name"]).drop(
        "history_variance"
    )


def household_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast household demand with prediction intervals using the trend and weekday model.

    Each household is fitted independently and requires at least seven days of history.
    """
    demand = forecast.daily_demand(READINGS.read(spark, data_dir), ["lcl_id"])
    return forecast.seasonal_forecast(demand, ["lcl_id"], digits=None)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the grid forecast by refitting at each month end and scoring the next 30 days.

    ``coverage`` is the fraction of actuals within the prediction interval. A value well below 95%
    means the interval is too narrow.
    """
    return forecast.backtest(forecast.daily_demand(READINGS.read(spark, data_dir)))


def stored_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored household forecasts against actual readings by model and lead time.

    Shows which models are reliable at each forecast horizon. Superseded runs are included.
    """
    runs = FORECAST_RUNS.read(spark, data_dir)
    readings = READINGS.read(spark, data_dir)
    return forecast.accuracy_by_lead_time(runs, readings)


def holt_winters_household_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each household's next 30 days using multiplicative Holt-Winters smoothing.

    Level, trend and weekday factors are updated daily, so the model adapts to changes in
    consumption patterns that a linear trend would miss.
    """
    return smoothing.forecast_holt_winters(READINGS.read(spark, data_dir))


def smoothing_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank Holt-Winters smoothing parameters by one-step-ahead household forecast error."""
    return smoothing.rank_smoothing_parameters(READINGS.read(spark, data_dir))
