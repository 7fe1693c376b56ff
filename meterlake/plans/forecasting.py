"""Jobs that write the grid demand forecast."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import now
from meterlake.operators import forecast
from meterlake.sources.scratch import materialize_with_metrics
from meterlake.sources.tables import DAILY, FORECAST
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_forecast(
    readings: DataFrame, warehouse: Warehouse, horizon: int = forecast.HORIZON_DAYS
) -> dict[str, int]:
    """Overwrite the forecast table and return the total and future row counts.

    If there is insufficient history, the existing table is kept and both counts are 0.
    """
    return _store_forecast(forecast.daily_demand(readings), warehouse, horizon)


def forecast_from_daily_table(
    warehouse: Warehouse, horizon: int = forecast.HORIZON_DAYS
) -> dict[str, int]:
    """Like :func:`build_forecast`, but use the exact totals from the stored daily table."""
    kwh = F.round("total_kwh", forecast.FORECAST_DIGITS).alias("kwh")
    return _store_forecast(
        warehouse.read(DAILY).select("reading_date", kwh), warehouse, horizon
    )


def _store_forecast(
    demand: DataFrame, warehouse: Warehouse, horizon: int
) -> dict[str, int]:
    forecast_rows, counts = materialize_with_metrics(
        forecast.seasonal_forecast(demand, horizon=horizon),
        total_rows=F.count("*"),
        future_rows=F.count_if(F.col("actual_kwh").isNull()),
    )
    if not counts["total_rows"]:
        log.warning(
            "A forecast needs %d days of history; the old one is kept",
            forecast.MIN_HISTORY_DAYS,
        )
        return counts
    with_metadata = forecast_rows.withColumns(
        {"model_name": F.lit(forecast.MODEL_NAME), "generated_at": now()}
    )
    warehouse.replace(FORECAST, with_metadata)
    log.info("Forecast stored: %s", counts)
    return counts
