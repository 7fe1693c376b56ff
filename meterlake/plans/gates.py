"""Data quality checks that prevent pipeline stages from running on missing or stale data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.quality import reconcile_layers
from meterlake.operators.reports import compute_reading_statistics
from meterlake.operators.rollups import to_partial_aggregates
from meterlake.sources import files
from meterlake.sources.tables import DAILY, HOURLY, MONTHLY
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class GateError(RuntimeError):
    """Raised when data fails a check required by the next stage."""


def check_source(spark: SparkSession, path: str) -> int:
    """Return the source size in bytes, raising if the path does not exist."""
    files.require_exists(spark, path, "Source")
    size = files.size_bytes(spark, path)
    log.info("Source %s holds %d bytes", path, size)
    return size


def require_readings(readings: DataFrame) -> None:
    """Raise :class:`GateError` if there are no readings."""
    if readings.isEmpty():
        raise GateError(
            "The raw table has no readings; land some before building summaries"
        )


def verify_ingestion(readings: DataFrame) -> DataFrame:
    """Return one row with the readings' count, time range and mean, raising if there are none."""
    require_readings(readings)
    return compute_reading_statistics(to_partial_aggregates(readings)).select(
        "raw_count", "first_reading", "last_reading", "avg_kwh", "household_count"
    )


def verify_ingested_count(sent: int, landed: int) -> None:
    """Raise :class:`GateError` if the sent message and ingested row counts differ."""
    if sent != landed:
        raise GateError(f"{sent} messages were sent but {landed} rows landed")


def check_parity(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Reconcile the stored hourly, daily and monthly summaries with the readings, by month."""
    layers = {table.name: warehouse.read(table) for table in (HOURLY, DAILY, MONTHLY)}
    return reconcile_layers(readings, layers)
