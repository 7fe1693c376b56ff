"""Jobs that write the baseline, anomaly and daily grid report tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import now
from meterlake.operators import anomalies, reports
from meterlake.operators.rollups import Rollups
from meterlake.sources.tables import ANOMALIES, BASELINES, GRID_ALERTS, GRID_REPORT
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_baselines(readings: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the household-hour baseline table and return its row count."""
    return warehouse.replace(BASELINES, anomalies.compute_hourly_baselines(readings))


def build_anomalies(readings: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the anomaly table and return the stored total, Critical and High counts."""
    warehouse.replace(
        ANOMALIES, anomalies.detect_anomalies(readings).withColumn("detected_at", now())
    )
    counts = (
        warehouse.read(ANOMALIES).agg(*anomalies.severity_counts()).first().asDict()
    )
    log.info("Anomalies stored: %s", counts)
    return counts


def read_ranked_anomalies(
    warehouse: Warehouse, months: list[int] | None = None
) -> DataFrame:
    """Return the stored anomalies ordered by descending z-score."""
    stored_anomalies = warehouse.read(ANOMALIES, months)
    return stored_anomalies.orderBy(F.desc("z_score"), "lcl_id", "reading_datetime")


def build_grid_report(
    readings: DataFrame,
    warehouse: Warehouse,
    alert_share: float = reports.ALERT_RATE_THRESHOLD,
) -> int:
    """Overwrite the daily grid report and alert tables and return the number of alert days."""
    report = reports.grid_report(
        Rollups.shared(readings), anomalies.detect_anomalies(readings), alert_share
    )
    day_count = warehouse.replace(GRID_REPORT, report)
    alert_count = warehouse.replace(
        GRID_ALERTS, warehouse.read(GRID_REPORT).filter("alert")
    )
    log.log(
        logging.WARNING if alert_count else logging.INFO,
        "Alerts on %d of %d days",
        alert_count,
        day_count,
    )
    return alert_count
