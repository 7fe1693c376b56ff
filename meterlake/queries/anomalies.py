"""Queries for anomalous readings and meter faults."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import anomalies, meter_faults, reports, robust_anomalies
from meterlake.operators.rollups import Rollups, household_days
from meterlake.plans import detection
from meterlake.sources.inputs import READINGS
from meterlake.sources.tables import BASELINES, GRID_REPORT
from meterlake.sources.warehouse import Warehouse


def household_hour_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mean and standard deviation of consumption per household and hour of day.

    Streaming jobs score incoming readings against this table. Hours with zero variance are omitted,
    because any change in them would look extreme.
    """
    warehouse = Warehouse.scratch(spark)
    detection.build_baselines(READINGS.read(spark, data_dir), warehouse)
    return warehouse.read(BASELINES)


def anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store readings far above their baseline with a severity; return them by descending z-score.

    Such spikes suggest faulty meters or appliances. The z-score thresholds are 3 for Warning, 3.5
    for High and 5 for Critical.
    """
    warehouse = Warehouse.scratch(spark)
    detection.build_anomalies(READINGS.read(spark, data_dir), warehouse)
    return detection.read_ranked_anomalies(warehouse).drop("detected_at")


def anomaly_severity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies and affected households by severity.

    Shows whether severe anomalies are widespread or concentrated in a few meters.
    """
    return anomalies.summarize_by_severity(
        anomalies.detect_anomalies(READINGS.read(spark, data_dir))
    )


def top_critical_anomalies(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most extreme Critical readings.

    These are the highest priority for investigation.
    """
    return anomalies.most_critical(
        anomalies.detect_anomalies(READINGS.read(spark, data_dir)), limit
    )


def anomalous_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize anomalies per household to identify meters that need inspection."""
    readings = READINGS.read(spark, data_dir)
    return anomalies.summarize_by_household(
        anomalies.detect_anomalies(readings), readings
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each household's anomalies into episodes with a maximum gap of one hour.

    An appliance left on for an evening then produces one incident to investigate rather than eight.
    """
    return anomalies.group_into_episodes(
        anomalies.detect_anomalies(READINGS.read(spark, data_dir))
    )


def grid_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clock hours in which at least 20% of reporting households have an anomaly."""
    readings = READINGS.read(spark, data_dir)
    return anomalies.detect_surges(
        anomalies.detect_anomalies(readings), Rollups.shared(readings).hourly()
    )


def daily_grid_report(
    spark: SparkSession,
    data_dir: str,
    alert_share: float = reports.ALERT_RATE_THRESHOLD,
) -> DataFrame:
    """Store daily demand and anomaly counts, flagging days with too many Critical anomalies.

    A day triggers an alert when its share of Critical readings exceeds ``alert_share``. Alert days
    are also written to a separate table.
    """
    warehouse = Warehouse.scratch(spark)
    detection.build_grid_report(READINGS.read(spark, data_dir), warehouse, alert_share)
    return warehouse.read(GRID_REPORT)


def iqr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings above the upper IQR fence for their household and hour of day.

    This cross-checks the z-score method: unlike the mean, quartiles are robust to outliers.
    """
    return robust_anomalies.detect_iqr_outliers(READINGS.read(spark, data_dir))


def clipped_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies by sigma clipping, including those masked by larger spikes in the baseline.

    The first pass is the standard detection. Up to four more passes exclude flagged readings.
    """
    return robust_anomalies.detect_sigma_clipped_outliers(
        READINGS.read(spark, data_dir)
    )


def power_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect abnormal changes between consecutive half-hourly readings.

    A change is flagged if it exceeds 0.5 kWh and is three standard deviations from the household's
    mean change. Unlike the standard anomaly rule, this also detects sudden drops.
    """
    return meter_faults.detect_abnormal_swings(READINGS.read(spark, data_dir))


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect meters that report the same value for twelve or more consecutive readings.

    Real consumption is rarely constant, so a run suggests a stuck register or a disconnected meter.
    """
    return meter_faults.detect_stuck_runs(READINGS.read(spark, data_dir))


def consumption_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect households whose consumption has stayed below half its earlier level for a week.

    This can indicate a bypassed or failing meter. Returns one row for each date a drop persists.
    """
    return meter_faults.detect_sustained_drops(
        household_days(READINGS.read(spark, data_dir))
    )


def silent_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect meters that stopped reporting at least two days before the latest reading.

    Meters that stopped within the last 30 days warrant inspection; the rest have likely churned.
    """
    return meter_faults.detect_silent_meters(READINGS.read(spark, data_dir))
