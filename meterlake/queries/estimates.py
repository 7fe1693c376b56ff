"""Approximate queries that trade a small, bounded error for a cheaper execution plan."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import estimates
from meterlake.operators.rollups import Rollups
from meterlake.sources.inputs import READINGS


def approx_tercile_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign household tiers using approximate terciles of average daily consumption.

    Avoids the global sort that exact terciles require.
    """
    households = Rollups.of(READINGS.read(spark, data_dir)).households(digits=None)
    return estimates.estimated_tercile_tiers(households)


def approx_active_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active households per day and over trailing 7- and 30-day windows.

    Daily distinct counts are not additive, since most households report every day.
    """
    return estimates.active_households(READINGS.read(spark, data_dir))


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median, 95th and 99th percentile consumption by season and hour of day.

    Grid connections are sized for the upper percentiles, which the mean does not capture.
    """
    return estimates.load_quantiles(READINGS.read(spark, data_dir))


def approx_chatty_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IDs with at least 1% of all readings, such as a shared default ID."""
    return estimates.find_heavy_hitter_meters(READINGS.read(spark, data_dir))
