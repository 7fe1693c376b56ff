"""Household rankings, tiers and consumption comparisons."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import households
from meterlake.operators.rollups import Rollups, household_days
from meterlake.sources.inputs import READINGS


def _build_rollups(spark: SparkSession, data_dir: str) -> Rollups:
    return Rollups.of(READINGS.read(spark, data_dir))


def household_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all households by total consumption, highest first.

    Ties are broken by household ID to keep the ranking deterministic.
    """
    return households.rank_households(_build_rollups(spark, data_dir).households())


def top_consumers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` households by total consumption.

    These offer the largest potential savings for an efficiency programme.
    """
    return households.largest_consumers(
        _build_rollups(spark, data_dir).households(), limit
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of households and consumption across consumer tiers."""
    return households.compute_tier_shares(_build_rollups(spark, data_dir).households())


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month household transitions between tiers.

    Tiers are based on each month's consumption only. ``from_tier`` is ``"None"`` for a household
    with no readings in the previous month.
    """
    return households.count_tier_transitions(
        _build_rollups(spark, data_dir).household_months
    )


def household_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average daily kWh by household and season to distinguish heating from cooling."""
    return households.compute_seasonal_consumption(
        _build_rollups(spark, data_dir).household_months
    )


def household_search(
    spark: SparkSession, data_dir: str, text: str = "em0000"
) -> DataFrame:
    """Return daily consumption for IDs containing ``text``, with the all-household average.

    Backs the dashboard's search box, so matching is case-insensitive and literal (no wildcards).
    """
    return households.search_households(
        household_days(READINGS.read(spark, data_dir)), text
    )


def peak_hour_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's consumption in daily grid peak hours to target demand response.

    ``own_share`` is the fraction of the household's consumption that falls in those hours.
    ``grid_share`` is its fraction of the grid's total peak-hour consumption.
    """
    return households.compute_peak_hour_consumption(READINGS.read(spark, data_dir))
