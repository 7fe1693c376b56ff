"""Full rebuilds of the summary tables from all readings."""

import logging

from pyspark.sql import DataFrame

from meterlake.operators.households import assign_tercile_tiers
from meterlake.operators.rollups import Rollups, summarise_households
from meterlake.plans.stages import write_tables
from meterlake.sources.tables import DAILY, HOURLY, HOUSEHOLD, HOUSEHOLD_MONTHS, MONTHLY
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_summaries(readings: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the hourly, daily, monthly and household tables, rounded to four decimals.

    Also stores the household-month aggregates that incremental loads use to update the household
    table. Returns each table's row count. Writes nothing if there are no readings.
    """
    if _has_no_readings(readings):
        return {}
    return store_summaries(Rollups.shared(readings), warehouse)


def store_summaries(rollups: Rollups, warehouse: Warehouse) -> dict[str, int]:
    """Like :func:`build_summaries`, but take existing rollups so the caller can reuse them."""
    table_dfs = {
        HOURLY: rollups.hourly(),
        DAILY: rollups.daily(),
        MONTHLY: rollups.monthly(),
        HOUSEHOLD: rollups.households(),
        HOUSEHOLD_MONTHS: rollups.household_months,
    }
    return write_tables(warehouse.spark, warehouse.replace, table_dfs)


def backfill_summaries(readings: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the hourly, daily and monthly tables at full precision and return row counts."""
    if _has_no_readings(readings):
        return {}
    rollups = Rollups.shared(readings)
    table_dfs = {
        HOURLY: rollups.hourly(digits=None),
        DAILY: rollups.daily(digits=None),
        MONTHLY: rollups.monthly(digits=None),
    }
    return write_tables(warehouse.spark, warehouse.replace, table_dfs)


def build_households(readings: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite only the household and household-month tables and return the household count."""
    warehouse.replace(HOUSEHOLD_MONTHS, Rollups.of(readings).household_months)
    return warehouse.replace(
        HOUSEHOLD, summarise_households(warehouse.read(HOUSEHOLD_MONTHS))
    )


def build_tercile_households(
    readings: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Overwrite the household table, unrounded and tiered by terciles, and return tier counts."""
    warehouse.replace(
        HOUSEHOLD, assign_tercile_tiers(Rollups.of(readings).households(digits=None))
    )
    tier_counts = dict(
        warehouse.read(HOUSEHOLD).groupBy("consumer_tier").count().collect()
    )
    log.info("Households per tier: %s", tier_counts)
    return tier_counts


def _has_no_readings(readings: DataFrame) -> bool:
    is_empty = readings.isEmpty()
    if is_empty:
        log.warning("There are no readings; the summary tables are left as they are")
    return is_empty
