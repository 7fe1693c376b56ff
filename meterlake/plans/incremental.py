"""Incremental updates of the summary tables from new and late-arriving readings.

Each job takes all ``readings``, including the new ones. A ``load`` only determines which periods or
households to recompute, so merges are idempotent.
"""

import logging
from calendar import monthrange
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import year_month
from meterlake.functions.energy import TERCILE_TIERS
from meterlake.functions.totals import count_readings
from meterlake.operators.rollups import (
    Rollups,
    summarise_households,
    summarise_months,
    to_partial_aggregates,
)
from meterlake.plans.gates import GateError
from meterlake.plans.stages import side_by_side
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import DAILY, HOURLY, HOUSEHOLD, HOUSEHOLD_MONTHS, MONTHLY
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_WINDOW_HOURS = 168


def split_latest_load(
    readings: DataFrame, lookback_hours: int = LOAD_WINDOW_HOURS
) -> tuple[DataFrame, DataFrame]:
    """Split readings into (older, new) at ``lookback_hours`` before the latest ingestion time."""
    cutoff = F.timestamp_add("HOUR", F.lit(-lookback_hours), F.max("ingested_at"))
    # Collect the cutoff as a string; a Python datetime would be read in the session time zone.
    cutoff_text = readings.agg(cutoff.cast("string")).first()[0]
    is_new = F.col("ingested_at") > F.lit(cutoff_text).cast("timestamp_ntz")
    return readings.filter(~is_new), readings.filter(is_new)


def reading_month(readings: DataFrame) -> Column:
    """Return each reading's month, using the ``year_month`` partition column if present."""
    is_partitioned = "year_month" in readings.columns
    return F.col("year_month") if is_partitioned else year_month("reading_datetime")


def list_reading_months(readings: DataFrame) -> list[int]:
    """Return the distinct months that have readings, in ascending order."""
    months = readings.select(reading_month(readings)).distinct()
    return sorted(month for (month,) in months.collect())


def filter_by_months(readings: DataFrame, months: list[int]) -> DataFrame:
    """Filter readings to the given months, pruning partitions or, failing that, row groups."""
    if months and "year_month" not in readings.columns:
        start_month = divmod(min(months), 100)
        end_month = divmod(max(months), 100)
        readings = filter_by_date_range(
            readings, date(*start_month, 1), date(*end_month, monthrange(*end_month)[1])
        )
    return readings.filter(reading_month(readings).isin(months))


def filter_by_date_range(
    readings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter readings to an inclusive date range, using predicates that push down to the scan."""
    time_bounds = [
        F.lit(bound).cast("timestamp_ntz")
        for bound in (f"{start_date}", f"{end_date} 23:59:59")
    ]
    month_bounds = [day.year * 100 + day.month for day in (start_date, end_date)]
    in_range = F.col("reading_datetime").between(*time_bounds)
    return readings.filter(in_range & reading_month(readings).between(*month_bounds))


def find_stale_months(readings: DataFrame, *summaries: DataFrame) -> list[int]:
    """Return each ``year_month`` where any summary's ``reading_count`` differs from the raw count.

    The raw table is append-only, so comparing counts is sufficient, and counting only reads its
    file footers. ``readings`` may also be the raw table's daily totals.
    """
    raw_counts = dict(
        readings.groupBy(reading_month(readings))
        .agg(count_readings(readings))
        .collect()
    )
    summary_counts = [
        dict(summary.groupBy("year_month").sum("reading_count").collect())
        for summary in summaries
    ]
    return sorted(
        month
        for month, count in raw_counts.items()
        if any(counts.get(month) != count for counts in summary_counts)
    )


def refresh_summaries(
    readings: DataFrame, warehouse: Warehouse, days: DataFrame | None = None
) -> list[int]:
    """Refresh all four summary tables in one scan of the stale months and return those months.

    The household and monthly tables are derived from the stored household-month aggregates. The
    monthly table is written last, so an interrupted run leaves its months stale for the next run.
    If the readings' daily totals are passed as ``days``, they are used to find the stale months.
    """
    monthly = warehouse.read(MONTHLY).withColumn(
        "year_month", F.col("year") * 100 + F.col("month")
    )
    count_source = readings if days is None else days
    stale_months = find_stale_months(
        count_source, warehouse.scan(HOUSEHOLD_MONTHS), monthly
    )
    if not stale_months:
        return []
    rollups = Rollups.shared(filter_by_months(readings, stale_months))
    side_by_side(
        warehouse.spark,
        partial(warehouse.replace_partitions, HOURLY, rollups.hourly()),
        partial(warehouse.replace_partitions, DAILY, rollups.daily()),
        partial(warehouse.upsert, HOUSEHOLD_MONTHS, rollups.household_months),
    )
    household_months = warehouse.read(HOUSEHOLD_MONTHS)
    warehouse.replace(HOUSEHOLD, summarise_households(household_months))
    warehouse.replace(MONTHLY, summarise_months(household_months))
    log.info("Refreshed the summaries for %s", stale_months)
    return stale_months


def rebuild_hourly_months(
    readings: DataFrame, load: DataFrame, warehouse: Warehouse
) -> list[int]:
    """Overwrite the hourly table partitions affected by the load and return their months."""
    months = list_reading_months(load)
    warehouse.replace_partitions(
        HOURLY, Rollups.shared(filter_by_months(readings, months)).hourly()
    )
    log.info("Rebuilt the hourly table for %s", months)
    return months


def merge_daily(
    readings: DataFrame, load: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the dates affected by the load into the daily table.

    Returns the full table with a ``change`` column: ``inserted``, ``replaced`` or ``kept``.
    """
    reading_date = F.to_date("reading_datetime")
    load_dates = [day for (day,) in load.select(reading_date).distinct().collect()]
    months = sorted({day.year * 100 + day.month for day in load_dates})
    is_affected = F.col("reading_date").isin(load_dates)
    existing_dates = (
        warehouse.read(DAILY, months)
        .filter(is_affected)
        .select("reading_date")
        .collect()
    )

    recomputed = Rollups.shared(
        filter_by_months(readings, months).filter(reading_date.isin(load_dates))
    ).daily()
    unchanged = warehouse.read(DAILY, months).filter(~is_affected)
    warehouse.replace_partitions(DAILY, unchanged.unionByName(recomputed))
    log.info(
        "Daily table: %d dates inserted, %d replaced",
        len(load_dates) - len(existing_dates),
        len(existing_dates),
    )
    is_replaced = F.col("reading_date").isin([day for (day,) in existing_dates])
    change_type = (
        F.when(is_replaced, "replaced").when(is_affected, "inserted").otherwise("kept")
    )
    return warehouse.read(DAILY).withColumn("change", change_type)


def merge_households(
    readings: DataFrame, load: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the households affected by the load into the household table.

    Only the affected months of the readings are scanned; the rest of a household's history comes
    from its stored monthly aggregates. Only households in the load are written. Returns the full
    table with ``previous_tier`` and ``change``. Raises :class:`GateError` if the table is
    tiered by terciles, because a load could then change every household's tier.
    """
    existing_tiers = warehouse.read(HOUSEHOLD).select(
        "lcl_id", F.col("consumer_tier").alias("was")
    )
    if not existing_tiers.filter(F.col("was").isin(*TERCILE_TIERS)).isEmpty():
        raise GateError(
            "The household table is tiered by terciles; build it again instead"
        )
    affected_keys = materialize(
        to_partial_aggregates(load).select(*HOUSEHOLD_MONTHS.key).distinct()
    )
    if warehouse.has(HOUSEHOLD_MONTHS):
        months = affected_keys.select(year_month("month_start")).distinct().collect()
        household_months = Rollups.of(
            filter_by_months(readings, [month for (month,) in months])
        ).household_months
        warehouse.upsert(
            HOUSEHOLD_MONTHS,
            household_months.join(affected_keys, affected_keys.columns, "left_semi"),
        )
    else:
        warehouse.replace(HOUSEHOLD_MONTHS, Rollups.of(readings).household_months)

    affected_households = materialize(
        affected_keys.select("lcl_id")
        .distinct()
        .join(existing_tiers, "lcl_id", "left")
        .withColumn(
            "change", F.when(F.col("was").isNull(), "inserted").otherwise("replaced")
        )
    )
    household_history = warehouse.read(HOUSEHOLD_MONTHS).join(
        affected_households, "lcl_id", "left_semi"
    )
    warehouse.upsert(HOUSEHOLD, summarise_households(household_history))

    previous_tier = F.when(F.col("change").isNull(), F.col("consumer_tier")).otherwise(
        F.col("was")
    )
    return (
        warehouse.read(HOUSEHOLD)
        .join(affected_households, "lcl_id", "left")
        .select(
            *HOUSEHOLD.types,
            previous_tier.alias("previous_tier"),
            F.coalesce("change", F.lit("kept")).alias("change"),
        )
    )
