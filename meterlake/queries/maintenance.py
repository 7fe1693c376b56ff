"""Table maintenance queries: deduplication and incremental updates.

The incremental queries treat readings ingested in the last 168 hours as the new load. They build
a table from the older readings and then apply the new load to it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.energy import to_kwh, to_ticks
from meterlake.operators.rollups import Rollups
from meterlake.plans import compaction, gates, incremental, summaries
from meterlake.sources import tables
from meterlake.sources.inputs import FORECAST_RUNS, MESSAGES, READINGS
from meterlake.sources.scratch import materialize
from meterlake.sources.warehouse import Warehouse


def readings_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings by household and timestamp.

    Retries and resends inflate every total. The most recently ingested record is kept, and
    ``conflicting`` flags keys whose duplicates have different values.
    """
    warehouse = Warehouse.scratch(spark)
    compaction.compact(READINGS.read(spark, data_dir), warehouse)
    return warehouse.read(tables.COMPACTED)


def backlog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic backlog into the readings and return each backlog reading's merge action.

    The latest message sent for a household and timestamp overwrites the stored value, so corrected
    readings are not double-counted.
    """
    warehouse = Warehouse.scratch(spark)
    readings_df = READINGS.read(spark, data_dir)
    messages_df = MESSAGES.read(spark, data_dir)
    compaction.merge_backlog(readings_df, messages_df, warehouse)
    corrected_df = warehouse.read(tables.CORRECTED).filter("action IS NOT NULL")
    return corrected_df.select(
        "lcl_id", "reading_datetime", "kwh", "previous_kwh", "action"
    )


def forecast_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the forecast runs, keeping the latest version per household, date and model.

    Runs are appended as they finish, so summing them unmerged would count a date multiple times.
    """
    warehouse = Warehouse.scratch(spark)
    compaction.merge_forecast_runs(FORECAST_RUNS.read(spark, data_dir), warehouse)
    return warehouse.read(tables.HOUSEHOLD_FORECASTS).drop("merged_by")


def daily_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new load into the daily table and report which dates were inserted or replaced.

    A late reading can change a date's peak hour and household count, so each affected date is
    recomputed from all its readings.
    """
    warehouse = Warehouse.scratch(spark)
    readings_df = READINGS.read(spark, data_dir)
    history_df, new_df = incremental.split_latest_load(readings_df)
    warehouse.replace(tables.DAILY, Rollups.shared(history_df).daily())
    return incremental.merge_daily(readings_df, new_df, warehouse).select(
        "reading_date",
        "total_kwh",
        "avg_kwh",
        "reading_count",
        "household_count",
        "peak_hour",
        "change",
    )


def hourly_month_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly table's month partitions affected by the new load.

    Returns each month's totals before and after the rebuild. Other partitions are not rewritten.
    """
    warehouse = Warehouse.scratch(spark)
    readings_df = READINGS.read(spark, data_dir)
    history_df, new_df = incremental.split_latest_load(readings_df)

    def aggregate_by_month(suffix: str) -> DataFrame:
        return (
            warehouse.scan(tables.HOURLY)
            .groupBy("year_month")
            .agg(
                F.count("*").alias(f"hours_{suffix}"),
                F.sum("reading_count").alias(f"readings_{suffix}"),
                to_kwh(F.sum(to_ticks("total_kwh"))).alias(f"kwh_{suffix}"),
            )
        )

    warehouse.replace(tables.HOURLY, Rollups.shared(history_df).hourly())
    before_df = materialize(aggregate_by_month("before"))
    rebuilt_months = incremental.rebuild_hourly_months(readings_df, new_df, warehouse)
    return (
        aggregate_by_month("after")
        .join(before_df, "year_month", "left")
        .fillna(0)
        .select(
            "year_month",
            F.col("year_month").isin(rebuilt_months).alias("rebuilt"),
            "hours_before",
            "hours_after",
            "readings_before",
            "readings_after",
            "kwh_before",
            "kwh_after",
        )
    )


def household_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new load into the household table and report tier changes.

    ``previous_tier`` is null for households that first appear in the new load.
    """
    warehouse = Warehouse.scratch(spark)
    readings_df = READINGS.read(spark, data_dir)
    history_df, new_df = incremental.split_latest_load(readings_df)
    summaries.build_households(history_df, warehouse)
    return incremental.merge_households(readings_df, new_df, warehouse).select(
        "lcl_id",
        "last_reading",
        "days_active",
        "reading_count",
        "total_kwh",
        "avg_daily_kwh",
        "consumer_tier",
        "previous_tier",
        "change",
    )


def layer_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which months are stale in the summaries built before the new load.

    A month is in parity when its summary's reading count matches the raw table's.
    """
    warehouse = Warehouse.scratch(spark)
    readings_df = READINGS.read(spark, data_dir)
    history_df, _ = incremental.split_latest_load(readings_df)
    summaries.backfill_summaries(history_df, warehouse)
    return gates.check_parity(readings_df, warehouse)
