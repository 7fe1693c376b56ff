"""Summaries by hour, day, month and household, computed on demand or materialized by a job."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.rollups import Rollups
from meterlake.plans import incremental, summaries
from meterlake.plans.flows import run_daily
from meterlake.sources.inputs import READINGS
from meterlake.sources.tables import DAILY, HOURLY, HOUSEHOLD, MONTHLY
from meterlake.sources.warehouse import Warehouse

_FIGURES = [
    "total_kwh",
    "avg_kwh",
    "min_kwh",
    "max_kwh",
    "reading_count",
    "household_count",
]


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption across all households by hour.

    This is the finest-grained summary and the source for load profiles. Hours without readings
    are omitted.
    """
    return Rollups.of(READINGS.read(spark, data_dir)).hourly()


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption across all households by date, with each day's peak hour.

    The peak is the hour with the highest total. Ties go to the earliest hour.
    """
    return Rollups.of(READINGS.read(spark, data_dir)).daily()


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption across all households by month, with season and average daily demand.

    The average covers only dates with readings, so a partial month is not understated.
    """
    return Rollups.of(READINGS.read(spark, data_dir)).monthly()


def household_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's lifetime metrics and fixed-threshold consumer tier.

    The tier determines the efficiency programme: High above 15 kWh per active day, Medium from
    5 to 15.
    """
    return Rollups.of(READINGS.read(spark, data_dir)).households()


def build_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four summary tables and return all their rows, labelled by table and key.

    Dashboards read these tables instead of the raw readings. All four are built from a single scan.
    """
    warehouse = Warehouse.scratch(spark)
    summaries.build_summaries(READINGS.read(spark, data_dir), warehouse)
    return _union_stored_summaries(warehouse)


def summaries_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summaries without the last 168 hours' load, then refresh the affected months."""
    warehouse = Warehouse.scratch(spark)
    readings_df = READINGS.read(spark, data_dir)
    history_df, _ = incremental.split_latest_load(readings_df)
    summaries.build_summaries(history_df, warehouse)
    incremental.refresh_summaries(readings_df, warehouse)
    return _union_stored_summaries(warehouse)


def _union_stored_summaries(warehouse: Warehouse) -> DataFrame:
    household_df = warehouse.read(HOUSEHOLD).withColumns(
        {"avg_kwh": F.col("avg_kwh_per_reading"), "household_count": F.lit(1)}
    )
    summaries_by_table = {
        HOURLY.name: (
            warehouse.read(HOURLY),
            F.col("reading_hour").cast("string").substr(1, 13),
        ),
        DAILY.name: (warehouse.read(DAILY), F.col("reading_date").cast("string")),
        MONTHLY.name: (
            warehouse.read(MONTHLY),
            F.format_string("%04d-%02d", "year", "month"),
        ),
        HOUSEHOLD.name: (household_df, F.col("lcl_id")),
    }
    return _union_summaries(
        summaries_by_table,
        "table_name",
        "row_key",
        ["peak_hour", "season", "consumer_tier"],
    )


def populate_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three calendar summaries unrounded and return their rows by grain and period start.

    Intended for backfills whose values feed downstream calculations rather than charts.
    """
    warehouse = Warehouse.scratch(spark)
    summaries.backfill_summaries(READINGS.read(spark, data_dir), warehouse)
    first_of_month = F.make_date("year", "month", F.lit(1))
    summaries_by_grain = {
        "hour": (warehouse.read(HOURLY), F.col("reading_hour")),
        "day": (warehouse.read(DAILY), F.col("reading_date").cast("timestamp_ntz")),
        "month": (warehouse.read(MONTHLY), first_of_month.cast("timestamp_ntz")),
    }
    return _union_summaries(
        summaries_by_grain,
        "grain",
        "period_start",
        ["day_of_week", "peak_hour", "avg_daily_kwh"],
    )


def _union_summaries(
    summaries_by_label: dict, label_col: str, key_col: str, extra_cols: list[str]
) -> DataFrame:
    """Union the summaries with label and key columns, filling missing extra columns with null."""
    labelled_dfs = [
        df.withColumns({label_col: F.lit(label), key_col: key_expr})
        for label, (df, key_expr) in summaries_by_label.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    return combined_df.select(label_col, key_col, *_FIGURES, *extra_cols)


def household_tercile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the household table with tiers based on the exact terciles of daily consumption.

    Unlike fixed thresholds, terciles give tiers of roughly equal size in any region.
    """
    warehouse = Warehouse.scratch(spark)
    summaries.build_tercile_households(READINGS.read(spark, data_dir), warehouse)
    return warehouse.read(HOUSEHOLD)


def daily_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on the ingested readings and return row counts for the seven tables.

    Fails before writing anything if the raw table is missing or empty.
    """
    return run_daily(
        Warehouse.scratch(spark), READINGS.path_in(data_dir), retry_delay_seconds=0
    )
