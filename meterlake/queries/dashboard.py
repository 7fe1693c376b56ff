"""Dashboard KPIs and chart data, computed directly from the readings."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import anomalies, reports
from meterlake.operators.rollups import Rollups, household_days
from meterlake.plans.catalog import generate_database_name, set_up_catalog
from meterlake.plans.dashboard import Dashboard
from meterlake.plans.detection import build_anomalies
from meterlake.plans.flows import run_daily
from meterlake.sources.inputs import READINGS
from meterlake.sources.warehouse import Warehouse


def _build_rollups(spark: SparkSession, data_dir: str) -> Rollups:
    return Rollups.of(READINGS.read(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the executive KPIs across all readings.

    Returns one row for the dashboard header, covering consumption, household count and date range.
    """
    return reports.compute_executive_kpis(READINGS.read(spark, data_dir))


def kpi_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the catalog's ``kpis`` view: reading totals and the stored anomaly count."""
    warehouse = Warehouse.scratch(spark)
    build_anomalies(READINGS.read(spark, data_dir), warehouse)
    view_name = set_up_catalog(
        warehouse, generate_database_name(), READINGS.path_in(data_dir), tables=()
    )
    return spark.table(view_name)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday and weekend load profiles by hour of day.

    Averages the hourly means so that dates are weighted equally regardless of meter count.
    """
    return reports.compute_load_profile(_build_rollups(spark, data_dir).hourly())


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly and seasonal trend data in chronological order."""
    monthly = _build_rollups(spark, data_dir).monthly()
    return monthly.select(reports.MONTHLY_TREND_COLUMNS).orderBy("year", "month")


def season_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption by season and calendar month across all years.

    Shows which part of the year drives grid capacity requirements.
    """
    return reports.compute_season_totals(_build_rollups(spark, data_dir).monthly())


def peak_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily peak hour counts into a weekday-by-hour matrix.

    Shows when peak pricing would need to apply on each day of the week.
    """
    return reports.pivot_peak_hours(_build_rollups(spark, data_dir).daily())


def peak_hour_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each hour was the daily peak, with one row per weekday and hour."""
    return reports.count_peak_hours(_build_rollups(spark, data_dir).daily())


def latest_days(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the daily summary for the most recent ``limit`` dates.

    Useful as a quick freshness and sanity check on incoming readings.
    """
    return reports.get_latest_days(_build_rollups(spark, data_dir).daily(), limit)


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumption and anomaly cards for each year and month slicer selection.

    ``period`` is ``all``, a year or a month. Anomalies are scored against the full history, so a
    reading's severity does not depend on the selected period.
    """
    readings = READINGS.read(spark, data_dir)
    rollups = Rollups.shared(readings)
    return reports.compute_period_measures(
        rollups.daily(), rollups.household_months, anomalies.detect_anomalies(readings)
    )


def stored_dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily flow, then compute all dashboard cards using only the stored tables."""
    warehouse = Warehouse.scratch(spark)
    run_daily(warehouse, READINGS.path_in(data_dir), retry_delay_seconds=0)
    return Dashboard(warehouse).cards()


def tier_month_slices(
    spark: SparkSession,
    data_dir: str,
    tier: str | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Aggregate consumption by tier, year and month, with an optional filter on each.

    Households use their lifetime tier in every month so that slices remain comparable.
    """
    return reports.summarise_by_tier_and_month(
        household_days(READINGS.read(spark, data_dir)), tier, year, month
    )
