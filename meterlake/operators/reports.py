"""KPIs, measures and chart data for dashboards.

Most functions take a summary rather than raw readings, so they work the same on a stored table
and on one computed on demand.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import calendar
from meterlake.functions.energy import (
    KWH_DIGITS,
    TICKS_PER_KWH,
    consumer_tier,
    to_kwh,
    to_ticks,
)
from meterlake.operators.anomalies import with_daily_counts
from meterlake.operators.ordering import get_top_n
from meterlake.operators.rollups import Rollups, to_partial_aggregates

ALERT_RATE_THRESHOLD = 0.01

# Columns selected from the daily and monthly summaries for the trend charts.
DAILY_TREND_COLUMNS = [
    "reading_date",
    "year",
    "month",
    "day",
    "day_name",
    "is_weekend",
    "total_kwh",
    "avg_kwh",
    "reading_count",
    "household_count",
    "peak_hour",
]
MONTHLY_TREND_COLUMNS = [
    "year",
    "month",
    "month_name",
    "season",
    "total_kwh",
    "avg_daily_kwh",
    "avg_kwh",
    "household_count",
]

# Written as SQL so that it can be registered as a catalog view.
KPI_VIEW_SQL = f"""
SELECT totals.*, (SELECT count(*) FROM {{anomalies}}) AS total_anomalies
FROM (
    SELECT count(*) AS total_readings,
           count(DISTINCT lcl_id) AS total_households,
           sum(rint(kwh * {TICKS_PER_KWH})) / {TICKS_PER_KWH} AS total_consumption_kwh,
           avg(rint(kwh * {TICKS_PER_KWH})) / {TICKS_PER_KWH} AS avg_consumption_kwh,
           min(reading_datetime) AS min_reading_date,
           max(reading_datetime) AS max_reading_date
    FROM {{readings}}
) AS totals
"""


def compute_reading_statistics(partial_aggregates: DataFrame) -> DataFrame:
    """Return a single row of unrounded statistics over all readings.

    Accepts partial aggregates at any grain that includes ``lcl_id``. For empty input, counts are 0
    and all other columns are null.
    """
    total_ticks = F.sum("ticks")
    reading_count = F.sum("reading_count")
    return partial_aggregates.agg(
        F.coalesce(reading_count, F.lit(0)).alias("raw_count"),
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
        to_kwh(total_ticks, per=reading_count).alias("avg_kwh"),
        F.count_distinct("lcl_id").alias("household_count"),
        to_kwh(total_ticks).alias("total_kwh"),
        F.min("min_kwh").alias("min_kwh"),
        F.max("max_kwh").alias("max_kwh"),
    )


def compute_executive_kpis(readings: DataFrame) -> DataFrame:
    """Return the rounded KPIs for the executive page."""
    return compute_reading_statistics(to_partial_aggregates(readings)).select(
        F.col("raw_count").alias("total_readings"),
        F.col("household_count").alias("total_households"),
        F.round("total_kwh", 2).alias("total_consumption_kwh"),
        F.round("avg_kwh", KWH_DIGITS).alias("avg_kwh_per_reading"),
        F.round("min_kwh", KWH_DIGITS).alias("min_kwh"),
        F.round("max_kwh", KWH_DIGITS).alias("max_kwh"),
        F.col("first_reading").alias("dataset_start"),
        F.col("last_reading").alias("dataset_end"),
    )


def compute_load_profile(hourly: DataFrame) -> DataFrame:
    """Compute weekday and weekend load by hour of day, weighting hourly averages equally."""
    avg_kwh = to_kwh(F.sum(to_ticks("avg_kwh")), per=F.count("*"), digits=KWH_DIGITS)
    return hourly.groupBy("hour", "is_weekend").agg(
        avg_kwh.alias("avg_hourly_kwh"),
        to_kwh(F.sum(to_ticks("total_kwh")), digits=2).alias("total_kwh"),
        F.sum("reading_count").alias("total_readings"),
    )


def compute_season_totals(monthly: DataFrame) -> DataFrame:
    """Return consumption per calendar month across all years, along with its season's total."""
    month_totals = monthly.groupBy("season", "month", "month_name").agg(
        F.sum(to_ticks("total_kwh")).alias("ticks")
    )
    season_ticks = F.sum("ticks").over(Window.partitionBy("season"))
    kwh_columns = {"total_kwh": to_kwh("ticks"), "season_kwh": to_kwh(season_ticks)}
    return month_totals.withColumns(kwh_columns).drop("ticks")


def count_peak_hours(daily: DataFrame) -> DataFrame:
    """Count days by day of week and peak hour, with one row per observed combination."""
    return daily.groupBy("day_of_week", "day_name", "peak_hour").agg(
        F.count("*").alias("days")
    )


def pivot_peak_hours(daily: DataFrame) -> DataFrame:
    """Pivot the peak hour counts for each day of week into columns ``h00`` to ``h23``."""
    hour_counts = [
        F.expr(f"count_if(peak_hour = {hour}) AS h{hour:02}")
        for hour in range(calendar.HOURS_PER_DAY)
    ]
    return daily.groupBy("day_of_week").agg(*hour_counts)


def get_latest_days(daily: DataFrame, limit: int = 10) -> DataFrame:
    """Return the metrics for the ``limit`` most recent dates."""
    metrics = daily.drop(
        "year", "month", "day", "day_of_week", "day_name", "is_weekend"
    )
    return get_top_n(metrics, [F.desc("reading_date")], limit)


def apply_slicers(df: DataFrame, **filters: int | str | None) -> DataFrame:
    """Apply slicers as equality filters on the named columns, ignoring None values."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def compute_period_measures(
    daily: DataFrame, household_months: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Compute the dashboard card measures overall (``all``), per year and per month."""
    ticks = to_ticks("total_kwh")
    is_weekend = F.col("is_weekend") == 1
    consumption = (
        with_daily_counts(daily, anomalies)
        .withColumn("period", _explode_periods("reading_date"))
        .groupBy("period")
        .agg(
            to_kwh(F.sum(ticks)).alias("total_kwh"),
            to_kwh(F.sum(ticks), per=F.count("*")).alias("avg_daily_kwh"),
            F.max("total_kwh").alias("peak_daily_kwh"),
            F.sum("reading_count").alias("total_readings"),
            to_kwh(F.sum(F.when(is_weekend, ticks))).alias("weekend_kwh"),
            to_kwh(F.sum(F.when(~is_weekend, ticks))).alias("weekday_kwh"),
            F.sum("anomaly_count").alias("total_anomalies"),
            F.sum("critical_count").alias("critical_anomalies"),
        )
    )
    household_counts = (
        household_months.withColumn("period", _explode_periods("month_start"))
        .groupBy("period")
        .agg(F.count_distinct("lcl_id").alias("total_households"))
    )
    return consumption.join(household_counts, "period").select(
        "period",
        "total_kwh",
        "avg_daily_kwh",
        "peak_daily_kwh",
        "total_households",
        "total_readings",
        "weekend_kwh",
        "weekday_kwh",
        "total_anomalies",
        "critical_anomalies",
    )


def _explode_periods(date_col: str) -> Column:
    date_str = F.col(date_col).cast("string")
    return F.explode(
        F.array(F.lit("all"), F.substring(date_str, 1, 4), F.substring(date_str, 1, 7))
    )


def summarise_by_tier_and_month(
    household_days: DataFrame,
    tier: str | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Summarise consumption by consumer tier and month.

    Tiers are assigned from each household's full history, before any filters are applied.
    """
    date_window = Window.partitionBy("lcl_id").orderBy("reading_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    avg_daily_kwh = to_kwh(
        F.sum("ticks").over(full_window), per=F.count("*").over(full_window)
    )
    is_first_in_month = (
        ~F.lag("month_start").over(date_window).eqNullSafe(F.col("month_start"))
    )
    tiered = household_days.select(
        "*",
        consumer_tier(avg_daily_kwh).alias("consumer_tier"),
        F.year("reading_date").alias("year"),
        F.month("reading_date").alias("month"),
        is_first_in_month.alias("opens_month"),
    )
    daily_totals = (
        apply_slicers(tiered, consumer_tier=tier, year=year, month=month)
        .groupBy("consumer_tier", "year", "month", "reading_date")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.sum("reading_count").alias("reading_count"),
            F.count_if("opens_month").alias("new_households"),
        )
    )
    return daily_totals.groupBy("consumer_tier", "year", "month").agg(
        to_kwh(F.sum("ticks")).alias("total_kwh"),
        to_kwh(F.sum("ticks"), per=F.count("*")).alias("avg_daily_kwh"),
        to_kwh(F.max("ticks")).alias("peak_daily_kwh"),
        F.sum("new_households").alias("household_count"),
        F.sum("reading_count").alias("reading_count"),
    )


def grid_report(
    rollups: Rollups,
    anomalies: DataFrame,
    alert_threshold: float = ALERT_RATE_THRESHOLD,
) -> DataFrame:
    """Report daily demand and anomaly counts.

    ``alert`` is true when the fraction of Critical readings exceeds ``alert_threshold``.
    """
    return with_daily_counts(rollups.days(), anomalies).select(
        "reading_date",
        to_kwh("ticks").alias("total_kwh"),
        "reading_count",
        "household_count",
        "peak_hour",
        to_kwh("peak_ticks").alias("peak_kwh"),
        "anomaly_count",
        "critical_count",
        _is_alert(alert_threshold).alias("alert"),
    )


def build_operations_report(
    daily: DataFrame,
    anomalies: DataFrame,
    alert_threshold: float = ALERT_RATE_THRESHOLD,
    **extra_tables: DataFrame,
) -> DataFrame:
    """Add anomaly counts, alerts and each extra table's daily row count to a daily summary."""
    report = with_daily_counts(daily, anomalies).withColumn(
        "alert", _is_alert(alert_threshold)
    )
    for name, df in extra_tables.items():
        counts = df.groupBy(F.to_date("reading_datetime").alias("reading_date")).count()
        report = report.join(
            counts.withColumnRenamed("count", name), "reading_date", "left"
        )
    return report.fillna(0, list(extra_tables))


def _is_alert(alert_threshold: float) -> Column:
    return F.col("critical_count") / F.col("reading_count") > alert_threshold
