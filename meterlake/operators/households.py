"""Household comparisons: rankings, tiers, seasonal consumption and contribution to grid peaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import calendar
from meterlake.functions.energy import consumer_tier, tercile_tier, to_kwh, to_ticks
from meterlake.functions.text import ascii_lower
from meterlake.operators.ordering import (
    compute_exact_quantiles,
    sort_and_checkpoint,
    get_top_n,
    with_row_number,
)
from meterlake.operators.rollups import Rollups, to_partial_aggregates

# Quantiles of average daily consumption that separate the Low, Medium and High tiers.
TERCILES = (0.33, 0.66)


def _consumption_sort_order() -> list:
    return [F.desc("total_kwh"), "lcl_id"]


def rank_households(households: DataFrame) -> DataFrame:
    """Rank a household summary by descending total consumption, breaking ties by id."""
    columns = [
        "lcl_id",
        "first_reading",
        "last_reading",
        "days_active",
        "total_kwh",
        "avg_daily_kwh",
        "reading_count",
        "consumer_tier",
    ]
    ranked = with_row_number(
        sort_and_checkpoint(households.select(columns), _consumption_sort_order())
    )
    return ranked.select("position", *columns)


def largest_consumers(households: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` households by total consumption."""
    consumption = households.select(
        "lcl_id", "total_kwh", "avg_daily_kwh", "consumer_tier"
    )
    return get_top_n(consumption, _consumption_sort_order(), limit)


def assign_tercile_tiers(households: DataFrame) -> DataFrame:
    """Assign tiers to an unrounded household summary by exact terciles of daily consumption."""
    ordered = sort_and_checkpoint(households, ["avg_daily_kwh", "lcl_id"])
    thresholds = [
        F.lit(value)
        for value in compute_exact_quantiles(ordered, "avg_daily_kwh", TERCILES)
    ]
    return ordered.withColumn(
        "consumer_tier", tercile_tier(F.col("avg_daily_kwh"), *thresholds)
    )


def compute_tier_shares(households: DataFrame) -> DataFrame:
    """Return the household count, household share and total consumption per tier."""
    tiers = households.groupBy("consumer_tier").agg(
        F.count("*").alias("household_count"),
        F.sum(to_ticks("total_kwh")).alias("ticks"),
    )
    total_households = F.sum("household_count").over(Window.partitionBy())
    return tiers.select(
        "consumer_tier",
        "household_count",
        (F.col("household_count") / total_households).alias("household_share"),
        to_kwh("ticks").alias("total_kwh"),
    )


def count_tier_transitions(household_months: DataFrame) -> DataFrame:
    """Count households per month by their tier in that month and the previous calendar month."""
    tier = consumer_tier(to_kwh("ticks", per=F.bit_count("day_mask")))
    household_window = Window.partitionBy("lcl_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(household_window) == F.add_months(
        "month_start", -1
    )
    return (
        household_months.select(
            calendar.year_month("month_start").alias("year_month"),
            F.when(is_consecutive, F.lag(tier).over(household_window))
            .otherwise("None")
            .alias("from_tier"),
            tier.alias("to_tier"),
        )
        .groupBy("year_month", "from_tier", "to_tier")
        .agg(F.count("*").alias("household_count"))
    )


def compute_seasonal_consumption(household_months: DataFrame) -> DataFrame:
    """Return each household's average daily consumption per season and its winter/summer ratio."""
    averages = []
    for season in calendar.SEASONS:
        in_season = F.col("season") == season
        ticks = F.sum(F.when(in_season, F.col("ticks")))
        active_days = F.sum(F.when(in_season, F.bit_count("day_mask")))
        averages.append(to_kwh(ticks, per=active_days).alias(f"{season.lower()}_kwh"))
    return (
        household_months.withColumn("season", calendar.season(F.month("month_start")))
        .groupBy("lcl_id")
        .agg(*averages)
        .withColumn("winter_summer_ratio", F.try_divide("winter_kwh", "summer_kwh"))
    )


def compute_peak_hour_consumption(readings: DataFrame) -> DataFrame:
    """Return household usage in daily grid peak hours, as a share of own total and grid peak usage."""
    # One row per date keeps both the unpartitioned window and the broadcast small.
    peaks = (
        Rollups.of(readings)
        .days()
        .select(
            "reading_date",
            "peak_hour",
            F.sum("peak_ticks").over(Window.partitionBy()).alias("grid_ticks"),
        )
    )
    is_peak_hour = F.col("hour") == F.col("peak_hour")
    household_months = (
        to_partial_aggregates(readings)
        .join(F.broadcast(peaks), "reading_date")
        .groupBy("lcl_id", "month_start")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.sum(F.when(is_peak_hour, F.col("ticks")).otherwise(0.0)).alias(
                "peak_ticks"
            ),
            F.bit_or(F.when(is_peak_hour, F.col("day_mask")).otherwise(0)).alias(
                "peak_day_mask"
            ),
            F.max("grid_ticks").alias("grid_ticks"),
        )
    )
    total_ticks = F.sum("ticks")
    peak_ticks = F.sum("peak_ticks")
    return household_months.groupBy("lcl_id").agg(
        to_kwh(total_ticks).alias("total_kwh"),
        to_kwh(peak_ticks).alias("peak_kwh"),
        F.sum(F.bit_count("peak_day_mask")).alias("peak_days"),
        F.try_divide(peak_ticks, total_ticks).alias("own_share"),
        F.try_divide(peak_ticks, F.max("grid_ticks")).alias("grid_share"),
    )


def filter_households_by_id(df: DataFrame, search_text: str) -> DataFrame:
    """Return rows whose id contains the literal ``search_text``, ignoring ASCII case only."""
    return df.filter(ascii_lower("lcl_id").contains(ascii_lower(F.lit(search_text))))


def search_households(household_days: DataFrame, search_text: str) -> DataFrame:
    """Return daily consumption for ids matching ``search_text``, with the all-household average."""
    # One row per date: small enough to broadcast, which avoids shuffling on a low-cardinality key.
    averages = household_days.groupBy("reading_date").agg(
        to_kwh(F.sum("ticks"), per=F.count("*")).alias("average_household_kwh")
    )
    matches = filter_households_by_id(household_days, search_text)
    return matches.join(F.broadcast(averages), "reading_date").select(
        "lcl_id",
        "reading_date",
        to_kwh("ticks").alias("total_kwh"),
        "reading_count",
        "average_household_kwh",
    )
