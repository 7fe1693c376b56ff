"""Grid peak demand and utilization metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import (
    SLOT_SECONDS,
    slot_of_day,
    timestamp_from_date,
    year_month,
)
from meterlake.functions.energy import to_kwh, to_ticks
from meterlake.operators.versions import get_latest_readings

_SLOTS_PER_HOUR = 3600 // SLOT_SECONDS


def capacity_by_month(readings: DataFrame) -> DataFrame:
    """Compute monthly peak and mean grid demand and summed household peaks, in half-hourly kW.

    Only the latest reading per household and timestamp is used. ``load_factor`` is mean demand
    divided by peak demand, and ``coincidence_factor`` is peak demand divided by the sum of
    household peaks.
    """
    reading_time = F.col("reading_datetime")
    slot_start = timestamp_from_date(
        F.to_date(reading_time), slot_of_day(reading_time) * SLOT_SECONDS
    )
    household_demand = (
        get_latest_readings(readings)
        .groupBy("lcl_id", slot_start.alias("slot"))
        .agg(F.sum(to_ticks("kwh") * _SLOTS_PER_HOUR).alias("demand"))
        .withColumn("year_month", year_month("slot"))
    )
    demand_stats = household_demand.groupingSets(
        [["year_month", "slot"], ["year_month", "lcl_id"]],
        "year_month",
        "slot",
        "lcl_id",
    ).agg(F.sum("demand").alias("summed"), F.max("demand").alias("greatest"))
    grid_demand = F.when(F.isnotnull("slot"), F.col("summed"))
    household_peak_sum = F.sum(F.when(F.isnull("slot"), F.col("greatest")))
    grid_peak = F.nullif(F.max(grid_demand), F.lit(0.0))
    return demand_stats.groupBy("year_month").agg(
        F.count("lcl_id").alias("household_count"),
        F.count("slot").alias("slot_count"),
        to_kwh(F.max(grid_demand)).alias("peak_kw"),
        F.min_by(
            "slot", F.when(F.isnotnull("slot"), F.struct(-grid_demand, "slot"))
        ).alias("peak_start"),
        to_kwh(F.avg(grid_demand)).alias("mean_kw"),
        to_kwh(household_peak_sum).alias("household_peaks_kw"),
        (F.avg(grid_demand) / grid_peak).alias("load_factor"),
        F.try_divide(grid_peak, household_peak_sum).alias("coincidence_factor"),
    )
