"""Aggregates that return the same results for individual readings and their daily totals.

A job with several steps at household-day grain or coarser can compute ``gaps.day_totals`` once
and pass the result to each step in place of the readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.energy import to_ticks


def is_daily_aggregate(readings: DataFrame) -> bool:
    """Return whether the DataFrame contains daily totals rather than individual readings."""
    return {"slots", "ticks", "reading_count"} <= set(readings.columns)


def count_readings(readings: DataFrame) -> Column:
    """Return an aggregate expression for the number of readings in a group."""
    return (
        F.coalesce(F.sum("reading_count"), F.lit(0))
        if is_daily_aggregate(readings)
        else F.count("*")
    )


def sum_ticks(readings: DataFrame) -> Column:
    """Return an aggregate expression for a group's exact total energy in ticks."""
    return F.sum("ticks" if is_daily_aggregate(readings) else to_ticks("kwh"))
