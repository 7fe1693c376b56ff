"""Exact energy arithmetic and consumer tiers.

Ingested readings have at most four decimal places, so they are summed as fixed-point *ticks* of
0.0001 kWh. Integer-valued doubles sum exactly, in any order, up to 9e11 kWh, beyond which a double
cannot represent a fourth decimal place anyway. Ties, tier thresholds and rounding therefore match
decimal arithmetic, at floating-point speed and without overflow on extreme outliers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions import ColumnOrName, as_column

KWH_DIGITS = 4
TICKS_PER_KWH = 10.0**KWH_DIGITS

# Thresholds for the fixed consumer tiers, in kWh per day.
HIGH_CONSUMER_THRESHOLD_KWH = 15.0
MEDIUM_CONSUMER_THRESHOLD_KWH = 5.0
TERCILE_TIERS = ("Low", "Medium", "High")


def to_ticks(kwh: ColumnOrName) -> Column:
    """Convert a kWh value with at most four decimal places to a whole number of ticks."""
    return F.rint(as_column(kwh) * TICKS_PER_KWH)


def to_kwh(
    ticks: ColumnOrName, per: ColumnOrName | None = None, digits: int | None = None
) -> Column:
    """Convert ticks to kWh, optionally dividing by ``per`` and rounding half up to ``digits``.

    Uses a single division so that equal fractions yield equal doubles and exact ties are preserved.
    """
    divisor = TICKS_PER_KWH if per is None else as_column(per) * TICKS_PER_KWH
    kwh = as_column(ticks) / divisor
    return kwh if digits is None else F.round(kwh, digits)


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def consumer_tier(
    daily_kwh: Column,
    high: float = HIGH_CONSUMER_THRESHOLD_KWH,
    medium: float = MEDIUM_CONSUMER_THRESHOLD_KWH,
) -> Column:
    """Assign a consumer tier to an unrounded daily average using fixed thresholds."""
    return (
        F.when(daily_kwh > high, "High Consumer")
        .when(daily_kwh >= medium, "Medium Consumer")
        .otherwise("Low Consumer")
    )


def tercile_tier(
    daily_kwh: Column, lower_cutoff: Column, upper_cutoff: Column
) -> Column:
    """Assign a tercile tier to a daily average. A value equal to a cutoff gets the higher tier."""
    low, medium, high = TERCILE_TIERS
    return (
        F.when(daily_kwh < lower_cutoff, low)
        .when(daily_kwh < upper_cutoff, medium)
        .otherwise(high)
    )
