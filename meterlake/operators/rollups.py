"""Hourly, daily, monthly and household summaries of readings.

Summaries are built from *partial aggregates* that can be merged to any coarser grain. Each tracks
the hours and days it covers as bitmasks, so exact distinct counts of households and days shuffle
one row per household and day or month, instead of one per reading.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from meterlake.functions import calendar
from meterlake.functions.calendar import HOURS_PER_DAY, MAX_DAYS_PER_MONTH
from meterlake.functions.energy import (
    HIGH_CONSUMER_THRESHOLD_KWH,
    KWH_DIGITS,
    MEDIUM_CONSUMER_THRESHOLD_KWH,
    consumer_tier,
    to_kwh,
    to_ticks,
)
from meterlake.sources.scratch import materialize

_HOUR_KEY = ["reading_date", "hour"]
_HOUSEHOLD_MONTH_KEY = ["lcl_id", "month_start"]
_HOUSEHOLD_DAY_KEY = [*_HOUSEHOLD_MONTH_KEY, "reading_date"]
_MERGE_FUNCTIONS = {
    "ticks": "sum",
    "reading_count": "sum",
    "min_kwh": "min",
    "max_kwh": "max",
    "first_reading": "min",
    "last_reading": "max",
    "hour_mask": "bit_or",
    "day_mask": "bit_or",
}


def to_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Convert each reading to a partial aggregate. Spark prunes columns a query does not use."""
    return readings.withColumn("ticks", to_ticks("kwh")).selectExpr(
        "lcl_id",
        "trunc(to_date(reading_datetime), 'month') AS month_start",
        "to_date(reading_datetime) AS reading_date",
        "hour(reading_datetime) AS hour",
        "ticks",
        "1 AS reading_count",
        "kwh AS min_kwh",
        "kwh AS max_kwh",
        "reading_datetime AS first_reading",
        "reading_datetime AS last_reading",
        "shiftleft(1, hour(reading_datetime)) AS hour_mask",
        "shiftleft(1, day(reading_datetime) - 1) AS day_mask",
    )


def merge_partial_aggregates(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Merge each group's partial aggregates into one row. ``parts`` counts the rows merged."""
    aggs = [
        F.expr(f"{func}({metric}) AS {metric}")
        for metric, func in _MERGE_FUNCTIONS.items()
    ]
    return grouped.agg(*aggs, F.count("*").alias("parts"), *extra_aggs)


def household_days(readings: DataFrame) -> DataFrame:
    """Return one partial aggregate per ``lcl_id`` and ``reading_date``, with ``month_start``."""
    return merge_partial_aggregates(
        to_partial_aggregates(readings).groupBy(_HOUSEHOLD_DAY_KEY)
    )


def kwh_metric_columns(
    digits: int | None = KWH_DIGITS, mean_name: str = "avg_kwh"
) -> list[Column]:
    """Return an aggregate's total, mean, min and max kWh; unrounded if ``digits`` is None."""
    min_max_cols = [
        (F.col(name) if digits is None else F.round(name, digits)).alias(name)
        for name in ("min_kwh", "max_kwh")
    ]
    return [
        to_kwh("ticks", digits=digits).alias("total_kwh"),
        to_kwh("ticks", per="reading_count", digits=digits).alias(mean_name),
        *min_max_cols,
    ]


def summarise_months(
    household_months: DataFrame, digits: int | None = KWH_DIGITS
) -> DataFrame:
    """Compute monthly metrics. The daily average only counts dates that have readings."""
    month = F.month("month_start")
    total_kwh, *kwh_stats = kwh_metric_columns(digits)
    return merge_partial_aggregates(household_months.groupBy("month_start")).select(
        F.year("month_start").alias("year"),
        month.alias("month"),
        calendar.month_name(month).alias("month_name"),
        calendar.season(month).alias("season"),
        total_kwh,
        to_kwh("ticks", per=F.bit_count("day_mask"), digits=digits).alias(
            "avg_daily_kwh"
        ),
        *kwh_stats,
        "reading_count",
        F.col("parts").alias("household_count"),
    )


def summarise_households(
    household_months: DataFrame,
    digits: int | None = KWH_DIGITS,
    high_kwh: float = HIGH_CONSUMER_THRESHOLD_KWH,
    medium_kwh: float = MEDIUM_CONSUMER_THRESHOLD_KWH,
) -> DataFrame:
    """Compute lifetime metrics per household. The tier always uses the unrounded daily average."""
    lifetime_stats = household_months.groupBy("lcl_id").agg(
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
        F.sum(F.bit_count("day_mask")).cast("int").alias("days_active"),
        F.sum("ticks").alias("ticks"),
        F.min("min_kwh").alias("min_kwh"),
        F.max("max_kwh").alias("max_kwh"),
        F.sum("reading_count").alias("reading_count"),
    )
    total_kwh, avg_kwh, min_kwh, max_kwh = kwh_metric_columns(
        digits, mean_name="avg_kwh_per_reading"
    )
    return lifetime_stats.select(
        "lcl_id",
        "first_reading",
        "last_reading",
        "days_active",
        total_kwh,
        avg_kwh,
        to_kwh("ticks", per="days_active", digits=digits).alias("avg_daily_kwh"),
        min_kwh,
        max_kwh,
        "reading_count",
        consumer_tier(to_kwh("ticks", per="days_active"), high_kwh, medium_kwh).alias(
            "consumer_tier"
        ),
    )


@dataclass(frozen=True)
class Rollups:
    """The three small pre-aggregated tables from which every summary is derived.

    Attributes:
        hours: one partial aggregate per ``reading_date`` and ``hour``, across all households.
        attendance: one row per ``reading_date``, with a ``households`` array of counts by hour.
        household_months: one partial aggregate per ``lcl_id`` and ``month_start``.
    """

    hours: DataFrame
    attendance: DataFrame
    household_months: DataFrame

    @classmethod
    def of(cls, readings: DataFrame) -> "Rollups":
        """Build lazy rollups for a single summary, so only the ones it uses are computed."""
        partials = to_partial_aggregates(readings)
        daily_partials = merge_partial_aggregates(partials.groupBy(_HOUSEHOLD_DAY_KEY))
        return cls(
            merge_partial_aggregates(partials.groupBy(_HOUR_KEY)),
            daily_partials.groupBy("reading_date").agg(
                _count_households_by_bit("hour_mask", HOURS_PER_DAY)
            ),
            merge_partial_aggregates(partials.groupBy(_HOUSEHOLD_MONTH_KEY)),
        )

    @classmethod
    def shared(cls, readings: DataFrame) -> "Rollups":
        """Build the rollups in a single scan and checkpoint them for reuse by all summaries."""
        keys = ["hour", *_HOUSEHOLD_DAY_KEY]
        hours_and_days = merge_partial_aggregates(
            to_partial_aggregates(readings).groupingSets(
                [_HOUR_KEY, _HOUSEHOLD_DAY_KEY], *keys
            )
        )
        # Household-day rows have a null hour, so regrouping by hour merges them into one per date.
        merged = merge_partial_aggregates(
            hours_and_days.groupingSets([_HOUR_KEY, _HOUSEHOLD_MONTH_KEY], *keys),
            _count_households_by_bit("hour_mask", HOURS_PER_DAY),
        )
        is_date_grain = F.isnotnull("reading_date") & F.isnull("hour")
        checkpointed = materialize(
            merged.withColumn("households", F.when(is_date_grain, F.col("households")))
        )
        return cls(
            checkpointed.filter("hour IS NOT NULL").select(
                *_HOUR_KEY, *_MERGE_FUNCTIONS
            ),
            checkpointed.filter(is_date_grain).select("reading_date", "households"),
            checkpointed.filter("lcl_id IS NOT NULL").select(
                *_HOUSEHOLD_MONTH_KEY, *_MERGE_FUNCTIONS
            ),
        )

    def days(self) -> DataFrame:
        """Aggregate by date, with household count, peak hour (earliest on ties) and ``peak_ticks``."""
        daily_stats = self.hours.groupBy("reading_date").agg(
            F.sum("ticks").alias("ticks"),
            F.sum("reading_count").alias("reading_count"),
            F.min("min_kwh").alias("min_kwh"),
            F.max("max_kwh").alias("max_kwh"),
            F.max_by("hour", F.struct("ticks", -F.col("hour"))).alias("peak_hour"),
            F.max("ticks").alias("peak_ticks"),
        )
        household_counts = self.household_months.groupBy("month_start").agg(
            _count_households_by_bit("day_mask", MAX_DAYS_PER_MONTH)
        )
        return (
            daily_stats.withColumn("month_start", F.trunc("reading_date", "month"))
            .join(household_counts, "month_start", "left")
            .withColumn(
                "household_count", F.element_at("households", F.day("reading_date"))
            )
            .drop("households")
        )

    def hourly(self, digits: int | None = KWH_DIGITS) -> DataFrame:
        """Return one row per clock hour that has readings, with calendar columns."""
        return self.hours.join(self.attendance, "reading_date", "left").select(
            calendar.timestamp_from_date("reading_date", F.col("hour") * 3600).alias(
                "reading_hour"
            ),
            *_date_parts(),
            "hour",
            calendar.day_of_week("reading_date").alias("day_of_week"),
            calendar.is_weekend("reading_date").alias("is_weekend"),
            *kwh_metric_columns(digits),
            "reading_count",
            F.get("households", "hour").alias("household_count"),
        )

    def daily(self, digits: int | None = KWH_DIGITS) -> DataFrame:
        """Return one row per date that has readings, with calendar columns and the peak hour."""
        return self.days().select(
            "reading_date",
            *_date_parts(),
            calendar.day_of_week("reading_date").alias("day_of_week"),
            calendar.day_name("reading_date").alias("day_name"),
            calendar.is_weekend("reading_date").alias("is_weekend"),
            *kwh_metric_columns(digits),
            "reading_count",
            "household_count",
            "peak_hour",
        )

    def monthly(self, digits: int | None = KWH_DIGITS) -> DataFrame:
        """Return one row per month that has readings, with its season."""
        return summarise_months(self.household_months, digits)

    def households(self, digits: int | None = KWH_DIGITS) -> DataFrame:
        """Return one row per household, with its tier based on the default thresholds."""
        return summarise_households(self.household_months, digits)


def _date_parts() -> list[Column]:
    return [
        F.expr(f"{part}(reading_date) AS {part}") for part in ("year", "month", "day")
    ]


def _count_households_by_bit(mask_col: str, num_bits: int) -> Column:
    """Aggregate household rows into an array of counts, one for each bit of ``mask_col``.

    Summaries left-join the result on its only grouping key, so Spark can eliminate the join when
    the counts are unused.
    """
    counts = ", ".join(f"sum(bit_get({mask_col}, {bit}))" for bit in range(num_bits))
    return F.expr(f"array({counts}) AS households")
