"""Gap detection, completeness metrics and imputation for half-hourly readings.

Each household-day is reduced to a 48-bit mask before any shuffle, regardless of its reading count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import calendar, set_bit_positions
from meterlake.functions.calendar import SLOT_SECONDS, SLOTS_PER_DAY
from meterlake.functions.curves import total
from meterlake.functions.energy import to_kwh, to_ticks
from meterlake.functions.totals import is_daily_aggregate

MIN_REGULAR_SLOTS = 24
MAX_OUTAGE_DAYS = 14
_FULL_DAY_MASK = 2**SLOTS_PER_DAY - 1


def filled_slots(readings: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Aggregate readings into totals and slot bitmasks per ``keys``, household and date.

    ``slots`` has a bit set for each half hour with a reading. ``punctual`` includes only readings
    exactly at the start of a half hour. Keyword arguments add further aggregates.
    """
    timestamp = F.col("reading_datetime")
    return (
        readings.withColumn("slot", calendar.slot_of_day(timestamp))
        .withColumn(
            "on_time", (F.minute(timestamp) % 30 == 0) & (F.second(timestamp) == 0)
        )
        .groupBy(*keys, "lcl_id", F.to_date(timestamp).alias("reading_date"))
        .agg(
            F.expr("bit_or(shiftleft(1L, slot)) AS slots"),
            F.expr("bit_or(shiftleft(bigint(on_time), slot)) AS punctual"),
            F.sum(to_ticks("kwh")).alias("ticks"),
            F.count("*").alias("reading_count"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )


def day_totals(readings: DataFrame) -> DataFrame:
    """Return ``slots``, ``ticks`` and ``reading_count`` per household and date.

    ``reading_datetime`` is set to midnight and ``ingested_at`` to the group's latest ingestion time.
    """
    household_days = filled_slots(readings, ingested_at=F.max("ingested_at")).drop(
        "punctual"
    )
    return household_days.withColumn(
        "reading_datetime", F.col("reading_date").cast("timestamp_ntz")
    )


def find_missing_intervals(readings: DataFrame) -> DataFrame:
    """Return each run of consecutive missing slots between a household's first and last reading.

    Accepts individual readings or the output of :func:`day_totals`.
    """
    household_days = (
        readings if is_daily_aggregate(readings) else filled_slots(readings)
    )
    slots = F.col("slots")
    # Bit transitions alternately mark the start and the end of a run of filled slots.
    edges = F.when(slots == _FULL_DAY_MASK, F.lit([0, SLOTS_PER_DAY])).otherwise(
        set_bit_positions(slots.bitwiseXOR(F.shiftleft(slots, 1)), SLOTS_PER_DAY + 1)
    )
    transitions = household_days.select(
        "lcl_id", "reading_date", F.posexplode(edges).alias("edge", "slot")
    ).withColumn(
        "time",
        calendar.timestamp_from_date("reading_date", F.col("slot") * SLOT_SECONDS),
    )
    household_window = Window.partitionBy("lcl_id").orderBy("reading_date", "slot")
    missing_count = calendar.seconds_between("time", "gap_end") / SLOT_SECONDS
    return (
        transitions.withColumn("gap_end", F.lead("time").over(household_window))
        .filter((F.col("edge") % 2 == 1) & (F.col("gap_end") > F.col("time")))
        .select(
            "lcl_id",
            F.col("time").alias("gap_start"),
            "gap_end",
            missing_count.cast("bigint").alias("missing_slots"),
        )
    )


def completeness_by_day(readings: DataFrame) -> DataFrame:
    """Compare filled slots with those expected from active households on each calendar date.

    A household is active from its first to its last reading date. Active households are counted
    with a running total of arrivals minus departures.
    """
    date = F.col("reading_date")
    filled_count = F.bit_count("slots")
    household_window = Window.partitionBy("lcl_id").orderBy(date)
    daily_counts = (
        filled_slots(readings)
        .withColumn("arrives", F.lag(date).over(household_window).isNull())
        .withColumn("leaves", F.lead(date).over(household_window).isNull())
        .groupBy(date)
        .agg(
            F.count("*").alias("reporting_households"),
            F.count_if(filled_count == SLOTS_PER_DAY).alias("complete_households"),
            F.sum(filled_count).alias("filled_slots"),
            F.count_if("arrives").alias("arrivals"),
            F.count_if("leaves").alias("departures"),
        )
    )
    # One row per date from here on. Expand each to cover the following dates without readings.
    date_window = Window.orderBy(date)
    date_spine = daily_counts.select(
        "*",
        F.sum(F.col("arrivals") - F.col("departures"))
        .over(date_window)
        .alias("staying"),
        F.coalesce(F.date_sub(F.lead(date).over(date_window), 1), date).alias(
            "silent_until"
        ),
    ).withColumn("day", F.explode(F.sequence(date, "silent_until")))
    departures, *counts = (
        F.when(F.col("day") == date, F.col(name)).otherwise(0).alias(name)
        for name in (
            "departures",
            "reporting_households",
            "complete_households",
            "filled_slots",
        )
    )
    return date_spine.select(
        F.col("day").alias("reading_date"),
        (F.col("staying") + departures).alias("expected_households"),
        *counts,
    ).withColumn(
        "completeness",
        F.try_divide("filled_slots", SLOTS_PER_DAY * F.col("expected_households")),
    )


def demand_with_gaps_filled(
    readings: DataFrame,
    min_regular_slots: int = MIN_REGULAR_SLOTS,
    max_outage_days: int = MAX_OUTAGE_DAYS,
) -> DataFrame:
    """Return daily metered demand plus imputed demand for the missing slots of active meters.

    A meter's day is regular if at least ``min_regular_slots`` slots have a reading exactly at the
    slot start. An active period is a run of regular days with at most ``max_outage_days`` between
    them, from its first reading to its last. Missing slots in that period are imputed with the
    household's mean for the slot, or its overall mean if the slot has never had a reading.

    Nothing is imputed outside active periods, which excludes isolated or misdated readings and ids
    shared by many meters. Slots missing on those dates are counted in ``unestimated_slots``.
    """
    date = F.col("reading_date")
    day = F.col("day")
    slots = F.col("slots")
    household_window = Window.partitionBy("lcl_id").orderBy(date)
    regular_date = F.when(F.bit_count("punctual") >= min_regular_slots, date)
    prev_regular = F.max(regular_date).over(
        household_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    reverse_window = Window.partitionBy("lcl_id").orderBy(date.desc())
    next_regular = F.min(regular_date).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def is_within_outage_limit(start: Column, end: Column) -> Column:
        return F.coalesce(F.datediff(end, start) <= max_outage_days + 1, F.lit(False))

    filled = set_bit_positions(slots, SLOTS_PER_DAY)
    first_slot = F.when(F.col("from_before"), 0).when(
        regular_date.isNotNull(), F.array_min(filled)
    )
    last_slot = F.when(F.col("onward"), SLOTS_PER_DAY).when(
        regular_date.isNotNull(), F.array_max(filled)
    )
    gaps = F.filter(
        set_bit_positions(_FULL_DAY_MASK - slots, SLOTS_PER_DAY),
        lambda slot: slot.between(F.col("first_owed"), F.col("last_owed")),
    )
    end_date = F.when(
        F.col("onward"), F.date_sub(F.lead(date).over(household_window), 1)
    ).otherwise(date)
    household_days = (
        filled_slots(readings)
        .withColumn(
            "from_before",
            is_within_outage_limit(
                prev_regular, F.coalesce(regular_date, next_regular)
            ),
        )
        .withColumn(
            "onward",
            is_within_outage_limit(
                F.coalesce(regular_date, prev_regular), next_regular
            ),
        )
        .withColumns(
            {"first_owed": first_slot, "last_owed": last_slot, "until": end_date}
        )
        # Expand each row to cover the following dates without readings in its active period.
        .withColumn("day", F.explode(F.sequence(date, "until")))
        .withColumn("slots", F.when(day == date, slots).otherwise(0))
        .withColumn("ticks", F.when(day == date, F.col("ticks")).otherwise(0))
        .withColumn("gaps", F.when(slots == _FULL_DAY_MASK, F.array()).otherwise(gaps))
    )
    imputed_kwh = F.transform(
        "gaps",
        lambda slot: F.coalesce(F.try_element_at("slot_means", slot), "overall_mean"),
    )
    return (
        household_days.join(_mean_usage_profiles(readings), "lcl_id")
        .groupBy(day.alias("reading_date"))
        .agg(
            to_kwh(F.sum("ticks")).alias("metered_kwh"),
            F.sum(F.size("gaps")).alias("missing_slots"),
            F.sum(total(imputed_kwh)).alias("estimated_kwh"),
            F.sum(SLOTS_PER_DAY - F.bit_count(slots) - F.size("gaps")).alias(
                "unestimated_slots"
            ),
        )
        .withColumn("filled_kwh", F.col("metered_kwh") + F.col("estimated_kwh"))
    )


def _mean_usage_profiles(readings: DataFrame) -> DataFrame:
    """Return each household's mean reading, both overall and for each slot with readings."""
    slot_totals = readings.groupBy(
        "lcl_id", calendar.slot_of_day("reading_datetime").alias("slot")
    ).agg(F.sum(to_ticks("kwh")).alias("ticks"), F.count("*").alias("n"))
    slot_means = F.collect_list(F.struct("slot", to_kwh("ticks", per="n")))
    return slot_totals.groupBy("lcl_id").agg(
        F.map_from_entries(slot_means).alias("slot_means"),
        to_kwh(F.sum("ticks"), per=F.sum("n")).alias("overall_mean"),
    )
