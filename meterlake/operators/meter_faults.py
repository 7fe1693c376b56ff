"""Detect faulty or bypassed meters from their time series of readings."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import (
    HOURS_PER_DAY,
    SLOT_SECONDS,
    SLOTS_PER_DAY,
    seconds_between,
    slot_of_day,
)
from meterlake.functions.energy import KWH_DIGITS, TICKS_PER_KWH, to_kwh, to_ticks
from meterlake.functions.totals import count_readings
from meterlake.operators.anomalies import MIN_EXCESS_KWH, MIN_STD_KWH, WARNING_Z
from meterlake.operators.lookup import Lookup
from meterlake.operators.versions import READING_PRECEDENCE, get_latest_readings
from meterlake.session import get_core_count
from meterlake.sources.scratch import materialize

STUCK_READINGS = 12
RECENT_DAYS = 7
EARLIER_DAYS = 28
MIN_EARLIER_DAYS = 7
DROP_SHARE = 0.5
SILENT_HOURS = 48
DEPARTED_AFTER_DAYS = 30
# Skew threshold: a household-day with more readings than this is not sent to a single task.
FLOOD_READINGS = 500_000
# Target number of readings per sort task (about 200 MB).
READINGS_PER_SORT = 1_000_000
_TOLERANCE_KWH = 1e-9


def detect_abnormal_swings(
    readings: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Return half-hour increases and decreases that are z-score outliers for their household.

    A single pass keeps each large change and aggregates the small ones per household. Pass
    precomputed daily totals of the readings as ``days`` to avoid two counting scans.
    """
    change = F.col("change")
    is_large = F.abs(change) > MIN_EXCESS_KWH * TICKS_PER_KWH
    swing = F.when(
        is_large, F.struct("reading_datetime", "previous_kwh", "kwh", change)
    )
    partial_aggregates = materialize(
        _compute_half_hour_deltas(readings, days)
        .groupBy("lcl_id", swing.alias("swing"))
        .agg(
            F.count("*").alias("n"),
            F.sum(change).alias("total"),
            F.sum(change * change).alias("squares"),
        )
    )
    n = F.sum("n")
    total = F.sum("total")
    sum_squares = F.sum("squares")
    household_stats = partial_aggregates.groupBy("lcl_id").agg(
        (total / n).alias("mean"),
        (F.sqrt(F.greatest(n * sum_squares - total * total, F.lit(0.0))) / n).alias(
            "std"
        ),
        F.count("swing").alias("swings"),
    )
    baselines = household_stats.filter(F.col("std") > MIN_STD_KWH * TICKS_PER_KWH)
    return (
        Lookup.of(baselines, ["lcl_id"], weight="swings")
        .attach(
            partial_aggregates.filter("swing IS NOT NULL").select("lcl_id", "swing.*")
        )
        .select(
            "lcl_id",
            "reading_datetime",
            "previous_kwh",
            "kwh",
            to_kwh(change).alias("change_kwh"),
            ((change - F.col("mean")) / F.col("std")).alias("z_score"),
        )
        .filter(F.abs("z_score") >= WARNING_Z)
    )


def _compute_half_hour_deltas(
    readings: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Compute the ``change`` in ticks between deduplicated readings exactly 30 minutes apart.

    Readings are shuffled once by household-day and sorted within partitions. The same sort serves
    both to keep the latest version and to find the previous reading. Each day's last slot is also
    copied to the start of the next day. The partition count scales with the number of readings, so
    each sort fits in memory.
    """
    count_source = readings if days is None else days
    (reading_count,) = count_source.agg(count_readings(count_source)).first()
    num_partitions = max(
        get_core_count(readings.sparkSession),
        math.ceil(reading_count / READINGS_PER_SORT),
    )
    reading_slot = slot_of_day("reading_datetime")
    slot = F.col("slot")
    is_last_slot = reading_slot == SLOTS_PER_DAY - 1
    slots = F.when(is_last_slot, F.array(reading_slot, F.lit(-1))).otherwise(
        F.array(reading_slot)
    )
    # Readings share an origin only if they are on the same day and a multiple of 30 minutes apart.
    slot_offset = (slot * SLOT_SECONDS).cast("interval second")
    window = Window.partitionBy("origin", "lcl_id").orderBy(slot, *READING_PRECEDENCE)
    previous_kwh = F.when(
        F.lag(slot).over(window) == slot - 1, F.lag("kwh").over(window)
    )
    return (
        _deduplicate_skewed_days(
            readings.select("lcl_id", "reading_datetime", *READING_PRECEDENCE), days
        )
        .withColumn("slot", F.explode(slots))
        .withColumn("origin", F.col("reading_datetime") - slot_offset)
        .drop("reading_datetime")
        .repartition(num_partitions, "origin", "lcl_id")
        .withColumn("is_outdated", slot.eqNullSafe(F.lead(slot).over(window)))
        .filter("NOT is_outdated")
        .select(
            (F.col("origin") + slot_offset).alias("reading_datetime"),
            "lcl_id",
            "kwh",
            previous_kwh.alias("previous_kwh"),
        )
        .withColumn("change", to_ticks("kwh") - to_ticks("previous_kwh"))
        .filter("change IS NOT NULL")
    )


def _deduplicate_skewed_days(readings: DataFrame, days: DataFrame | None) -> DataFrame:
    """Deduplicate the readings of skewed household-days, leaving all other readings unchanged."""
    day_keys = ["lcl_id", "reading_date"]
    dated = readings.withColumn("reading_date", F.to_date("reading_datetime"))
    if days is None:
        days = dated.groupBy(day_keys).agg(F.count("*").alias("reading_count"))
    skewed_keys = materialize(
        days.filter(F.col("reading_count") > FLOOD_READINGS).select(day_keys)
    )
    if skewed_keys.isEmpty():
        return readings
    unskewed, skewed = (
        dated.join(F.broadcast(skewed_keys), day_keys, how) for how in ("anti", "semi")
    )
    return unskewed.drop("reading_date").unionByName(get_latest_readings(skewed))


def detect_stuck_runs(
    readings: DataFrame, min_readings: int = STUCK_READINGS
) -> DataFrame:
    """Return runs of at least ``min_readings`` consecutive equal readings, ignoring time gaps.

    Runs are first found within each household-day. Only segments that are long enough or touch a
    day boundary are then merged across days.
    """
    if min_readings < 2:
        raise ValueError("A run takes at least 2 readings")
    segments = _find_intraday_runs(get_latest_readings(readings)).filter(
        F.col("opens_day")
        | F.col("closes_day")
        | (F.col("reading_count") >= min_readings)
    )
    window = Window.partitionBy("lcl_id").orderBy("run_start")
    continues_run = F.col("opens_day") & F.col("kwh").eqNullSafe(
        F.lag("kwh").over(window)
    )
    return (
        segments.withColumn("starts_run", ~continues_run)
        .withColumn("run", F.count_if("starts_run").over(window))
        .groupBy("lcl_id", "run", "kwh")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("reading_count").alias("reading_count"),
        )
        .filter(F.col("reading_count") >= min_readings)
        .select("lcl_id", "run_start", "run_end", "kwh", "reading_count")
    )


def _find_intraday_runs(readings: DataFrame) -> DataFrame:
    """Find runs of equal readings per day, keeping single readings only at day boundaries."""
    window = Window.partitionBy("reading_date", "lcl_id").orderBy("reading_datetime")
    kwh = F.col("kwh")
    previous_kwh = F.col("before")
    next_kwh = F.col("after")
    return (
        readings.withColumn("reading_date", F.to_date("reading_datetime"))
        .withColumns(
            {"before": F.lag(kwh).over(window), "after": F.lead(kwh).over(window)}
        )
        .filter(
            previous_kwh.isNull()
            | next_kwh.isNull()
            | (previous_kwh == kwh)
            | (next_kwh == kwh)
        )
        .withColumn("piece", F.count_if(previous_kwh != kwh).over(window))
        .groupBy("reading_date", "lcl_id", "piece", "kwh")
        .agg(
            F.min("reading_datetime").alias("run_start"),
            F.max("reading_datetime").alias("run_end"),
            F.count("*").alias("reading_count"),
            F.bool_or(previous_kwh.isNull()).alias("opens_day"),
            F.bool_or(next_kwh.isNull()).alias("closes_day"),
        )
    )


def detect_sustained_drops(
    household_days: DataFrame, threshold_ratio: float = DROP_SHARE
) -> DataFrame:
    """Return the dates that end a full week of unusually low consumption for a household.

    A week is flagged if its daily average is below ``threshold_ratio`` times that of the
    preceding four weeks.
    """
    date_window = Window.partitionBy("lcl_id").orderBy(F.unix_date("reading_date"))
    recent_window = date_window.rangeBetween(1 - RECENT_DAYS, 0)
    baseline_window = date_window.rangeBetween(
        1 - RECENT_DAYS - EARLIER_DAYS, -RECENT_DAYS
    )
    return (
        household_days.select(
            "lcl_id",
            "reading_date",
            to_kwh(F.avg("ticks").over(recent_window)).alias("recent_avg_kwh"),
            to_kwh(F.avg("ticks").over(baseline_window)).alias("earlier_avg_kwh"),
            F.count("*").over(baseline_window).cast("int").alias("earlier_days"),
            F.count("*").over(recent_window).alias("recent_days"),
        )
        .filter(
            (F.col("recent_days") == RECENT_DAYS)
            & (F.col("earlier_days") >= MIN_EARLIER_DAYS)
        )
        .filter(
            threshold_ratio * F.col("earlier_avg_kwh") - F.col("recent_avg_kwh")
            > _TOLERANCE_KWH
        )
        .drop("recent_days")
    )


def detect_silent_meters(
    readings: DataFrame,
    as_of: datetime | None = None,
    min_hours: int = SILENT_HOURS,
    departed_after_days: int = DEPARTED_AFTER_DAYS,
) -> DataFrame:
    """Return households whose last reading is at least ``min_hours`` before ``as_of``.

    Gap detection misses these meters because it needs a subsequent reading. Reading times are
    capped at ingestion time, so future-dated readings cannot distort the result; ``as_of`` defaults
    to the latest capped time. ``status`` is ``silent``, or ``departed`` after
    ``departed_after_days``. For a silent meter, ``unmetered_kwh`` estimates consumption since the
    last reading from its daily average.
    """
    household_days = readings.groupBy("lcl_id", F.to_date("reading_datetime")).agg(
        F.max(F.least("reading_datetime", "ingested_at")).alias("last_reading"),
        F.sum(to_ticks("kwh")).alias("ticks"),
    )
    household_stats = materialize(
        household_days.groupBy("lcl_id").agg(
            F.max("last_reading").alias("last_reading"),
            to_kwh(F.sum("ticks"), per=F.count("*"), digits=KWH_DIGITS).alias(
                "avg_daily_kwh"
            ),
        )
    )
    latest_reading_time = household_stats.agg(F.max("last_reading")).scalar()
    reference_time = (
        F.lit(str(as_of)).cast("timestamp_ntz") if as_of else latest_reading_time
    )
    silent_hours = F.col("silent_hours")
    is_departed = silent_hours > departed_after_days * HOURS_PER_DAY
    unmetered_kwh = F.when(
        ~is_departed, F.col("avg_daily_kwh") * silent_hours / HOURS_PER_DAY
    )
    return (
        household_stats.withColumn(
            "silent_hours", seconds_between("last_reading", reference_time) / 3600
        )
        .filter(silent_hours >= min_hours)
        .withColumn("status", F.when(is_departed, "departed").otherwise("silent"))
        .withColumn("unmetered_kwh", unmetered_kwh)
    )
