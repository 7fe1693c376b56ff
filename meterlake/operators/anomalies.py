"""Detect readings far above a household's typical consumption for that hour of day.

A *baseline* is the mean and population standard deviation of a household's readings for one hour
of day. A reading is an anomaly if its baseline is not constant and it exceeds the mean by both a
fixed amount and several standard deviations. Low readings are never anomalies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import clock_hour
from meterlake.functions.energy import KWH_DIGITS, to_kwh, to_ticks
from meterlake.operators.lookup import Lookup
from meterlake.operators.ordering import get_top_n
from meterlake.operators.spans import to_spans, merge_spans

# Anomaly detection and severity thresholds.
MIN_STD_KWH = 0.01
MIN_EXCESS_KWH = 0.5
WARNING_Z = 3.0
HIGH_Z = 3.5
CRITICAL_Z = 5.0
DETECTION_METHOD = "Z-Score (Household-Hour Baseline)"

EPISODE_GAP_SECONDS = 3600
MIN_SURGE_SHARE = 0.2
MIN_SURGE_HOUSEHOLDS = 3
BASELINE_KEYS = ["lcl_id", "hour_of_day"]


def with_hour_of_day(readings: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, which forms the baseline join key together with the household id."""
    return readings.withColumn("hour_of_day", F.hour("reading_datetime"))


def severity(z_score: Column) -> Column:
    """Map an anomaly's unrounded z-score to a severity level."""
    return (
        F.when(z_score >= CRITICAL_Z, "Critical")
        .when(z_score >= HIGH_Z, "High")
        .otherwise("Warning")
    )


def anomaly_z_score(kwh: Column, mean: Column, std: Column) -> Column:
    """Return the z-score if the reading is anomalous, otherwise null."""
    z_score = F.try_divide(kwh - mean, std)
    return F.when(
        (std > MIN_STD_KWH) & (kwh > mean + MIN_EXCESS_KWH) & (z_score >= WARNING_Z),
        z_score,
    )


def could_be_anomalous() -> Column:
    """Return true for readings high enough to be anomalous, given that means are never negative.

    This predicate is pushed down to the Parquet scan, so most readings skip the baseline join.
    """
    return F.col("kwh") > MIN_EXCESS_KWH


def compute_hourly_baselines(readings: DataFrame) -> DataFrame:
    """Compute baselines per household and hour, excluding constant loads, which cannot be scored."""
    return (
        with_hour_of_day(readings)
        .groupBy(BASELINE_KEYS)
        .agg(
            to_kwh(F.sum(to_ticks("kwh")), per=F.count("*")).alias("avg_kwh"),
            F.stddev_pop("kwh").alias("std_kwh"),
            F.count("*").alias("reading_count"),
        )
        .filter(F.col("std_kwh") > MIN_STD_KWH)
    )


def build_baseline_lookup(
    baselines: DataFrame, *, may_broadcast: bool = True
) -> Lookup:
    """Build a scoring lookup from newly computed or stored baselines."""
    return Lookup.of(
        baselines, BASELINE_KEYS, weight="reading_count", may_broadcast=may_broadcast
    )


def with_z_score(readings: DataFrame, baselines: Lookup) -> DataFrame:
    """Left join batch or streaming readings to baselines and add ``z`` (null unless anomalous)."""
    joined = baselines.attach(with_hour_of_day(readings), "left").drop("reading_count")
    return joined.withColumn(
        "z", anomaly_z_score(F.col("kwh"), F.col("avg_kwh"), F.col("std_kwh"))
    )


def score(readings: DataFrame, baselines: Lookup) -> DataFrame:
    """Return anomalous readings with the anomaly table's columns plus ``z`` and ``excess_kwh``."""
    anomalies = with_z_score(readings.filter(could_be_anomalous()), baselines).filter(
        "z IS NOT NULL"
    )
    return anomalies.select(
        *readings.columns,
        F.round("avg_kwh", KWH_DIGITS).alias("expected_kwh"),
        F.round("std_kwh", KWH_DIGITS).alias("baseline_std"),
        F.round("z", 2).alias("z_score"),
        F.lit(DETECTION_METHOD).alias("anomaly_method"),
        severity(F.col("z")).alias("severity"),
        "z",
        (F.col("kwh") - F.col("avg_kwh")).alias("excess_kwh"),
    )


def detect_anomalies(readings: DataFrame) -> DataFrame:
    """Score readings against baselines computed from those same readings."""
    projected = readings.select("lcl_id", "reading_datetime", "kwh")
    return score(projected, build_baseline_lookup(compute_hourly_baselines(projected)))


def severity_counts() -> list[Column]:
    """Return aggregate expressions for the total, Critical and High anomaly counts."""
    return [
        F.count("*").alias("anomaly_count"),
        F.count_if(F.col("severity") == "Critical").alias("critical_count"),
        F.count_if(F.col("severity") == "High").alias("high_count"),
    ]


def with_daily_counts(days: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add total and Critical anomaly counts per ``reading_date``, defaulting to 0."""
    date = F.to_date("reading_datetime").alias("reading_date")
    counts = anomalies.groupBy(date).agg(*severity_counts()).drop("high_count")
    return days.join(counts, "reading_date", "left").fillna(
        0, ["anomaly_count", "critical_count"]
    )


def summarize_by_severity(anomalies: DataFrame) -> DataFrame:
    """Count anomalies and affected households per severity level."""
    counts = anomalies.groupBy("severity").agg(
        F.count("*").alias("anomaly_count"),
        F.count_distinct("lcl_id").alias("household_count"),
    )
    total_anomalies = F.sum("anomaly_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("anomaly_count") / total_anomalies)


def most_critical(anomalies: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` Critical readings by z-score."""
    critical = anomalies.filter(F.col("severity") == "Critical").select(
        "lcl_id", "reading_datetime", "kwh", "expected_kwh", "z_score"
    )
    return get_top_n(
        critical,
        [F.desc("z_score"), "lcl_id", "reading_datetime", F.desc("kwh")],
        limit,
    )


def summarize_by_household(anomalies: DataFrame, readings: DataFrame) -> DataFrame:
    """Return anomaly counts, time range, magnitude and reading count per affected household."""
    household_stats = anomalies.groupBy("lcl_id").agg(
        *severity_counts(),
        F.min("reading_datetime").alias("first_anomaly"),
        F.max("reading_datetime").alias("last_anomaly"),
        F.max("z").alias("max_z"),
        F.sum("excess_kwh").alias("excess_kwh"),
    )
    reading_counts = readings.groupBy("lcl_id").agg(F.count("*").alias("reading_count"))
    return reading_counts.join(household_stats, "lcl_id")


def group_into_episodes(
    anomalies: DataFrame, max_gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize each household's anomalies into episodes using ``max_gap_seconds``."""
    aggregations = {"reading_count": F.sum, "excess_kwh": F.sum, "z": F.max}
    return merge_spans(
        to_spans(anomalies), ["lcl_id"], max_gap_seconds, aggregations
    ).select(
        "lcl_id",
        F.col("span_start").alias("episode_start"),
        F.col("span_end").alias("episode_end"),
        F.col("reading_count").alias("anomaly_count"),
        "excess_kwh",
        F.col("z").alias("max_z"),
        severity(F.col("z")).alias("severity"),
    )


def detect_surges(
    anomalies: DataFrame,
    hourly: DataFrame,
    min_share: float = MIN_SURGE_SHARE,
    min_households: int = MIN_SURGE_HOUSEHOLDS,
) -> DataFrame:
    """Return the clock hours in which many of the reporting households have anomalies.

    A surge suggests a grid or weather event, so its anomalies do not require a meter inspection.
    """
    hourly_anomalies = anomalies.groupBy(
        clock_hour("reading_datetime").alias("reading_hour")
    ).agg(
        F.count_distinct("lcl_id").alias("surging_households"),
        F.sum("excess_kwh").alias("excess_kwh"),
    )
    return (
        hourly.select("reading_hour", "household_count")
        .join(
            hourly_anomalies.filter(F.col("surging_households") >= min_households),
            "reading_hour",
        )
        .withColumn("share", F.col("surging_households") / F.col("household_count"))
        .filter(F.col("share") >= min_share)
    )
