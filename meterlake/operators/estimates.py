"""Approximate aggregations that use mergeable sketches to avoid a sort or an exact distinct."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import calendar
from meterlake.functions.energy import tercile_tier
from meterlake.operators.households import TERCILES
from meterlake.sources.scratch import materialize, materialize_with_metrics

TRAILING_DAYS = (1, 7, 30)
LOAD_QUANTILES = {"p50_kwh": 0.5, "p95_kwh": 0.95, "p99_kwh": 0.99}
HEAVY_HITTER_SHARE = 0.01
# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_ERROR = 0.0005
# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def estimated_tercile_tiers(
    households: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Assign tiers to an unrounded household summary by approximate terciles (``q33``, ``q66``)."""
    averages = materialize(households.select("lcl_id", "avg_daily_kwh"))
    thresholds = averages.approxQuantile("avg_daily_kwh", TERCILES, rank_error) or (
        None,
        None,
    )
    lower, upper = (F.lit(threshold).cast("double") for threshold in thresholds)
    tier = tercile_tier(F.col("avg_daily_kwh"), lower, upper)
    return averages.withColumns({"q33": lower, "q66": upper, "consumer_tier": tier})


def active_households(
    readings: DataFrame, window_days: tuple[int, ...] = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct households over trailing windows ending on each date with readings.

    Builds one HyperLogLog sketch per date, then merges the sketches within each window.
    """
    # Hash the ids first because the sketch ignores empty strings.
    daily_sketches = readings.groupBy(F.to_date("reading_datetime").alias("day")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg(F.xxhash64("lcl_id"), SKETCH_BITS).alias("sketch"),
    )
    age_days = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < days, F.col("sketch")))
        ).alias(f"households_{days}d")
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", age_days).alias("reading_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("readings"))).alias("reading_count"),
            *estimates,
        )
        .filter("reading_count IS NOT NULL")
    )


def load_quantiles(readings: DataFrame, rank_error: float = RANK_ERROR) -> DataFrame:
    """Return approximate quantiles of half-hourly consumption per season and hour of day."""
    quantiles = F.percentile_approx(
        "kwh", list(LOAD_QUANTILES.values()), round(1 / rank_error)
    )
    return readings.groupBy(
        calendar.season(F.month("reading_datetime")).alias("season"),
        F.hour("reading_datetime").alias("hour"),
    ).agg(
        F.count("*").alias("reading_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(LOAD_QUANTILES)],
    )


def find_heavy_hitter_meters(
    readings: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the meter ids that account for at least ``min_share`` of all readings.

    The counts are exact. They are partially aggregated per task and merged in parallel, which
    scales better than frequent-item sketches that must all be merged in a single task.
    """
    counts = readings.groupBy("lcl_id").agg(F.count("*").alias("estimated_count"))
    counts, metrics = materialize_with_metrics(counts, total=F.sum("estimated_count"))
    return counts.withColumn(
        "total_readings", F.lit(metrics["total"]).cast("bigint")
    ).filter(F.col("estimated_count") / F.col("total_readings") >= min_share)
