"""Anomaly detection that is robust to large spikes: IQR fences and sigma clipping.

Both methods use a histogram per household and hour of day. Its size depends on the number of
distinct values a meter can report rather than the number of readings, so it stays small even for
a shared id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.anomalies import (
    BASELINE_KEYS,
    anomaly_z_score,
    could_be_anomalous,
    with_hour_of_day,
)
from meterlake.operators.lookup import Lookup

IQR_MULTIPLIER = 1.5
MAX_CLIPPING_PASSES = 5
_TOLERANCE_KWH = 1e-9
_READING_COLUMNS = ["lcl_id", "reading_datetime", "kwh"]


def detect_iqr_outliers(
    readings: DataFrame, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return readings above ``q3 + multiplier * (q3 - q1)``.

    Quartiles are computed exactly for each household and hour of day.
    """
    hourly = with_hour_of_day(readings.select(_READING_COLUMNS))
    cumulative_window = Window.partitionBy(BASELINE_KEYS).orderBy("kwh")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        hourly.groupBy(*BASELINE_KEYS, "kwh")
        .count()
        .select(
            "*",
            F.sum("count").over(cumulative_window).alias("so_far"),
            F.sum("count").over(full_window).alias("n"),
        )
    )
    fences = (
        histogram.groupBy(*BASELINE_KEYS, "n")
        .agg(
            _histogram_quantile(0.25).alias("q1"), _histogram_quantile(0.75).alias("q3")
        )
        .withColumn(
            "upper_fence", F.col("q3") + multiplier * (F.col("q3") - F.col("q1"))
        )
    )
    return (
        Lookup.of(fences, BASELINE_KEYS, weight="n")
        .attach(hourly)
        .filter(F.col("kwh") - F.col("upper_fence") > _TOLERANCE_KWH)
        .select(*_READING_COLUMNS, "q1", "q3", "upper_fence")
    )


def _histogram_quantile(probability: float) -> Column:
    """Aggregate a cumulative histogram to the value interpolated at ``probability * (n - 1)``."""
    position = probability * (F.col("n") - 1)
    low, high = (
        F.min(F.when(F.col("so_far") > round_fn(position), F.col("kwh")))
        for round_fn in (F.floor, F.ceil)
    )
    return low + (high - low) * (position - F.floor(position))


def detect_sigma_clipped_outliers(
    readings: DataFrame, num_passes: int = MAX_CLIPPING_PASSES
) -> DataFrame:
    """Apply the z-score rule iteratively, excluding already flagged readings from the baseline.

    Equal readings share a histogram bin and are flagged together; those too low to ever be flagged
    share a single bin. All passes run as window functions over the bins after one shuffle, so the
    readings are scanned twice regardless of ``num_passes``. Once a pass flags nothing, the result
    has converged.
    """
    hourly = with_hour_of_day(readings.select(_READING_COLUMNS))
    bins = hourly.groupBy(
        *BASELINE_KEYS, F.when(could_be_anomalous(), F.col("kwh")).alias("value")
    ).agg(
        F.count("*").alias("copies"),
        F.avg("kwh").alias("cell_mean"),
        F.var_pop("kwh").alias("cell_variance"),
        F.lit(None).alias("finding"),
    )
    for pass_number in range(1, num_passes + 1):
        bins = _apply_clipping_pass(bins, pass_number)
    flagged = bins.filter("finding IS NOT NULL").select(
        *BASELINE_KEYS, F.col("value").alias("kwh"), "copies", "finding.*"
    )
    return (
        Lookup.of(flagged, [*BASELINE_KEYS, "kwh"], weight="copies")
        .attach(hourly.filter(could_be_anomalous()))
        .select(*_READING_COLUMNS, "found_in_round", "expected_kwh", "z_score")
    )


def _apply_clipping_pass(bins: DataFrame, pass_number: int) -> DataFrame:
    window = Window.partitionBy(BASELINE_KEYS)
    weight = F.when(F.col("finding").isNull(), F.col("copies"))

    def compute_unflagged_mean(value: Column) -> Column:
        return F.sum(weight * value).over(window) / F.sum(weight).over(window)

    mean, std = F.col("mean"), F.col("std")
    squared_deviation = F.col("cell_variance") + (F.col("cell_mean") - mean) ** 2
    z_score = anomaly_z_score(F.col("value"), mean, std)
    finding = F.struct(
        F.lit(pass_number).alias("found_in_round"),
        mean.alias("expected_kwh"),
        z_score.alias("z_score"),
    )
    return (
        bins.withColumn("mean", compute_unflagged_mean(F.col("cell_mean")))
        .withColumn("std", F.sqrt(compute_unflagged_mean(squared_deviation)))
        .withColumn(
            "finding", F.coalesce("finding", F.when(z_score.isNotNull(), finding))
        )
    )
