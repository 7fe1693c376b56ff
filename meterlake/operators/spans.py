"""Merge a household's overlapping or nearby time spans (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import clock_hour, seconds_between

_MAX_INTRA_HOUR_GAP_SECONDS = 3599


def to_spans(readings: DataFrame) -> DataFrame:
    """Convert each reading to a zero-length span with a ``reading_count`` of 1."""
    time = F.col("reading_datetime")
    return readings.withColumns(
        {"span_start": time, "span_end": time, "reading_count": F.lit(1)}
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    agg_funcs: dict[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge the spans of each key that overlap or are at most ``max_gap_seconds`` apart.

    ``agg_funcs`` maps other columns to aggregate functions, such as ``{"ticks": F.sum}``. The result
    has the same structure as the input, so it can be merged again with spans that arrive later.

    Spans that start in the same clock hour are pre-aggregated, so the window processes at most 24
    rows per key and day, regardless of reporting frequency.
    """
    if max_gap_seconds < _MAX_INTRA_HOUR_GAP_SECONDS:
        raise ValueError(
            f"The gap must be at least {_MAX_INTRA_HOUR_GAP_SECONDS} seconds"
        )
    aggs = [
        F.min("span_start").alias("span_start"),
        F.max("span_end").alias("span_end"),
        *[func(name).alias(name) for name, func in agg_funcs.items()],
    ]
    span_window = Window.partitionBy(*keys).orderBy("span_start")
    prev_max_end = F.max("span_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, clock_hour("span_start").alias("_hour"))
        .agg(*aggs)
        .withColumn(
            "_apart", seconds_between(prev_max_end, "span_start") > max_gap_seconds
        )
        .withColumn("_number", F.count_if("_apart").over(span_window))
        .groupBy(*keys, "_number")
        .agg(*aggs)
        .drop("_number")
    )
