"""Deduplicate records, keeping the latest version of each key.

The latest row is selected with an aggregate rather than a ranking window, so duplicates are
combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import year_month

READING_PRECEDENCE = ["ingested_at", "kwh"]
FORECAST_KEY = ["lcl_id", "forecast_date", "model_name"]
FORECAST_PRECEDENCE = [
    "generated_at",
    "forecast_kwh",
    "lower_bound",
    "upper_bound",
    "actual_kwh",
]
# The timestamp comes first for faster sorting: ids share a prefix, so they take longer to compare.
_READING_KEY = ["reading_datetime", "lcl_id"]
_MESSAGE_PRECEDENCE = ["sent_at", "topic_partition", "topic_offset", "kwh"]


def get_latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return each key with the ``precedence`` columns of the row that sorts highest by them.

    Nulls sort lowest, and all values come from that one row. Keyword arguments add aggregates over
    all of the key's rows.
    """
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*precedence)).alias("winner"), *extra_aggs)
        .select(*keys, "winner.*", *aggregates)
    )


def get_latest_readings(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the last ingested reading per household and timestamp; highest kWh breaks ties."""
    return get_latest_by_key(readings, _READING_KEY, READING_PRECEDENCE, **aggregates)


def compact_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, adding each key's row count and whether its kWh values conflict."""
    return get_latest_readings(
        readings, copies=F.count("*"), conflicting=F.min("kwh") < F.max("kwh")
    )


def get_latest_forecasts(
    runs: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the latest version per household, date and model across ``runs`` and ``existing``."""
    versions = runs.withColumn("versions", F.lit(1))
    if existing is not None:
        versions = versions.select(existing.columns).unionByName(existing)
    return get_latest_by_key(
        versions, FORECAST_KEY, FORECAST_PRECEDENCE, versions=F.sum("versions")
    )


def apply_corrections(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest corrections into the readings, giving one row per household and timestamp.

    ``action`` records the correction's effect on ``previous_kwh`` and is null for keys without one.
    Both inputs are unioned and aggregated together, which takes one shuffle where a join would take
    three. Grouping by ``year_month``, household and timestamp yields rows in storage order.
    """
    ingested = readings.select(*_READING_KEY, *READING_PRECEDENCE)
    updates = corrections.select(
        *_READING_KEY, F.struct(*_MESSAGE_PRECEDENCE).alias("sent")
    )
    is_ingested = F.col("sent").isNull()
    action = (
        F.when(F.col("sent").isNull(), None)
        .when(F.col("landed").isNull(), "inserted")
        .when(F.col("sent.kwh") == F.col("landed.kwh"), "unchanged")
        .otherwise("updated")
    )
    return (
        ingested.unionByName(updates, allowMissingColumns=True)
        .groupBy(
            year_month("reading_datetime").alias("year_month"),
            "lcl_id",
            "reading_datetime",
        )
        .agg(
            F.max(F.when(is_ingested, F.struct(*READING_PRECEDENCE))).alias("landed"),
            F.max("sent").alias("sent"),
            F.count_if(is_ingested).alias("copies"),
        )
        .select(
            "year_month",
            *_READING_KEY,
            F.coalesce("sent.kwh", "landed.kwh").alias("kwh"),
            F.col("landed.kwh").alias("previous_kwh"),
            action.alias("action"),
            "landed.ingested_at",
            "copies",
            "sent.sent_at",
            "sent.topic_partition",
            "sent.topic_offset",
        )
    )
