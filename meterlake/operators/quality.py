"""Data quality checks: raw table profiling, delivery metrics and summary table reconciliation."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import calendar
from meterlake.functions.energy import to_kwh, to_ticks
from meterlake.functions.totals import count_readings
from meterlake.operators.versions import get_latest_readings

LATE_AFTER_SECONDS = 86_400


def summarise_delivery_by_month(
    readings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Summarise duplicate rows, the kWh they add, and late-arriving rows by month."""
    ingestion_lag = calendar.seconds_between("reading_datetime", "ingested_at")
    deduplicated = get_latest_readings(
        readings.withColumn("lag", ingestion_lag),
        copies=F.count("*"),
        ticks=F.sum(to_ticks("kwh")),
        conflicting=F.min("kwh") < F.max("kwh"),
        late=F.count_if(F.col("lag") > late_after_seconds),
    )
    return deduplicated.groupBy(
        calendar.year_month("reading_datetime").alias("year_month")
    ).agg(
        F.sum("copies").alias("reading_count"),
        F.sum(F.col("copies") - 1).alias("extra_rows"),
        to_kwh(F.sum(F.col("ticks") - to_ticks("kwh"))).alias("extra_kwh"),
        F.count_if("conflicting").alias("conflicting_keys"),
        F.sum("late").alias("late_rows"),
        # Deduplication keeps the last ingested row, which has the maximum lag for its key.
        F.max(ingestion_lag).alias("max_lag_seconds"),
    )


def profile_readings_by_month(readings: DataFrame) -> DataFrame:
    """Return counts, total consumption and time ranges of the readings for each month."""
    return readings.groupBy(
        calendar.year_month("reading_datetime").alias("year_month")
    ).agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("lcl_id").alias("household_count"),
        to_kwh(F.sum(to_ticks("kwh"))).alias("total_kwh"),
        F.min("reading_datetime").alias("first_reading"),
        F.max("reading_datetime").alias("last_reading"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def profile_readings_by_household_month(readings: DataFrame) -> DataFrame:
    """Return counts, total consumption and time ranges for each household and month."""
    year_month = calendar.year_month("reading_datetime").alias("year_month")
    return readings.groupBy("lcl_id", year_month).agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("reading_datetime").alias("distinct_times"),
        to_kwh(F.sum(to_ticks("kwh"))).alias("total_kwh"),
        F.min("reading_datetime").alias("first_reading"),
        F.max("reading_datetime").alias("last_reading"),
    )


def reconcile_layers(readings: DataFrame, layers: dict[str, DataFrame]) -> DataFrame:
    """Reconcile each named summary table against the raw readings by month."""
    year_month = (F.col("year") * 100 + F.col("month")).alias("year_month")
    layer_dfs = [
        summary.select(
            F.lit(name).alias("layer"), year_month, "reading_count", "total_kwh"
        )
        for name, summary in layers.items()
    ]
    layer_totals = (
        reduce(DataFrame.unionByName, layer_dfs)
        .groupBy("layer", "year_month")
        .agg(
            F.count("*").alias("layer_rows"),
            F.sum("reading_count").alias("layer_readings"),
            to_kwh(F.sum(to_ticks("total_kwh"))).alias("layer_kwh"),
        )
    )
    raw_totals = profile_readings_by_month(readings).select(
        F.explode(F.lit(list(layers))).alias("layer"),
        "year_month",
        F.col("reading_count").alias("raw_readings"),
        F.col("total_kwh").alias("raw_kwh"),
    )
    return (
        layer_totals.join(raw_totals, ["layer", "year_month"], "right")
        .fillna(0, ["layer_rows", "layer_readings", "layer_kwh"])
        .withColumn("in_parity", F.col("layer_readings") == F.col("raw_readings"))
    )


def daily_parity(readings: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare raw, hourly and daily reading counts for every date present in any input.

    ``readings`` may hold individual readings or their daily totals.
    """

    def count_by_date(
        df: DataFrame, time_col: str, count_expr: Column, output_col: str
    ) -> DataFrame:
        return df.groupBy(F.to_date(time_col).alias("reading_date")).agg(
            count_expr.alias(output_col)
        )

    summary_count = F.sum("reading_count")
    raw_count = F.col("raw_count")
    return (
        count_by_date(
            readings, "reading_datetime", count_readings(readings), "raw_count"
        )
        .join(
            count_by_date(hourly, "reading_hour", summary_count, "hourly_count"),
            "reading_date",
            "full",
        )
        .join(
            count_by_date(daily, "reading_date", summary_count, "daily_count"),
            "reading_date",
            "full",
        )
        .fillna(0)
        .withColumn(
            "in_parity",
            (raw_count == F.col("hourly_count")) & (raw_count == F.col("daily_count")),
        )
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
