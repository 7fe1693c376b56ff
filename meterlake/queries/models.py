"""Models trained on the readings. These have no SQL equivalent and are tested on held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.calendar import timestamp_from_date
from meterlake.operators import unusual_days
from meterlake.plans import next_day, training
from meterlake.sources.inputs import READINGS
from meterlake.sources.tables import NEXT_DAY_FORECASTS
from meterlake.sources.warehouse import Warehouse


def boosted_household_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead demand predictions for each household's last 30 days.

    A single boosted tree model, trained on earlier dates, serves all households. ``previous_kwh``
    is the naive baseline forecast.
    """
    readings_df = READINGS.read(spark, data_dir)
    return training.train_household_demand(readings_df, Warehouse.scratch(spark)).tested


def boosted_forecast_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the demand model, then publish next-day forecasts from the saved model.

    Forecasts cover households that reported in the last week and include that week's mean.
    """
    warehouse = Warehouse.scratch(spark)
    readings_df = READINGS.read(spark, data_dir)
    model_dir = next_day.default_model_dir(warehouse)
    last_date = next_day.latest_date(readings_df)
    next_day.train_model(readings_df, model_dir, last_date)
    next_day.publish_forecasts(readings_df, warehouse, model_dir, last_date)
    return warehouse.read(NEXT_DAY_FORECASTS).drop("generated_at")


def boosted_grid_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead predictions of hourly load per meter for the last 30 days.

    Uses the mean per meter so that households joining or leaving do not look like demand changes.
    """
    result = training.train_grid_load(
        READINGS.read(spark, data_dir), Warehouse.scratch(spark)
    )
    reading_hour = timestamp_from_date("reading_date", F.col("hour") * 3600).alias(
        "reading_hour"
    )
    return result.tested.select(
        reading_hour, "actual_kwh", "previous_kwh", "predicted_kwh"
    )


def load_shape_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster households into five segments by daily load shape.

    Segments are independent of total consumption, so offers can target night storage, daytime use
    and evening peaks separately.
    """
    segments_df = training.build_segments(
        READINGS.read(spark, data_dir), Warehouse.scratch(spark)
    )
    return segments_df.select(
        "lcl_id", F.array_max("shape").alias("peak_share"), "segment", "distance"
    )


def learned_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each household-day by how far its load curve deviates from learned normal variation.

    Detects possible theft or faults even when no individual reading spikes. ``pattern`` describes
    the type of anomaly.
    """
    return unusual_days.score_days(READINGS.read(spark, data_dir))
