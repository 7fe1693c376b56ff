"""Jobs that train the household demand model and publish next-day forecasts from the saved model.

Functions that take ``readings`` accept either raw readings or their daily totals.
"""

import json
import logging
from datetime import date, datetime, timedelta, timezone

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.calendar import now
from meterlake.operators import boosting
from meterlake.operators.forecast import daily_demand
from meterlake.plans.incremental import filter_by_date_range
from meterlake.sources import files
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import NEXT_DAY_FORECASTS
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "Gradient-Boosted Trees"
RECENT_DAYS = 7
_METADATA_SUFFIX = ".json"


def default_model_dir(warehouse: Warehouse) -> str:
    """Return the warehouse's directory for next-day models."""
    return warehouse.folder("models", "next_day")


def latest_date(readings: DataFrame) -> date | None:
    """Return the latest reading date, ignoring dates after the latest ingestion as invalid."""
    dates = readings.groupBy(F.to_date("reading_datetime")).agg(
        F.to_date(F.max("ingested_at"))
    )
    ingestion_by_date = dict(dates.collect())
    last_ingestion_date = max(ingestion_by_date.values(), default=date.min)
    return max(
        (day for day in ingestion_by_date if day <= last_ingestion_date), default=None
    )


def train_model(
    readings: DataFrame,
    model_dir: str,
    last_date: date | None = None,
    settings: boosting.BoostingSettings = boosting.BoostingSettings(),
) -> dict:
    """Train on all households' daily totals through ``last_date`` (default: :func:`latest_date`).

    The model is saved as a new version under ``model_dir``. Its metadata, including the last date,
    is written last and returned; the model is only used for publishing once that file exists.
    """
    spark = readings.sparkSession
    last_date = last_date or latest_date(readings)
    daily_totals = daily_demand(
        filter_by_date_range(readings, date.min, last_date or date.min),
        ["lcl_id"],
        None,
    )
    examples = materialize(boosting.build_next_day_examples(daily_totals, "lcl_id"))
    model = boosting.train(examples, "lcl_id", settings)
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    if model:
        model.save(files.join_path(model_dir, version))
    else:
        log.warning("Nothing to learn from; forecasts will repeat the recent mean")
    metadata = {
        "model": model and version,
        "last_date": last_date and last_date.isoformat(),
    }
    files.write_text_atomic(
        spark,
        files.join_path(model_dir, version + _METADATA_SUFFIX),
        json.dumps(metadata),
    )
    return metadata


def publish_forecasts(
    readings: DataFrame,
    warehouse: Warehouse,
    model_dir: str,
    last_date: date | None = None,
) -> int:
    """Forecast the day after ``last_date`` for each household with readings in the trailing week.

    Uses the latest saved model without retraining. Upserts into the forecast table by household,
    date and model, and returns the number of forecasts written.
    """
    model = _load_model(warehouse.spark, model_dir)
    last_date = last_date or latest_date(readings)
    if last_date is None:
        return 0
    first_date = last_date - timedelta(days=boosting.HISTORY_DAYS - 1)
    daily_totals = materialize(
        daily_demand(
            filter_by_date_range(readings, first_date, last_date), ["lcl_id"], None
        )
    )
    recent_stats = (
        daily_totals.filter(
            F.col("reading_date") > last_date - timedelta(days=RECENT_DAYS)
        )
        .groupBy("lcl_id")
        .agg(F.count("*").alias("recent_days"), F.avg("kwh").alias("recent_kwh"))
    )
    # Households with no readings on the last date need a placeholder row to forecast from.
    placeholders = recent_stats.select("lcl_id", F.lit(last_date).alias("reading_date"))
    examples = boosting.build_next_day_examples(
        daily_totals.join(placeholders, placeholders.columns, "full"), "lcl_id"
    )
    predictions = boosting.predict(
        model, examples.filter(F.col("reading_date") > last_date)
    )
    forecast_columns = {
        "forecast_date": F.col("reading_date"),
        "forecast_kwh": F.col("predicted_kwh" if model else "recent_kwh"),
        "model_name": F.lit(MODEL_NAME),
        "generated_at": now(),
    }
    forecasts = predictions.join(recent_stats, "lcl_id").withColumns(forecast_columns)
    published_count = warehouse.upsert(NEXT_DAY_FORECASTS, forecasts)
    log.info("Published %d forecasts for the day after %s", published_count, last_date)
    return published_count


def _load_model(spark: SparkSession, model_dir: str) -> GBTRegressionModel | None:
    metadata_files = [
        name
        for name in files.list_names(spark, model_dir)
        if name.endswith(_METADATA_SUFFIX)
    ]
    if not metadata_files:
        raise FileNotFoundError(
            f"No model found at {model_dir}; train one before publishing"
        )
    name = json.loads(
        files.read_text(spark, files.join_path(model_dir, metadata_files[-1]))
    )["model"]
    return name and GBTRegressionModel.load(files.join_path(model_dir, name))
