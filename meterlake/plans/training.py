"""Jobs that train the ML models from scratch, save them and generate predictions."""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators import boosting, segments
from meterlake.operators.forecast import daily_demand
from meterlake.sources.scratch import materialize_with_metrics
from meterlake.sources.tables import SEGMENTS
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_DAYS = 30


@dataclass(frozen=True)
class TrainingResult:
    """The result of training a next-day model.

    Attributes:
        model_path: the path of the saved model, or None if there was no usable training data.
        tested: the predictions for the test period, with ``actual_kwh`` and ``previous_kwh``.
        tomorrow: the predictions for the day after the last date.
        errors: the test errors of the model and of the naive previous-day baseline.
    """

    model_path: str | None
    tested: DataFrame
    tomorrow: DataFrame
    errors: dict[str, float | None]


def train_household_demand(
    readings: DataFrame, warehouse: Warehouse, test_days: int = TEST_DAYS
) -> TrainingResult:
    """Train a model of each household's next-day total, holding out the last ``test_days``."""
    totals = daily_demand(readings, ["lcl_id"], digits=None)
    return _train(
        totals, "lcl_id", _generate_model_path(warehouse, "household_demand"), test_days
    )


def train_grid_load(
    readings: DataFrame, warehouse: Warehouse, test_days: int = TEST_DAYS
) -> TrainingResult:
    """Train a next-day model of mean reading per ``hour``, holding out the last ``test_days``."""
    totals = daily_demand(
        readings.withColumn("hour", F.hour("reading_datetime")), ["hour"], None
    )
    hourly_means = totals.withColumn("kwh", F.col("kwh") / F.col("reading_count"))
    return _train(
        hourly_means, "hour", _generate_model_path(warehouse, "grid_load"), test_days
    )


def _generate_model_path(warehouse: Warehouse, name: str) -> str:
    """Return a chronologically sortable model path, so earlier versions are kept for rollback."""
    return warehouse.folder(
        "models", name, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    )


def _train(
    daily_series: DataFrame, series_key: str, model_path: str, test_days: int
) -> TrainingResult:
    examples, metrics = materialize_with_metrics(
        boosting.build_next_day_examples(daily_series, series_key),
        tomorrow=F.max(F.unix_date("reading_date")),
    )
    days_before_forecast = (metrics["tomorrow"] or 0) - F.unix_date("reading_date")
    model = boosting.train(
        examples.filter(days_before_forecast > test_days), series_key
    )
    if model:
        model.save(model_path)
    else:
        log.warning("Nothing to learn from; predictions repeat the previous day")
    predictions = boosting.predict(model, examples).select(
        series_key, "reading_date", "actual_kwh", "previous_kwh", "predicted_kwh"
    )
    test_predictions = predictions.filter(
        days_before_forecast.between(1, test_days) & F.col("actual_kwh").isNotNull()
    )
    errors = boosting.errors(test_predictions).first().asDict()
    log.info("Test errors in kWh: %s", errors)
    return TrainingResult(
        model and model_path,
        test_predictions,
        predictions.filter(days_before_forecast == 0),
        errors,
    )


def build_segments(
    readings: DataFrame,
    warehouse: Warehouse,
    num_segments: int = segments.DEFAULT_NUM_SEGMENTS,
) -> DataFrame:
    """Cluster households by load shape, store centroids and sizes, and return the assignments."""
    assignments = segments.cluster_load_shapes(
        segments.compute_load_shapes(readings), num_segments
    )
    warehouse.replace(SEGMENTS, segments.compute_segment_centroids(assignments))
    return assignments
