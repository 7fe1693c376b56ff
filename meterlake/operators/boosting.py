"""A global gradient-boosted tree model for next-day forecasting of many daily time series.

A series is a household's daily totals, or the grid load for one hour of day. Series vary in scale
a hundredfold, so the model predicts a day's deviation from its series' rolling median, using
features normalized by that median. This lets one model generalize across all series.
"""

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import is_weekend

# Feature lookback window in days, including the latest day.
HISTORY_DAYS = 28
# Keeps ratios finite on days with zero consumption.
_FLOOR_KWH = 0.01
_EXAMPLES_PER_TASK = 1_000_000
_MIN_TASKS = 4


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for model size and outlier clipping.

    Outages and spikes are unpredictable, so training labels are clipped to within a factor of
    ``largest_departure`` of the series level. Set it to infinity to disable clipping.
    """

    trees: int = 12
    depth: int = 3
    step_size: float = 0.15
    min_leaf_examples: int = 20
    largest_departure: float = 1.5
    seed: int = 1


def build_next_day_examples(days: DataFrame, series_col: str) -> DataFrame:
    """Build a next-day example from each day's ``kwh`` and ``reading_count``.

    ``reading_date`` becomes the target date and ``actual_kwh`` its value, or null if unavailable.
    ``features``, ``previous_kwh`` and ``level_kwh`` use only the calendar and earlier days.
    """
    date = F.col("reading_date")
    kwh = F.col("kwh")
    target_date = F.date_add("reading_date", 1)
    series_window = Window.partitionBy(series_col).orderBy(F.unix_date(date))

    def rolling_mean(value: Column, start: int, end: int = 0) -> Column:
        return F.avg(value).over(series_window.rangeBetween(start, end))

    weekend_mean = rolling_mean(F.when(is_weekend(date) == 1, kwh), 1 - HISTORY_DAYS)
    weekday_mean = rolling_mean(F.when(is_weekend(date) == 0, kwh), 1 - HISTORY_DAYS)
    lag_features = {
        "previous_kwh": kwh,
        "last_three_days": rolling_mean(kwh, -2),
        "last_week": rolling_mean(kwh, -6),
        "last_four_weeks": rolling_mean(kwh, 1 - HISTORY_DAYS),
        "a_week_before": rolling_mean(kwh, -6, -6),
        "same_kind_of_day": F.when(
            is_weekend(target_date) == 1, weekend_mean
        ).otherwise(weekday_mean),
    }
    examples = days.select(
        series_col,
        target_date.alias("reading_date"),
        rolling_mean(kwh, 1, 1).alias("actual_kwh"),
        F.percentile(kwh, 0.5)
        .over(series_window.rangeBetween(-13, 0))
        .alias("level_kwh"),
        (F.col("reading_count") / rolling_mean(F.col("reading_count"), -13)).alias(
            "completeness"
        ),
        *[value.alias(name) for name, value in lag_features.items()],
    )
    features = {
        f"{name}_ratio": F.coalesce(_log_ratio_to_level(name), F.lit(0.0))
        for name in lag_features
    } | {
        "completeness": F.coalesce("completeness", F.lit(1.0)),
        "size": F.log1p("level_kwh"),
        "weekday": F.weekday(date),
        "month": F.month(date),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(examples.withColumns(features)).select(
        series_col,
        "reading_date",
        "actual_kwh",
        "previous_kwh",
        "level_kwh",
        "features",
    )


def _log_ratio_to_level(kwh_col: str) -> Column:
    return F.log((F.col(kwh_col) + _FLOOR_KWH) / (F.col("level_kwh") + _FLOOR_KWH))


def train(
    examples: DataFrame,
    series_col: str,
    settings: BoostingSettings = BoostingSettings(),
) -> GBTRegressionModel | None:
    """Fit the model on examples with a non-null ``actual_kwh``, or return None if there are none."""
    labelled = examples.filter("actual_kwh IS NOT NULL")
    num_examples = labelled.count()
    if not num_examples:
        return None
    max_log_ratio = F.lit(math.log(settings.largest_departure))
    # Partition and sort deterministically so the model does not depend on the input layout.
    num_partitions = max(math.ceil(num_examples / _EXAMPLES_PER_TASK), _MIN_TASKS)
    training_data = (
        labelled.repartition(num_partitions, series_col, "reading_date")
        .sortWithinPartitions(series_col, "reading_date")
        .withColumn(
            "label",
            F.greatest(
                F.least(_log_ratio_to_level("actual_kwh"), max_log_ratio),
                -max_log_ratio,
            ),
        )
    )
    return GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        minInstancesPerNode=settings.min_leaf_examples,
        seed=settings.seed,
    ).fit(training_data)


def predict(model: GBTRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Add ``predicted_kwh``, falling back to the previous day's value if ``model`` is None."""
    if model is None:
        return examples.withColumn("predicted_kwh", F.col("previous_kwh"))
    kwh = (F.col("level_kwh") + _FLOOR_KWH) * F.exp("prediction") - _FLOOR_KWH
    return model.transform(examples).withColumn(
        "predicted_kwh", F.greatest(kwh, F.lit(0.0))
    )


def errors(predictions: DataFrame) -> DataFrame:
    """Return one row of mean and median absolute errors for the model and previous-day baseline."""
    abs_errors = {
        "model": F.abs(F.col("predicted_kwh") - F.col("actual_kwh")),
        "previous_day": F.abs(F.col("previous_kwh") - F.col("actual_kwh")),
    }
    return predictions.agg(
        F.count("actual_kwh").alias("rows"),
        *[
            F.avg(error).alias(f"{name}_mean_error")
            for name, error in abs_errors.items()
        ],
        *[
            F.percentile_approx(error, 0.5).alias(f"{name}_median_error")
            for name, error in abs_errors.items()
        ],
    )
