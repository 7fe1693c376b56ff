"""Detect days that suggest theft or a faulty meter even though no single reading is an outlier.

A day's residual (``departure``) is its log load curve minus the household's median curve, with a
median filter to remove isolated spikes. PCA over all residuals finds the normal modes of variation,
such as overall level or a later morning. A day is unusual if it is an outlier along one of the
components, has a high reconstruction error, or is far flatter than the household's other days.
"""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import HOURS_PER_DAY
from meterlake.functions.curves import hourly_curve_from_expr, hourly_curve, total
from meterlake.functions.energy import to_kwh, to_ticks
from meterlake.sources.scratch import materialize_with_metrics

NUM_COMPONENTS = 4
ANOMALY_SCORE_THRESHOLD = 6.0
MIN_HOURS = 18
MIN_DAYS = 7

# Avoids log(0) and stops tiny loads from showing up as large changes.
_FLOOR_KWH = 0.01
# A normal distribution's interquartile range, in standard deviations.
_IQR_TO_STD_RATIO = 1.349
# Differences below this are treated as noise, even when nearly all days are identical.
_MIN_SPREAD = 0.05
# Ratios to the usual level beyond which an unusual day is labelled low use or high use.
_LOW_LEVEL, _HIGH_LEVEL = 2 / 3, 3 / 2


def departures(readings: DataFrame) -> DataFrame:
    """Compute the residual curve (``departure``) and ``flatness`` of each household-day.

    ``enough`` is true if the day has readings in at least ``MIN_HOURS`` hours and its household has
    at least ``MIN_DAYS`` such days.
    """
    daily_curves = (
        readings.withColumn("hour", F.hour("reading_datetime"))
        .withColumn("log_kwh", F.log(F.col("kwh") + _FLOOR_KWH))
        .groupBy("lcl_id", F.to_date("reading_datetime").alias("reading_date"))
        .agg(
            to_kwh(F.sum(to_ticks("kwh"))).alias("total_kwh"),
            hourly_curve("avg", "log_kwh").alias("curve"),
            F.log(F.stddev_pop("log_kwh") + _MIN_SPREAD).alias("liveliness"),
            (F.bit_count(F.expr("bit_or(shiftleft(1, hour))")) >= MIN_HOURS).alias(
                "full"
            ),
        )
    )
    is_full_day = F.col("full")
    household_window = Window.partitionBy("lcl_id")
    residuals = daily_curves.select(
        "lcl_id",
        "reading_date",
        "total_kwh",
        (
            is_full_day & (F.count_if(is_full_day).over(household_window) >= MIN_DAYS)
        ).alias("enough"),
        (
            F.median(F.when(is_full_day, F.col("liveliness"))).over(household_window)
            - F.col("liveliness")
        ).alias("flatness"),
        hourly_curve_from_expr(
            "coalesce(curve[{hour}] - median(curve[{hour}]) OVER (PARTITION BY lcl_id), 0)"
        ).alias("raw"),
    )

    def apply_median_filter(value: Column, hour: Column) -> Column:
        before, after = (
            F.get("raw", F.pmod(hour + offset, HOURS_PER_DAY)) for offset in (-1, 1)
        )
        return F.greatest(
            F.least(before, after), F.least(F.greatest(before, after), value)
        )

    smoothed = F.transform("raw", apply_median_filter)
    return residuals.withColumn("departure", smoothed).drop("raw")


def score_days(
    readings: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Compute an anomaly score, as a robust z-score, for every household-day.

    ``level`` is the day's consumption relative to the household's baseline. Days scoring at least
    ``threshold`` are ``unusual``, with a ``pattern`` of ``flat``, ``low use``, ``high use`` or
    ``changed shape``. Other days are ``normal``, or have ``too little data`` and a null score.
    """
    residuals, metrics = materialize_with_metrics(
        departures(readings), scorable=F.count_if("enough")
    )
    if metrics["scorable"]:
        scored = _with_scores(residuals)
    else:
        null_score = F.lit(None).cast("double")
        scored = residuals.withColumns({"score": null_score, "flat_score": null_score})
    level = F.when(F.col("enough"), F.exp(total("departure") / HOURS_PER_DAY))
    pattern = (
        F.when(F.col("score").isNull(), "too little data")
        .when(F.col("score") < threshold, "normal")
        .when(F.col("flat_score") >= threshold, "flat")
        .when(level < _LOW_LEVEL, "low use")
        .when(level > _HIGH_LEVEL, "high use")
        .otherwise("changed shape")
    )
    return scored.select(
        "lcl_id",
        "reading_date",
        "total_kwh",
        level.alias("level"),
        "score",
        F.coalesce(F.col("score") >= threshold, F.lit(False)).alias("unusual"),
        pattern.alias("pattern"),
    )


def _with_scores(residuals: DataFrame) -> DataFrame:
    """Fit PCA, convert each signal to a robust z-score and add the anomaly score columns."""
    features = residuals.withColumn("features", array_to_vector(F.col("departure")))
    pca = PCA(k=NUM_COMPONENTS, inputCol="features", outputCol="projected")
    model = pca.fit(features.filter("enough"))

    def squared_norm(array_col: str) -> Column:
        return total(F.transform(array_col, lambda value: value * value))

    squared_error = F.greatest(
        squared_norm("departure") - squared_norm("along"), F.lit(0.0)
    )
    projections = {f"along_{i}": F.col("along")[i] for i in range(NUM_COMPONENTS)}
    signals = (
        model.transform(features)
        .withColumn("along", vector_to_array(F.col("projected")))
        .withColumns(projections | {"unexplained": F.sqrt(squared_error)})
    )
    # Use median and IQR rather than mean and standard deviation, so faults do not inflate the scale.
    signal_cols = [*projections, "unexplained", "flatness"]
    quartiles = signals.filter("enough").approxQuantile(
        signal_cols, [0.25, 0.5, 0.75], 1e-4
    )
    z = {
        name: (F.col(name) - median) / max((q3 - q1) / _IQR_TO_STD_RATIO, _MIN_SPREAD)
        for name, (q1, median, q3) in zip(signal_cols, quartiles, strict=True)
    }
    score = F.greatest(
        *[F.abs(z[name]) for name in projections], z["unexplained"], z["flatness"]
    )
    return signals.withColumns(
        {"score": F.when(F.col("enough"), score), "flat_score": z["flatness"]}
    )
