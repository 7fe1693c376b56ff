"""Multiplicative Holt-Winters smoothing with weekly seasonality, for all households at once.

Each day's update depends on the previous one, so a household's days are processed in order by a
Spark array aggregate over daily totals. Households run in parallel, entirely within the JVM.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators import forecast
from meterlake.session import get_shuffle_partitions

# Smoothing parameters for the level, the trend and the weekday seasonal factors.
ALPHA = 0.3
BETA = 0.1
GAMMA = 0.1
ALPHA_GRID = (0.1, 0.3, 0.5, 0.7)
BETA_GRID = (0.01, 0.1, 0.3)


def _fit_initial_models(readings: DataFrame) -> DataFrame:
    """Fit each household's trend model on days above 0 kWh, so updates do not divide by zero."""
    demand = forecast.daily_demand(readings, ["lcl_id"], digits=None).filter(
        F.col("kwh") > 0
    )
    # Spark sizes partitions by bytes, which would give this CPU-heavy step too few tasks.
    repartitioned = demand.repartition(
        get_shuffle_partitions(readings.sparkSession), "lcl_id"
    )
    return forecast.fit(forecast.collect_histories(repartitioned, ["lcl_id"]))


def _holt_winters_state(
    alpha: Column | float, beta: Column | float, gamma: float
) -> Column:
    """Return the final state: ``level``, ``trend``, ``factors`` and ``error``.

    ``error`` is the sum of the absolute one-step-ahead forecast errors.
    """

    def update_state(state: Column, day: Column) -> Column:
        factor = state.factors[day.weekday]
        projected_level = F.greatest(state.level + state.trend, F.lit(0.0))
        level = alpha * day.kwh / factor + (1 - alpha) * projected_level
        new_factor = gamma * day.kwh / level + (1 - gamma) * factor
        factors = F.transform(
            state.factors,
            lambda old, weekday: F.when(weekday == day.weekday, new_factor).otherwise(
                old
            ),
        )
        return F.struct(
            level.alias("level"),
            (beta * (level - state.level) + (1 - beta) * state.trend).alias("trend"),
            factors.alias("factors"),
            (state.error + F.abs(projected_level * factor - day.kwh)).alias("error"),
        )

    initial_state = F.struct("level", "trend", "factors", F.lit(0.0).alias("error"))
    return F.aggregate(
        F.slice("history", 2, F.col("history_days")), initial_state, update_state
    )


def forecast_holt_winters(
    readings: DataFrame,
    horizon: int = forecast.HORIZON_DAYS,
    alpha: float = ALPHA,
    beta: float = BETA,
    gamma: float = GAMMA,
) -> DataFrame:
    """Forecast each household's consumption for ``horizon`` days after its last day above 0 kWh."""
    final_states = _fit_initial_models(readings).select(
        "lcl_id",
        "last_date",
        F.inline(F.array(_holt_winters_state(alpha, beta, gamma))),
    )
    forecast_date = F.date_add("last_date", "days_ahead")
    level = F.greatest(
        F.col("level") + F.col("days_ahead") * F.col("trend"), F.lit(0.0)
    )
    return final_states.withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        "lcl_id",
        forecast_date.alias("forecast_date"),
        "days_ahead",
        (level * F.get("factors", F.weekday(forecast_date))).alias("forecast_kwh"),
    )


def rank_smoothing_parameters(
    readings: DataFrame,
    alphas: Sequence[float] = ALPHA_GRID,
    betas: Sequence[float] = BETA_GRID,
    gamma: float = GAMMA,
) -> DataFrame:
    """Grid search alpha and beta, ranking each pair by one-step-ahead MAE over all households."""
    param_grid = [
        F.struct(F.lit(alpha).alias("alpha"), F.lit(beta).alias("beta"))
        for alpha, beta in product(alphas, betas)
    ]
    trials = (
        _fit_initial_models(readings)
        .select("*", F.inline(F.array(param_grid)))
        .select(
            "alpha",
            "beta",
            (F.col("history_days") - 1).alias("predictions"),
            _holt_winters_state(F.col("alpha"), F.col("beta"), gamma).error.alias(
                "error"
            ),
        )
    )
    scores = trials.groupBy("alpha", "beta").agg(
        F.sum("predictions").alias("predictions"),
        (F.sum("error") / F.sum("predictions")).alias("mae"),
    )
    rank_window = Window.orderBy("mae", "alpha", "beta")
    return scores.withColumn("position", F.row_number().over(rank_window))
