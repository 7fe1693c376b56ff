"""Tests for forecasting, using time series with known expected results."""

import math
from datetime import date

import pytest

from meterlake.operators import forecast, smoothing
from tests.builders import (
    DAY,
    make_readings_df,
    collect_sorted_rows,
    make_reading_series,
)
from tests.comparison import assert_same_rows

MONDAY = "2024-01-01"
WEEK = 7 * DAY


def run_seasonal_forecast(spark, rows, group_cols=()):
    demand_df = forecast.daily_demand(make_readings_df(spark, rows), group_cols)
    return forecast.seasonal_forecast(demand_df, group_cols, digits=None)


@pytest.mark.parametrize(("days", "rows"), [(6, 0), (7, 37)])
def test_forecast_requires_one_week_of_history(spark, days, rows):
    assert (
        run_seasonal_forecast(
            spark, make_reading_series("A", MONDAY, DAY, [1] * days)
        ).count()
        == rows
    )


def test_trend_is_indexed_by_observed_dates_and_forecast_starts_two_steps_ahead(spark):
    # With only Mondays in the data, every weekday factor is 1, which isolates the trend.
    forecast_rows = collect_sorted_rows(
        run_seasonal_forecast(
            spark, make_reading_series("A", MONDAY, WEEK, range(20, 6, -2))
        )
    )
    assert forecast_rows[6] == (date(2024, 2, 12), 8, 8, 8, 8)
    assert forecast_rows[7] == (date(2024, 2, 13), None, 4, 4, 4)
    assert forecast_rows[-1] == (date(2024, 3, 13), None, 0, 0, 0)


def test_prediction_interval_tracks_running_error_and_widens_with_horizon(spark):
    forecast_df = run_seasonal_forecast(
        spark, make_reading_series("A", MONDAY, WEEK, [1, 1, 1, 5, 1, 1, 1])
    )
    forecast_rows = forecast_df.orderBy("forecast_date").collect()
    historical_margins = [0, 0, 0] + [
        1.96 * 4 / math.sqrt(count) for count in (4, 5, 6, 7)
    ]
    future_margins = [
        historical_margins[-1] * math.sqrt(1 + 0.05 * horizon)
        for horizon in range(1, 31)
    ]
    assert [row.upper_bound - 1 for row in forecast_rows] == pytest.approx(
        historical_margins + future_margins
    )
    assert [row.lower_bound for row in forecast_rows] == [1] * 3 + [0] * 34


def test_series_of_zeros_forecasts_zeros_with_no_variance(spark):
    summary = forecast.summarize_forecast(
        run_seasonal_forecast(spark, make_reading_series("A", MONDAY, DAY, [0] * 8))
    ).first()
    assert (summary.total_records, summary.future_demand_kwh, summary.variance) == (
        38,
        0,
        0,
    )


def test_both_models_reproduce_stable_weekly_seasonality(spark):
    # Both models initialise the level from the first day, so the week starts and ends at its mean.
    weekly_pattern = [5, 3, 4, 5, 6, 7, 5]
    rows = make_reading_series("A", MONDAY, DAY, weekly_pattern * 3)
    seasonal_df = run_seasonal_forecast(spark, rows).filter("actual_kwh IS NULL")
    for forecast_df in (
        seasonal_df,
        smoothing.forecast_holt_winters(make_readings_df(spark, rows)),
    ):
        forecast_by_date = dict(
            collect_sorted_rows(forecast_df, "forecast_date", "forecast_kwh")
        )
        assert list(forecast_by_date.values()) == pytest.approx(
            (weekly_pattern * 5)[:30]
        )


def test_households_are_forecast_independently(spark):
    target_rows = make_reading_series("A", MONDAY, DAY, [3, 1, 4, None, 1, 5, 9, 2, 6])
    other_rows = make_reading_series("a", "2024-01-05", DAY, range(100, 120))
    actual_df = (
        run_seasonal_forecast(spark, target_rows + other_rows, ["lcl_id"])
        .filter("lcl_id = 'A'")
        .drop("lcl_id")
    )
    assert_same_rows(actual_df, run_seasonal_forecast(spark, target_rows))


def test_backtest_fits_only_on_data_up_to_forecast_origin(spark):
    readings_df = make_readings_df(
        spark, make_reading_series("A", MONDAY, DAY, [10] * 31 + [13, None, 13])
    )
    scores_df = forecast.backtest(forecast.daily_demand(readings_df))
    assert collect_sorted_rows(scores_df) == [(date(2024, 1, 31), 31, 2, 3, -3, 0)]


def test_grid_search_selects_highest_alpha_for_sustained_level_shifts(spark):
    readings_df = make_readings_df(
        spark, make_reading_series("A", MONDAY, DAY, [5] * 21 + [15] * 21 + [5] * 21)
    )
    best = (
        smoothing.rank_smoothing_parameters(readings_df).filter("position = 1").first()
    )
    assert (best.alpha, best.predictions) == (0.7, 62)
