"""Tests that evaluate ML models on held-out days and synthetic patterns."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressionModel

from meterlake.operators.unusual_days import score_days
from meterlake.plans import training
from meterlake.queries import models
from meterlake.sources.inputs import READINGS
from meterlake.sources.tables import SEGMENTS
from tests.builders import (
    DAY,
    HOUR,
    make_readings_df,
    collect_sorted_rows,
    make_reading_series,
)


def load_readings(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(READINGS.path_in(data_dir))


def get_first_test_day(readings: pd.DataFrame) -> pd.Timestamp:
    return readings.reading_datetime.max().floor("D") - 29 * DAY


def make_peak_profile(peak_hour: int) -> np.ndarray:
    return 0.2 + np.exp(-((np.arange(24) - peak_hour) ** 2) / 8)


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_household_model_beats_previous_day_baseline_on_holdout(spark, request, data):
    result = models.boosted_household_demand(
        spark, request.getfixturevalue(data)
    ).toPandas()
    median_abs_errors = (
        result[["predicted_kwh", "previous_kwh"]]
        .sub(result.actual_kwh, axis=0)
        .abs()
        .median()
    )
    assert median_abs_errors.predicted_kwh < median_abs_errors.previous_kwh


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_grid_model_beats_mean_load_baseline_on_holdout(spark, request, data):
    data_dir = request.getfixturevalue(data)
    readings = load_readings(data_dir)
    hourly_loads = readings.kwh.groupby(readings.reading_datetime.dt.floor("h")).mean()
    train_mean = hourly_loads[hourly_loads.index < get_first_test_day(readings)].mean()
    result = models.boosted_grid_load(spark, data_dir).toPandas()
    model_mae = (result.predicted_kwh - result.actual_kwh).abs().mean()
    assert model_mae <= 0.9 * (train_mean - result.actual_kwh).abs().mean()


def test_predicts_every_test_day_with_previous_day_readings(
    spark, awkward_dir, warehouse
):
    readings_before_cutoff = READINGS.read(spark, awkward_dir).where(
        "date(reading_datetime) < '2024-03-12'"
    )
    readings = readings_before_cutoff.toArrow().to_pandas()
    dates = readings.reading_datetime.dt.date
    hours = readings.reading_datetime.dt.hour
    for train, actuals in {
        training.train_household_demand: readings.kwh.groupby(
            [readings.lcl_id, dates]
        ).sum(),
        training.train_grid_load: readings.kwh.groupby([hours, dates]).mean(),
    }.items():
        expected = {
            (key, day): pytest.approx((kwh, actuals[key, day - DAY]))
            for (key, day), kwh in actuals.items()
            if day >= get_first_test_day(readings).date()
            and (key, day - DAY) in actuals
        }
        predictions = collect_sorted_rows(
            train(readings_before_cutoff, warehouse).tested
        )
        assert {row[:2]: row[2:4] for row in predictions} == expected
        assert all(0 <= row[4] < np.inf for row in predictions)


def test_model_learns_weekend_pattern_without_target_leakage_and_is_saved(
    spark, warehouse
):
    def make_household_readings(last_day_factor: float):
        daily_factors = np.array([1, 1, 1, 1, 1, 1.4, 1.4] * 12)
        daily_factors[-1] *= last_day_factor
        series = [
            make_reading_series(f"H{scale}", "2024-01-01", DAY, daily_factors * scale)
            for scale in range(1, 21)
        ]
        return make_readings_df(spark, sum(series, []))

    original, perturbed = (
        training.train_household_demand(make_household_readings(k), warehouse)
        for k in (1, 50)
    )
    assert (
        original.errors["model_mean_error"]
        < 0.1 * original.errors["previous_day_mean_error"]
    )
    assert collect_sorted_rows(
        original.tested.drop("actual_kwh")
    ) == collect_sorted_rows(perturbed.tested.drop("actual_kwh"))
    assert (
        collect_sorted_rows(original.tomorrow, "reading_date")
        == [(date(2024, 3, 25),)] * 20
    )
    assert original.model_path != perturbed.model_path
    assert GBTRegressionModel.load(original.model_path).trees


def test_falls_back_to_previous_day_without_training_data(spark, warehouse):
    readings = make_readings_df(
        spark, make_reading_series("A", "2024-01-01", DAY, [3, 5])
    )
    result = training.train_household_demand(readings, warehouse)
    assert result.model_path is None
    assert collect_sorted_rows(result.tested) == [("A", date(2024, 1, 2), 5, 3, 3)]


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_segments_are_compact_and_households_are_assigned_to_nearest_centroid(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    readings = load_readings(data_dir)
    hourly_means = readings.pivot_table(
        "kwh", "lcl_id", readings.reading_datetime.dt.hour
    ).dropna()
    load_shapes = hourly_means.div(hourly_means.sum(axis=1), axis=0).dropna()
    result = (
        models.load_shape_segments(spark, data_dir)
        .toPandas()
        .set_index("lcl_id")
        .sort_index()
    )
    assert list(result.index) == list(load_shapes.index)
    assert set(result.segment) == set(range(min(5, len(load_shapes))))

    centroids = load_shapes.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(load_shapes.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result.peak_share, load_shapes.max(axis=1))
    assigned_distances = distances[np.arange(len(load_shapes)), result.segment]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-12)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (
        (load_shapes - load_shapes.mean()) ** 2
    ).to_numpy().sum()


def test_segments_follow_load_shape_regardless_of_scale_or_cluster_size(
    spark, warehouse
):
    scales_by_peak_hour = {2: range(1, 60), 7: [1], 12: [1, 9], 17: [3], 22: [5]}
    series = [
        make_reading_series(
            f"{hour} {scale}",
            "2024-01-01",
            HOUR,
            make_peak_profile(hour).round(2) * scale,
        )
        for hour in scales_by_peak_hour
        for scale in scales_by_peak_hour[hour]
    ]
    series += [
        make_reading_series("idle", "2024-01-01", HOUR, [0] * 24),
        make_reading_series("part", "2024-01-01", HOUR, [1]),
    ]
    assignments = training.build_segments(
        make_readings_df(spark, sum(series, [])), warehouse
    )
    assert all(
        distance < 1e-9 for (distance,) in collect_sorted_rows(assignments, "distance")
    )
    stored_segments = warehouse.read(SEGMENTS).collect()
    assert {
        np.argmax(segment.centre): segment.household_count
        for segment in stored_segments
    } == {hour: len(scales_by_peak_hour[hour]) for hour in scales_by_peak_hour}


def test_flags_injected_anomalous_days_but_not_single_spike(spark):
    rng = np.random.default_rng(1)
    noise = rng.lognormal(0, 0.1, (30, 40, 24))
    scales = rng.uniform(1, 5, (30, 1, 1))
    hourly_kwh = make_peak_profile(18) * noise * scales
    hourly_kwh[0, 5] *= 0.3
    hourly_kwh[1, 5] *= 3
    hourly_kwh[2, 5] = hourly_kwh[2, 5].mean()
    hourly_kwh[3, 5] = np.roll(hourly_kwh[3, 5], 12)
    hourly_kwh[4, 5, 18] *= 10
    series = [
        make_reading_series(f"H{n}", "2024-01-01", HOUR, kwh.round(4).ravel())
        for n, kwh in enumerate(hourly_kwh)
    ]
    series.append(make_reading_series("new", "2024-01-01", HOUR, [1] * 24))
    scores = score_days(make_readings_df(spark, sum(series, [])))

    assert scores.count() == 30 * 40 + 1
    anomaly_date = date(2024, 1, 6)
    assert collect_sorted_rows(
        scores.where("pattern != 'normal'"), "lcl_id", "reading_date", "pattern"
    ) == [
        ("H0", anomaly_date, "low use"),
        ("H1", anomaly_date, "high use"),
        ("H2", anomaly_date, "flat"),
        ("H3", anomaly_date, "changed shape"),
        ("new", date(2024, 1, 1), "too little data"),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_returns_every_household_day_with_low_anomaly_rate(spark, request, data):
    data_dir = request.getfixturevalue(data)
    readings = load_readings(data_dir)
    expected_totals = readings.kwh.groupby(
        [readings.lcl_id, readings.reading_datetime.dt.date]
    ).sum()
    result = models.learned_unusual_days(spark, data_dir).toPandas()
    actual_totals = result.set_index(["lcl_id", "reading_date"]).total_kwh
    assert dict(actual_totals) == pytest.approx(dict(expected_totals))
    assert np.isfinite(result.score[result.pattern != "too little data"]).all()
    assert 0 < result.unusual.mean() < 0.1
