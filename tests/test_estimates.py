"""Tests comparing sketch-based estimates with exact values computed by brute force."""

import numpy as np
import pandas as pd
import pytest

from meterlake.queries import estimates
from meterlake.sources.inputs import READINGS
from tests.builders import DAY, HOUR, at, reading, write_table


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset with more distinct households and values than the sketches can retain."""
    rng = np.random.default_rng(1)
    output_dir = str(tmp_path_factory.mktemp("crowded"))
    days = [at("2024-02-27") + offset * DAY for offset in (0, 1, 6, 7, 30)]
    timestamps = days + [day + HOUR for day in days]
    rows = [
        reading(
            f"H{rng.integers(60_000)}" if index % 3 else "", timestamps[index % 10], kwh
        )
        for index, kwh in enumerate(rng.lognormal(size=150_000).round(4))
    ]
    write_table(READINGS.path_in(output_dir), READINGS, rows)
    return output_dir


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def readings(data_dir) -> pd.DataFrame:
    readings_pdf = pd.read_parquet(READINGS.path_in(data_dir))
    return readings_pdf.assign(date=readings_pdf.reading_datetime.dt.date)


def assert_is_quantile(
    estimate: float, values: pd.Series, probability: float, error: float
) -> None:
    assert (values < estimate).sum() <= (probability + error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - error) * len(values) - 1


def test_active_households(spark, data_dir, readings):
    daily_rows = estimates.approx_active_households(spark, data_dir).collect()
    counts = {row.reading_date: row.reading_count for row in daily_rows}
    assert counts == dict(readings.date.value_counts())
    for row in daily_rows:
        for window_days in (1, 7, 30):
            in_window = readings.date.between(
                row.reading_date - (window_days - 1) * DAY, row.reading_date
            )
            exact_count = readings.lcl_id[in_window].nunique()
            assert row[f"households_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05
            )


def test_load_quantiles(spark, data_dir, readings):
    timestamps = readings.reading_datetime.dt
    seasons = np.array(["Winter", "Spring", "Summer", "Autumn"])[
        timestamps.month % 12 // 3
    ]
    groups = readings.kwh.groupby([seasons, timestamps.hour])
    result = estimates.approx_load_quantiles(spark, data_dir).collect()
    assert {(row.season, row.hour): row.reading_count for row in result} == dict(
        groups.size()
    )
    for row in result:
        assert row.p50_kwh <= row.p95_kwh <= row.p99_kwh
        values = groups.get_group((row.season, row.hour))
        for percentile in (50, 95, 99):
            assert_is_quantile(
                row[f"p{percentile}_kwh"], values, percentile / 100, error=0.002
            )


def test_tercile_tiers(spark, data_dir, readings):
    result = (
        estimates.approx_tercile_tiers(spark, data_dir).toPandas().set_index("lcl_id")
    )
    households = readings.groupby("lcl_id")
    averages = result.avg_daily_kwh
    exact_averages = households.kwh.sum() / households.date.nunique()
    np.testing.assert_allclose(averages.sort_index(), exact_averages)
    [lower], [upper] = result.q33.unique(), result.q66.unique()
    assert_is_quantile(lower, averages, 0.33, error=0.01)
    assert_is_quantile(upper, averages, 0.66, error=0.01)
    expected_tiers = np.select(
        [averages < lower, averages < upper], ["Low", "Medium"], "High"
    )
    assert (result.consumer_tier == expected_tiers).all()
