"""Tests for anomaly and meter fault detection at threshold boundaries."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from meterlake.operators import anomalies, gaps, meter_faults, robust_anomalies
from meterlake.operators.rollups import Rollups, household_days
from meterlake.sources.inputs import READINGS
from tests.builders import (
    DAY,
    HALF_HOUR,
    HOUR,
    at,
    make_df,
    reading,
    make_readings_df,
    collect_sorted_rows,
    make_reading_series,
)
from tests.comparison import get_physical_plan

START = at("2024-01-01")
BASELINE_SCHEMA = "lcl_id string, hour_of_day bigint, avg_kwh double, std_kwh double, reading_count bigint"


def score_with_constant_baseline(spark, rows, std: float = 0.25):
    """Score readings against a baseline mean of 1 kWh for every household and hour."""
    baseline_rows = [
        (lcl_id, hour, 1.0, std, 100)
        for lcl_id in {row[0] for row in rows}
        for hour in range(24)
    ]
    lookup = anomalies.build_baseline_lookup(
        make_df(spark, BASELINE_SCHEMA, baseline_rows)
    )
    return anomalies.score(make_readings_df(spark, rows), lookup)


def test_severity_uses_unrounded_z_score(spark):
    rows = make_reading_series(
        "A", START, DAY, [0, 1.7499, 1.75, 1.8749, 1.875, 2.2499, 2.25]
    )
    assert collect_sorted_rows(
        score_with_constant_baseline(spark, rows), "kwh", "z_score", "severity"
    ) == [
        (1.75, 3, "Warning"),
        (1.8749, 3.5, "Warning"),
        (1.875, 3.5, "High"),
        (2.2499, 5, "High"),
        (2.25, 5, "Critical"),
    ]


def test_small_excess_or_low_variance_baseline_is_not_flagged(spark):
    rows = make_reading_series("A", START, DAY, [1.5, 1.5001])
    assert collect_sorted_rows(
        score_with_constant_baseline(spark, rows, std=0.02), "kwh"
    ) == [(1.5001,)]
    assert score_with_constant_baseline(spark, rows, std=0.01).isEmpty()


def test_baseline_includes_scored_reading_and_its_duplicates(spark):
    rows = (
        make_reading_series("A", START, DAY, [0] * 32) + [reading("A", START, 1.7)] * 2
    )
    anomalies_df = anomalies.detect_anomalies(make_readings_df(spark, rows))
    assert (
        collect_sorted_rows(anomalies_df, "expected_kwh", "baseline_std", "z_score")
        == [(0.1, 0.4, 4)] * 2
    )


def test_episode_ends_only_when_gap_exceeds_one_hour(spark):
    times = [
        START - HALF_HOUR,
        START + HALF_HOUR,
        START + 3 * HALF_HOUR + timedelta(seconds=1),
    ]
    episodes_df = anomalies.group_into_episodes(
        score_with_constant_baseline(spark, [reading("A", time, 2) for time in times])
    )
    assert collect_sorted_rows(episodes_df) == [
        ("A", times[0], times[1], 2, 2, 4, "High"),
        ("A", times[2], times[2], 1, 1, 4, "High"),
    ]


def test_surge_threshold_counts_distinct_households(spark):
    concurrent_rows = [reading(lcl_id, START, 2) for lcl_id in "ABC"] + [
        reading("D", START, 1)
    ]
    rows = concurrent_rows + [reading("A", START + HOUR, 2)] * 5
    hourly_df = Rollups.of(make_readings_df(spark, rows)).hourly()
    assert collect_sorted_rows(
        anomalies.detect_surges(score_with_constant_baseline(spark, rows), hourly_df)
    ) == [(START, 4, 3, 3, 0.75)]


def test_sigma_clipping_detects_masked_outliers_iteratively(spark):
    spikes = [10.0**power for power in range(6, 0, -1)]
    readings = make_readings_df(
        spark, make_reading_series("A", START, DAY, [0.1, 0.2] * 10 + spikes)
    )
    outliers_df = robust_anomalies.detect_sigma_clipped_outliers(readings)
    assert collect_sorted_rows(outliers_df, "found_in_round", "kwh") == list(
        enumerate(spikes[:5], 1)
    )


def test_iqr_fence_uses_interpolated_quartiles_and_strict_comparison(spark):
    rows = make_reading_series("A", START, DAY, [0, 1, 2, 3, 4, 7.5])
    rows += make_reading_series("B", START, DAY, [0, 1, 2, 3, 4, 7.5001])
    outliers_df = robust_anomalies.detect_iqr_outliers(make_readings_df(spark, rows))
    assert collect_sorted_rows(outliers_df.drop("reading_datetime")) == [
        ("B", 7.5001, 1.25, 3.75, 7.5)
    ]


def test_swing_compares_deduplicated_readings_exactly_half_an_hour_apart(spark):
    rows = make_reading_series("A", START, HALF_HOUR, [1] * 30 + [3, 1, 1, None, 9])
    superseded = reading("A", START + HOUR, 50, landed=START)
    swings_df = meter_faults.detect_abnormal_swings(
        make_readings_df(spark, [*rows, superseded])
    )
    assert collect_sorted_rows(swings_df.drop("lcl_id", "reading_datetime")) == [
        (1, 3, 2, 4),
        (3, 1, -2, -4),
    ]


def test_stuck_run_spans_gaps_and_day_boundaries(spark):
    values = [1] * 11 + [2] + [1] * 6 + [None] * 20 + [1] * 6
    stuck_runs_df = meter_faults.detect_stuck_runs(
        make_readings_df(spark, make_reading_series("A", START, 5 * HOUR, values))
    )
    assert collect_sorted_rows(stuck_runs_df) == [
        ("A", START + 60 * HOUR, START + 215 * HOUR, 1, 12)
    ]


def test_sustained_drop_requires_full_week_strictly_below_half_of_baseline(spark):
    daily_kwh = {"below": [4] * 7, "half": [5] * 7, "patchy": [4, 4, None, 4, 4, 4, 4]}
    rows = [
        row
        for lcl_id, week in daily_kwh.items()
        for row in make_reading_series(lcl_id, START, DAY, [10] * 7 + week)
    ]
    drops_df = meter_faults.detect_sustained_drops(
        household_days(make_readings_df(spark, rows))
    )
    assert collect_sorted_rows(drops_df) == [("below", date(2024, 1, 14), 4, 10, 7)]


def test_meter_is_silent_when_at_least_two_days_behind_latest_reading(spark):
    last_seen = {"silent": START, "slow": START + HALF_HOUR, "live": START + 2 * DAY}
    readings = make_readings_df(
        spark, [reading(lcl_id, time, 6) for lcl_id, time in last_seen.items()]
    )
    assert collect_sorted_rows(meter_faults.detect_silent_meters(readings)) == [
        ("silent", START, 6, 48, "silent", 12)
    ]


def test_future_dated_reading_flags_no_meters_and_long_inactivity_marks_departed(spark):
    now = START + 40 * DAY
    future_dated = reading("odd", "2052-01-01", 1, landed=now)
    readings = make_readings_df(
        spark, [reading("gone", START, 6), reading("live", now, 1), future_dated]
    )
    inactive_df = meter_faults.detect_silent_meters(readings)
    assert collect_sorted_rows(inactive_df) == [
        ("gone", START, 6, 960, "departed", None)
    ]
    later_inactive_df = meter_faults.detect_silent_meters(readings, as_of=now + 3 * DAY)
    assert collect_sorted_rows(
        later_inactive_df.filter("status = 'silent'"), "lcl_id"
    ) == [("live",), ("odd",)]


def test_gap_is_detected_counted_and_imputed_from_typical_usage(spark):
    daily_profile = [1] * 47 + [3]
    readings = make_readings_df(
        spark,
        make_reading_series(
            "A", START, HALF_HOUR, daily_profile[:47] + [None] * 49 + daily_profile
        ),
    )
    expected_gap = ("A", at("2024-01-01 23:30"), at("2024-01-03"), 49)
    assert collect_sorted_rows(gaps.find_missing_intervals(readings)) == [expected_gap]
    completeness = dict(
        collect_sorted_rows(
            gaps.completeness_by_day(readings), "reading_date", "completeness"
        )
    )
    assert list(completeness.values()) == pytest.approx([47 / 48, 0, 1])
    assert collect_sorted_rows(gaps.demand_with_gaps_filled(readings)) == [
        (date(2024, 1, 1), 47, 1, 3, 0, 50),
        (date(2024, 1, 2), 0, 48, 50, 0, 50),
        (date(2024, 1, 3), 50, 0, 0, 0, 50),
    ]


def test_imputed_kwh_approximates_removed_kwh(spark, sample_dir):
    readings = READINGS.read(spark, sample_dir)
    day = F.day("reading_datetime")
    hour = F.hour("reading_datetime")
    in_outage = (day % 10 == 4) | (day % 10 == 8) & hour.between(16, 21)
    is_removed = in_outage & ~F.col("lcl_id").isin("", "EM00000000")

    def sum_estimated_kwh(df) -> float:
        return gaps.demand_with_gaps_filled(df).agg(F.sum("estimated_kwh")).first()[0]

    imputed_kwh = sum_estimated_kwh(readings.filter(~is_removed)) - sum_estimated_kwh(
        readings
    )
    assert imputed_kwh == pytest.approx(
        readings.filter(is_removed).agg(F.sum("kwh")).first()[0], rel=0.15
    )


def test_blank_id_shared_id_and_future_dated_readings_are_counted_without_imputation(
    spark,
):
    regular_rows = make_reading_series("A", START, HALF_HOUR, [1] * 96)
    blank_id_rows = make_reading_series("", START, 9 * DAY, [1, 1, 1])
    shared_id_rows = make_reading_series(
        "EM00000000", "2024-01-01 00:07:13", 1.5 * HALF_HOUR, [1] * 64
    )
    readings = make_readings_df(
        spark,
        [*regular_rows, *blank_id_rows, *shared_id_rows, reading("A", "2052-01-01", 1)],
    )
    totals_df = gaps.demand_with_gaps_filled(readings).groupBy().sum()
    assert collect_sorted_rows(totals_df) == [(164, 0, 0, 4 * 47 + 32, 164)]


@pytest.mark.parametrize("flood", [meter_faults.FLOOD_READINGS, 2])
def test_deltas_pair_deduplicated_readings_across_midnight(spark, monkeypatch, flood):
    monkeypatch.setattr(meter_faults, "FLOOD_READINGS", flood)
    rows = [
        *make_reading_series("A", "2024-01-01 23:00", HALF_HOUR, [1, 9, 3, None, 5]),
        *[reading("A", "2024-01-01 23:30", kwh, "2024-02-01") for kwh in (1, 2, 2)],
        *make_reading_series("A", "2024-01-01 23:59:59", HALF_HOUR, [6, 7]),
        reading("B", "2024-01-02 00:30", 8),
    ]
    deltas_df = meter_faults._compute_half_hour_deltas(make_readings_df(spark, rows))
    assert collect_sorted_rows(
        deltas_df, "reading_datetime", "previous_kwh", "kwh"
    ) == [
        (at("2024-01-01 23:30"), 1, 2),
        (at("2024-01-02 00:00"), 2, 3),
        (at("2024-01-02 00:29:59"), 6, 7),
    ]


def test_deltas_plan_has_one_shuffle_followed_by_one_sort(spark, awkward_dir):
    plan = get_physical_plan(
        meter_faults._compute_half_hour_deltas(READINGS.read(spark, awkward_dir))
    )
    plan_nodes = [line.split()[1] for line in plan.splitlines() if line.startswith("(")]
    assert [node for node in plan_nodes if node in ("Exchange", "Sort")] == [
        "Exchange",
        "Sort",
    ]


def test_sort_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(meter_faults, "READINGS_PER_SORT", 100)
    rows = [
        row
        for i in range(2000)
        for row in make_reading_series(f"H{i}", START, HALF_HOUR, [1, 2])
    ]
    deltas_df = meter_faults._compute_half_hour_deltas(make_readings_df(spark, rows))
    partition_counts_df = (
        deltas_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 100
