"""Tests for rollups and household comparisons against hand-calculated results."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.operators import households, ordering, reports
from meterlake.operators.rollups import Rollups, household_days
from meterlake.session import unless_set
from tests.builders import (
    DAY,
    at,
    make_df,
    reading,
    make_readings_df,
    collect_sorted_rows,
    make_reading_series,
)


def build_rollups(spark, rows) -> Rollups:
    return Rollups.of(make_readings_df(spark, rows))


def test_rollup_metrics_at_every_grain(spark):
    rollups = build_rollups(
        spark,
        [
            reading("A", "2024-02-03 23:00", 0.0001),
            reading("A", "2024-02-03 23:00", 0.0001),
            reading("a", "2024-02-03 23:59:59", 0.0002),
            reading("", "2024-02-03 23:30", 0.0002),
            reading("A", "2024-02-29 00:00", 10),
        ],
    )
    saturday_metrics = (0.0006, 0.0002, 0.0001, 0.0002, 4, 3)
    assert collect_sorted_rows(rollups.hourly())[0] == (
        at("2024-02-03 23:00"),
        2024,
        2,
        3,
        23,
        6,
        1,
        *saturday_metrics,
    )
    assert collect_sorted_rows(rollups.daily()) == [
        (date(2024, 2, 3), 2024, 2, 3, 6, "Saturday", 1, *saturday_metrics, 23),
        (date(2024, 2, 29), 2024, 2, 29, 4, "Thursday", 0, 10, 10, 10, 10, 1, 1, 0),
    ]
    assert collect_sorted_rows(rollups.monthly()) == [
        (2024, 2, "February", "Winter", 10.0006, 5.0003, 2.0001, 0.0001, 10, 5, 3)
    ]
    time_range = (at("2024-02-03 23:00"), at("2024-02-29"))
    assert collect_sorted_rows(rollups.households())[1] == (
        "A",
        *time_range,
        2,
        10.0002,
        3.3334,
        5.0001,
        0.0001,
        10,
        3,
        "Medium Consumer",
    )


def test_peak_hour_uses_exact_sums_and_breaks_ties_by_earliest_hour(spark):
    # In floating point, 0.1 + 0.2 exceeds 0.3.
    kwh_by_time = {"07:00": 0.3, "18:00": 0.1, "18:30": 0.2}
    rows = [
        reading("A", f"2024-01-01 {time}", kwh) for time, kwh in kwh_by_time.items()
    ]
    assert build_rollups(spark, rows).daily().first().peak_hour == 7


def test_tier_uses_unrounded_average(spark):
    summary = build_rollups(
        spark, make_reading_series("A", "2024-01-30", DAY, [15, 15, 15.0001])
    ).households()
    assert collect_sorted_rows(summary, "avg_daily_kwh", "consumer_tier") == [
        (15, "High Consumer")
    ]


def test_load_profile_weights_hours_equally_regardless_of_reading_count(spark):
    rows = [reading("A", "2024-01-01 08:00", 1)] * 9 + [
        reading("A", "2024-01-02 08:00", 3)
    ]
    assert collect_sorted_rows(
        reports.compute_load_profile(build_rollups(spark, rows).hourly())
    ) == [(8, 0, 2, 12, 10)]


def test_value_on_tercile_boundary_gets_higher_tier(spark):
    rows = [reading(f"H{kwh}", "2024-01-01", kwh) for kwh in range(101)]
    tiered_df = households.assign_tercile_tiers(
        build_rollups(spark, rows).households(digits=None)
    )
    tier_minimums = tiered_df.groupBy("consumer_tier").min("total_kwh")
    assert dict(collect_sorted_rows(tier_minimums)) == {
        "Low": 0,
        "Medium": 33,
        "High": 66,
    }


def test_search_is_literal_and_ignores_only_ascii_case(spark):
    ids = make_df(spark, "lcl_id string", [("xÉ%b",), ("xÉ%B",), ("xé%b",), ("xÉyb",)])
    assert collect_sorted_rows(households.filter_households_by_id(ids, "É%B")) == [
        ("xÉ%B",),
        ("xÉ%b",),
    ]


def test_report_filters_do_not_change_tier_assignment(spark):
    daily_df = household_days(
        make_readings_df(spark, make_reading_series("A", "2024-01-31", DAY, [40, 1]))
    )
    february_df = reports.summarise_by_tier_and_month(
        daily_df, tier="High Consumer", year=2024, month=2
    )
    assert collect_sorted_rows(february_df) == [
        ("High Consumer", 2024, 2, 1, 1, 1, 1, 1)
    ]


def test_row_numbers_running_totals_and_quantiles_span_partitions(spark):
    values = random.Random(1).choices([0] * 30 + list(range(60)), k=1000)
    df = make_df(spark, "id bigint, value bigint", enumerate(values))
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sorted_df = ordering.sort_and_checkpoint(df, ["value", "id"])
    assert sorted_df.select(F.spark_partition_id()).distinct().count() > 1

    numbered_df = ordering.with_running_total(
        ordering.with_row_number(sorted_df), "total", F.col("value")
    )
    expected = zip(
        range(1, 1001), sorted(values), np.cumsum(sorted(values)), strict=True
    )
    assert collect_sorted_rows(numbered_df, "position", "value", "total") == list(
        expected
    )
    probabilities = [0, 0.33, 0.5005, 0.66, 1]
    quantiles = ordering.compute_exact_quantiles(sorted_df, "value", probabilities)
    assert quantiles == pytest.approx(np.quantile(values, probabilities))
