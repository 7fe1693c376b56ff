"""Tests for queries on small tables with hand-computed expected results."""

import math
from datetime import date

import pytest

from meterlake.queries.listing import QUERIES
from meterlake.sources.inputs import (
    DUMP_FILES,
    DUMP_LINES,
    FORECAST_RUNS,
    MESSAGES,
    READINGS,
)
from tests.builders import (
    DAY,
    at,
    reading,
    collect_sorted_rows,
    make_reading_series,
    write_table,
)

# 6 January 2024 is a Saturday; the other dates are weekdays.
TABLES = {
    READINGS: [
        reading("A", "2024-01-06 08:00", 10),
        reading("A", "2024-01-06 08:00", 6, landed="2024-01-08 08:00"),
        reading("B", "2024-01-06 18:00", 4),
        reading("A", "2024-02-01 08:00", 5),
        reading("B", "2024-02-01 18:00", 5),
        reading("B", "2024-07-01 12:00", 9),
    ],
    MESSAGES: [
        (partition, offset, at("2024-01-01"), None if offset in (3, 6) else b"A", None)
        for partition, offset in [(0, 5), (0, 6), (0, 9), (0, 20), (1, 3)]
    ],
    DUMP_FILES: [
        (file_id, "dump.csv", collector, date(2024, 1, day), None, None, None)
        for file_id, collector, day in [
            (1, "north", 1),
            (2, "north", 3),
            (3, "south", 4),
        ]
    ],
    DUMP_LINES: [(1, 1, "header"), (3, 1, "header"), (9, 1, "unlisted")],
    FORECAST_RUNS: [
        *[("A", date(2024, 2, 1), "M", None, 8, 6, 9, at("2024-01-30 23:00"))] * 2,
        ("B", date(2024, 2, 1), "M", None, 4, 3, 5, at("2024-01-30")),
        ("B", date(2024, 1, 6), "M", 4, 4, 3, 5, at("2024-01-30")),
        ("B", date(2024, 2, 2), "M", None, 4, 3, 5, at("2024-01-30")),
    ],
}
EXPECTED = {
    "tier_migration": [
        (202401, "None", "High Consumer", 1),
        (202401, "None", "Low Consumer", 1),
        (202402, "High Consumer", "Medium Consumer", 1),
        (202402, "Low Consumer", "Medium Consumer", 1),
        (202407, "None", "Medium Consumer", 1),
    ],
    "household_seasonality": [
        ("A", 10.5, None, None, None, None),
        ("B", 4.5, None, 9, None, 0.5),
    ],
    "peak_hour_contribution": [("A", 21, 21, 2, 1, 0.7), ("B", 18, 9, 1, 0.5, 0.3)],
    "topic_offset_audit": [(0, 4, 1, 5, 20, 2, 12, 10), (1, 1, 1, 3, 3, 0, 0, 0)],
    "dump_missing_days": [("north", date(2024, 1, day), day == 3) for day in (2, 3, 4)],
    "delivery_quality_report": [
        (202401, 3, 1, 10, 1, 1, 172_800),
        (202402, 2, 0, 0, 0, 0, 60),
        (202407, 1, 0, 0, 0, 0, 60),
    ],
    "stored_forecast_accuracy": [("M", 2, 2, 2, 1, math.sqrt(5), 0.5)],
    "dashboard_measures": [
        ("2024", 39, 13, 20, 2, 6, 20, 19, 0, 0),
        ("2024-01", 20, 20, 20, 2, 3, 20, None, 0, 0),
        ("2024-02", 10, 10, 10, 2, 2, None, 10, 0, 0),
        ("2024-07", 9, 9, 9, 1, 1, None, 9, 0, 0),
        ("all", 39, 13, 20, 2, 6, 20, 19, 0, 0),
    ],
    "season_month_totals": [
        ("Summer", 7, "July", 9, 9),
        ("Winter", 1, "January", 20, 30),
        ("Winter", 2, "February", 10, 30),
    ],
    "grid_capacity_report": [
        (202401, 2, 2, 12, at("2024-01-06 08:00"), 10, 20, 10 / 12, 0.6),
        (202402, 2, 2, 10, at("2024-02-01 08:00"), 10, 20, 1, 0.5),
        (202407, 1, 1, 18, at("2024-07-01 12:00"), 18, 18, 1, 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    for table, rows in TABLES.items():
        write_table(table.path_in(str(tmp_path)), table, rows)
    assert collect_sorted_rows(QUERIES[name](spark, str(tmp_path))) == EXPECTED[name]


def test_period_anomaly_counts_use_full_history_baseline(spark, tmp_path):
    rows = make_reading_series("A", "2024-01-05", DAY, [0] * 27 + [9])
    write_table(READINGS.path_in(str(tmp_path)), READINGS, rows)
    measures_df = QUERIES["dashboard_measures"](spark, str(tmp_path))
    assert collect_sorted_rows(
        measures_df, "period", "total_anomalies", "critical_anomalies"
    ) == [
        ("2024", 1, 1),
        ("2024-01", 0, 0),
        ("2024-02", 1, 1),
        ("all", 1, 1),
    ]


def test_id_with_one_percent_of_readings_is_heavy_hitter(spark, tmp_path):
    reading_counts = {"shared": 986, "busy": 10, "quiet": 4}
    rows = [
        reading(lcl_id, "2024-01-01", 1)
        for lcl_id, count in reading_counts.items()
        for _ in range(count)
    ]
    write_table(READINGS.path_in(str(tmp_path)), READINGS, rows)
    heavy_hitters_df = QUERIES["approx_chatty_meters"](spark, str(tmp_path))
    assert collect_sorted_rows(heavy_hitters_df) == [
        ("busy", 10, 1000),
        ("shared", 986, 1000),
    ]
