"""Tests for batch job outputs, reported metrics and rerun behaviour."""

from datetime import date
from pathlib import Path

import pytest

from meterlake.operators.rollups import Rollups
from meterlake.plans import (
    compaction,
    detection,
    forecasting,
    gates,
    incremental,
    summaries,
)
from meterlake.plans.dashboard import Dashboard
from meterlake.plans.loading import load_readings
from meterlake.sources import tables
from meterlake.sources.inputs import FORECAST_RUNS, MESSAGES, READINGS
from meterlake.sources.loads import LoadLog
from tests.builders import (
    DAY,
    at,
    list_data_files,
    make_df,
    read_ids_from_new_files,
    make_message_body,
    reading,
    make_readings_df,
    collect_sorted_rows,
    make_reading_series,
    stopped_at,
)
from tests.comparison import assert_same_rows, get_physical_plan

INITIAL_READINGS = make_reading_series("A", "2024-01-30", DAY, [1, 2, 3, 4]) + [
    reading("C", "2024-01-15", 1)
]
LATE_READINGS = [
    reading("A", "2024-02-01 05:00", 70, "2024-04-01"),
    reading("B", "2024-03-31", 5),
]


def make_spike_series(start: str, spike: float = 9) -> list[tuple]:
    return make_reading_series("A", start, DAY, [spike] + [0] * 27)


def list_january_files(warehouse, table) -> set:
    files = list_data_files(Path(warehouse.path(table)) / "year_month=202401")
    assert files
    return files


@pytest.fixture
def late_load(spark, warehouse) -> tuple:
    """Return all raw readings and the late-arriving batch not yet included in the summaries."""
    summaries.build_summaries(make_readings_df(spark, INITIAL_READINGS), warehouse)
    load_readings(
        make_readings_df(spark, INITIAL_READINGS + LATE_READINGS), warehouse, "all"
    )
    readings = READINGS.read_path(spark, warehouse.path(tables.RAW))
    return readings, incremental.split_latest_load(readings)[1]


def test_rebuild_overwrites_existing_summaries(spark, warehouse):
    summaries.build_summaries(
        make_readings_df(spark, INITIAL_READINGS + LATE_READINGS), warehouse
    )
    counts = summaries.build_summaries(
        make_readings_df(spark, INITIAL_READINGS), warehouse
    )
    assert counts == {
        "hourly": 5,
        "daily": 5,
        "monthly": 2,
        "household": 2,
        "household_months": 3,
    }
    for table in (tables.HOURLY, tables.DAILY, tables.MONTHLY, tables.HOUSEHOLD):
        totals = warehouse.read(table).groupBy().sum("reading_count", "total_kwh")
        assert collect_sorted_rows(totals) == [(5, 11)]


def test_build_warns_and_writes_nothing_on_empty_input(spark, warehouse, caplog):
    assert summaries.build_summaries(make_readings_df(spark, []), warehouse) == {}
    assert "no readings" in caplog.text
    assert not Path(warehouse.root).exists()


def test_tercile_job_returns_tier_counts(spark, warehouse):
    tier_counts = summaries.build_tercile_households(
        make_readings_df(spark, INITIAL_READINGS + LATE_READINGS), warehouse
    )
    assert tier_counts == {"Low": 1, "Medium": 1, "High": 1}


def test_anomaly_job_overwrites_previous_results(spark, warehouse):
    counts = detection.build_anomalies(
        make_readings_df(spark, make_spike_series("2024-01-01")), warehouse
    )
    assert counts == {"anomaly_count": 1, "critical_count": 1, "high_count": 0}
    detection.build_anomalies(
        make_readings_df(spark, make_spike_series("2024-05-01")), warehouse
    )
    detected_df = warehouse.scan(tables.ANOMALIES).filter("detected_at IS NOT NULL")
    assert collect_sorted_rows(detected_df, "year_month") == [(202405,)]
    normal_readings = make_readings_df(
        spark, make_spike_series("2024-05-01", spike=0.3)
    )
    assert detection.build_anomalies(normal_readings, warehouse)["anomaly_count"] == 0


def test_grid_alerts_are_stored_separately_and_respect_threshold(spark, warehouse):
    readings = make_readings_df(
        spark, [*make_spike_series("2024-01-01"), reading("B", "2024-01-01", 1)]
    )
    assert detection.build_grid_report(readings, warehouse, alert_share=0.49) == 1
    assert collect_sorted_rows(warehouse.read(tables.GRID_ALERTS), "reading_date") == [
        (date(2024, 1, 1),)
    ]
    assert detection.build_grid_report(readings, warehouse, alert_share=0.5) == 0
    assert warehouse.read(tables.GRID_ALERTS).isEmpty()


def test_insufficient_history_preserves_existing_forecast(spark, warehouse, caplog):
    counts = forecasting.build_forecast(
        make_readings_df(spark, make_spike_series("2024-01-01")), warehouse
    )
    assert counts == {"total_rows": 58, "future_rows": 30}
    forecasting.build_forecast(make_readings_df(spark, INITIAL_READINGS), warehouse)
    assert "needs 7 days" in caplog.text
    assert (
        warehouse.read(tables.FORECAST).filter("generated_at IS NOT NULL").count() == 58
    )


@pytest.mark.parametrize(
    ("merge", "table", "rebuild"),
    [
        (incremental.rebuild_hourly_months, tables.HOURLY, Rollups.hourly),
        (incremental.merge_daily, tables.DAILY, Rollups.daily),
        (incremental.merge_households, tables.HOUSEHOLD, Rollups.households),
    ],
)
def test_merge_is_idempotent_and_preserves_unaffected_partitions(
    warehouse, late_load, merge, table, rebuild
):
    readings, late_batch = late_load
    partitioned_table = table if table.month_of else tables.HOUSEHOLD_MONTHS
    files_before = list_january_files(warehouse, partitioned_table)
    for _ in range(2):
        merge(readings, late_batch, warehouse)
        assert_same_rows(warehouse.read(table), rebuild(Rollups.of(readings)))
    assert list_january_files(warehouse, partitioned_table) == files_before


@pytest.mark.parametrize(
    "merge",
    [
        incremental.rebuild_hourly_months,
        incremental.merge_daily,
        incremental.merge_households,
    ],
)
def test_merge_does_not_read_unaffected_partitions(spark, warehouse, late_load, merge):
    for path in list_january_files(warehouse, tables.RAW):
        path.write_bytes(b"spoiled on purpose for this test")
    merge(warehouse.readings(), make_readings_df(spark, LATE_READINGS), warehouse)


def test_merge_writes_only_households_in_batch(spark, warehouse):
    existing_rows = [reading(f"H{i}", "2024-01-01", 1) for i in range(50)]
    batch_rows = [reading(f"H{i % 3}", f"2024-01-02 00:{i:02}", 1) for i in range(30)]
    summaries.build_households(make_readings_df(spark, existing_rows), warehouse)
    files_before = list_data_files(warehouse.root)
    input_dfs = make_readings_df(spark, existing_rows + batch_rows), make_readings_df(
        spark, batch_rows
    )
    assert incremental.merge_households(*input_dfs, warehouse).count() == 50
    # Each updated household gets one row in the household table and one in its monthly aggregates.
    assert read_ids_from_new_files(files_before, warehouse.root) == sorted(
        ["H0", "H1", "H2"] * 2
    )


def test_merge_rejects_table_with_tercile_tiers(warehouse, late_load):
    summaries.build_tercile_households(late_load[0], warehouse)
    with pytest.raises(gates.GateError, match="terciles"):
        incremental.merge_households(*late_load, warehouse)


def test_dashboard_cards_count_households_in_selected_month(spark, warehouse):
    summaries.build_summaries(
        make_readings_df(spark, INITIAL_READINGS + LATE_READINGS), warehouse
    )
    cards = [
        Dashboard(warehouse, 2024, month).cards().first() for month in (None, 1, 3)
    ]
    assert [card.total_households for card in cards] == [3, 2, 1]


def test_refresh_restores_parity_for_stale_months(warehouse, late_load):
    readings, _ = late_load

    def get_stale_months() -> set:
        stale_df = gates.check_parity(readings, warehouse).filter("NOT in_parity")
        return {row.year_month for row in stale_df.collect()}

    files_before = list_january_files(warehouse, tables.HOURLY)
    assert get_stale_months() == {202402, 202403}
    assert incremental.refresh_summaries(readings, warehouse) == [202402, 202403]
    assert get_stale_months() == set()
    assert incremental.refresh_summaries(readings, warehouse) == []
    assert list_january_files(warehouse, tables.HOURLY) == files_before


def test_compaction_rerun_rewrites_only_partitions_with_new_rows(spark, warehouse):
    assert (
        compaction.compact(
            make_readings_df(spark, INITIAL_READINGS + INITIAL_READINGS), warehouse
        )
        == 5
    )
    files_before = list_january_files(warehouse, tables.COMPACTED)
    updated_readings = make_readings_df(
        spark,
        [
            *INITIAL_READINGS,
            *INITIAL_READINGS,
            reading("A", "2024-02-02", 0, "2024-04-01"),
        ],
    )
    assert [compaction.compact(updated_readings, warehouse) for _ in range(2)] == [2, 0]
    assert list_january_files(warehouse, tables.COMPACTED) == files_before
    february_df = warehouse.read(tables.COMPACTED, [202402])
    assert collect_sorted_rows(february_df, "kwh", "copies", "conflicting") == [
        (0, 3, True),
        (3, 2, False),
    ]


def test_backlog_merge_is_idempotent_and_order_independent(spark, warehouse):
    def make_backlog(offset: int, kwh: float):
        sent_at = at("2024-06-01") + offset * DAY
        value = make_message_body("A", "2024-02-01", kwh)
        return make_df(spark, MESSAGES.schema, [(0, offset, sent_at, None, value)])

    readings = make_readings_df(spark, INITIAL_READINGS + INITIAL_READINGS)
    older_backlog = make_backlog(1, 9)
    newer_backlog = make_backlog(2, 8)
    compaction.merge_backlog(readings, newer_backlog, warehouse)
    merged_rows = collect_sorted_rows(warehouse.read(tables.CORRECTED))
    files_before = list_january_files(warehouse, tables.CORRECTED)
    assert [row[2] for row in merged_rows] == [1, 2, 8, 4, 1]
    for messages in (older_backlog, newer_backlog):
        compaction.merge_backlog(readings, messages, warehouse)
        assert collect_sorted_rows(warehouse.read(tables.CORRECTED)) == merged_rows
    assert list_january_files(warehouse, tables.CORRECTED) == files_before

    compaction.merge_backlog(
        make_readings_df(spark, INITIAL_READINGS + INITIAL_READINGS + LATE_READINGS),
        older_backlog.limit(0),
        warehouse,
    )
    assert [
        row[2] for row in collect_sorted_rows(warehouse.read(tables.CORRECTED))
    ] == [1, 2, 8, 70, 4, 5, 1]


def test_backlog_is_merged_and_written_with_one_shuffle(spark, warehouse, monkeypatch):
    """Duplicate keys are partially aggregated before the shuffle, and the write adds no sort."""
    readings = make_readings_df(spark, INITIAL_READINGS + INITIAL_READINGS)
    plans = []
    original_write = type(readings).write.fget

    def capture_write_plan(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(type(readings), "write", property(capture_write_plan))
    message = 0, 1, at("2024-06-01"), None, make_message_body("A", "2024-02-01", 9)
    compaction.merge_backlog(
        readings, make_df(spark, MESSAGES.schema, [message]), warehouse
    )
    operators = [
        line.split()[1] for line in "".join(plans).splitlines() if line.startswith("(")
    ]
    assert [
        operator for operator in operators if operator.startswith(("Sort", "Exchange"))
    ] == [
        "Sort",
        "SortAggregate",
        "Exchange",
        "Sort",
        "SortAggregate",
    ]


def test_backlog_merge_handles_nulls_duplicates_and_blank_ids(spark, warehouse):
    # The readings and malformed messages are synthetic.
    timestamp = at("2024-02-01")
    later_timestamp = at("2024-03-01")
    rows = [
        ("A", timestamp, 3.0, timestamp),
        ("A", timestamp, 1.0, later_timestamp),
        ("A", timestamp, 2.0, later_timestamp),
    ] * 2
    rows += [
        ("B", timestamp, None, None),
        (None, timestamp, 4.0, timestamp),
        (None, timestamp, 5.0, None),
    ]
    values = [
        make_message_body("A", timestamp, 7),
        make_message_body("A", timestamp, 2),
        make_message_body("B", timestamp, 6),
    ]
    values += [make_message_body("", later_timestamp, 8), None, b"", b"{"]
    messages = [
        (0, offset, later_timestamp, None, value) for offset, value in enumerate(values)
    ] * 2
    for backlog in (messages, messages, []):
        backlog = make_df(spark, MESSAGES.schema, backlog)
        compaction.merge_backlog(make_readings_df(spark, rows), backlog, warehouse)
        columns = "year_month", "lcl_id", "kwh", "previous_kwh", "action", "copies"
        assert collect_sorted_rows(warehouse.scan(tables.CORRECTED), *columns) == [
            (202402, None, 4, 4, None, 2),
            (202402, "A", 2, 2, "unchanged", 6),
            (202402, "B", 6, None, "updated", 1),
            (202403, "", 8, None, "inserted", 0),
        ]


def test_older_forecast_run_does_not_overwrite_newer_run(spark, warehouse):
    def make_forecast_run(generated_at: str, kwh: float, *days: date):
        rows = [
            ("A", day, "Profile", None, kwh, 0, 9, at(generated_at)) for day in days
        ]
        return make_df(spark, FORECAST_RUNS.schema, rows)

    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2), date(2024, 2, 3)]
    compaction.merge_forecast_runs(
        make_forecast_run("2024-01-20", 2, *days[:3]), warehouse
    )
    compaction.merge_forecast_runs(
        make_forecast_run("2024-01-10", 5, *days[2:]), warehouse
    )
    stored_rows = collect_sorted_rows(
        warehouse.read(tables.HOUSEHOLD_FORECASTS), "forecast_date", "forecast_kwh"
    )
    assert stored_rows == list(zip(days, [2, 2, 2, 5], strict=True))


def test_forecast_merge_rerun_does_not_double_count_versions(spark, warehouse):
    forecast = "A", date(2024, 2, 1), "Profile", None, 1, 0, 9
    first_run, second_run = (
        make_df(spark, FORECAST_RUNS.schema, [(*forecast, at(day))] * 2)
        for day in ("2024-01-10", "2024-01-20")
    )
    with stopped_at(LoadLog, "note_completed"):
        compaction.merge_forecast_runs(first_run, warehouse)
    for run in (first_run, second_run, first_run, second_run):
        compaction.merge_forecast_runs(run, warehouse)
    assert collect_sorted_rows(
        warehouse.read(tables.HOUSEHOLD_FORECASTS), "versions"
    ) == [(4,)]
