"""Tests for quality gate and stage failures in the daily flow. All failures are simulated."""

from pathlib import Path

import pytest

from meterlake.plans import flows, gates
from meterlake.plans.catalog import generate_database_name
from meterlake.plans.gates import GateError
from meterlake.plans.publish import publish_csv
from meterlake.queries.listing import QUERIES
from meterlake.sources import tables
from meterlake.sources.inputs import READINGS, InputTable
from meterlake.sources.topics import FolderTopic
from meterlake.sources.warehouse import Warehouse
from tests.builders import (
    CSV_HEADER,
    DAY,
    collect_sorted_rows,
    make_reading_series,
    write_table,
)

EXPECTED_ROW_COUNTS = {
    "raw": 28,
    "hourly": 28,
    "daily": 28,
    "monthly": 1,
    "household": 1,
    "anomalies": 1,
    "forecast": 58,
}


@pytest.fixture
def raw_path(tmp_path) -> str:
    rows = make_reading_series("A", "2024-01-01", DAY, [9] + [0] * 27)
    return write_table(READINGS.path_in(str(tmp_path)), READINGS, rows)


def inject_write_failures(
    warehouse: Warehouse, failing_table: tables.Table, failure_count: int
) -> Warehouse:
    """Return a warehouse that raises after each of the first `failure_count` writes to `failing_table`."""
    failures = [OSError("The disk went away")] * failure_count

    class FailingWarehouse(Warehouse):
        def replace(self, table, rows):
            result = super().replace(table, rows)
            if table is failing_table and failures:
                raise failures.pop()
            return result

    return FailingWarehouse(warehouse.spark, warehouse.root)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        ("daily_analytics_run", 3),
        ("dashboard_measures", 3),
        ("daily_grid_report", 3),
        ("grid_surges", 3),
        # The view itself performs one more scan, reading the files directly by path.
        ("kpi_view", 2),
        ("daily_rollup_upsert", 4),
        ("hourly_month_rebuild", 4),
        ("household_summary_upsert", 4),
        ("grid_capacity_report", 1),
    ],
)
def test_readings_scan_count(spark, raw_path, monkeypatch, query, scans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    readings_df = READINGS.read_path(spark, raw_path).repartition(7)
    instrumented_df = readings_df.mapInArrow(count_rows, readings_df.schema)
    monkeypatch.setattr(InputTable, "read_path", lambda *_: instrumented_df)
    QUERIES[query](spark, str(Path(raw_path).parent)).collect()
    # Any remainder comes from a quality gate reading only the first partition.
    assert rows_read.value // EXPECTED_ROW_COUNTS["raw"] == scans


@pytest.mark.parametrize(
    ("module", "name"),
    [(gates, "check_source"), (gates, "require_readings"), (flows, "row_counts")],
)
def test_failed_quality_gate_is_retried_once(
    warehouse, raw_path, monkeypatch, module, name
):
    original_check = getattr(module, name)
    failures = [OSError("The disk went away")]

    def fail_once(*args):
        if failures:
            raise failures.pop()
        return original_check(*args)

    monkeypatch.setattr(module, name, fail_once)
    assert (
        dict(
            collect_sorted_rows(
                flows.run_daily(warehouse, raw_path, retry_delay_seconds=0)
            )
        )
        == EXPECTED_ROW_COUNTS
    )


def test_failed_stage_is_retried_once_without_duplicating_rows(warehouse, raw_path):
    counts_df = flows.run_daily(
        inject_write_failures(warehouse, tables.DAILY, 1),
        raw_path,
        retry_delay_seconds=0,
    )
    assert dict(collect_sorted_rows(counts_df)) == EXPECTED_ROW_COUNTS


def test_stage_that_fails_twice_blocks_downstream_stages(warehouse, raw_path):
    with pytest.raises(OSError, match="disk"):
        flows.run_daily(
            inject_write_failures(warehouse, tables.DAILY, 2),
            raw_path,
            retry_delay_seconds=0,
        )
    assert not warehouse.has(tables.ANOMALIES) and not warehouse.has(tables.FORECAST)


def test_forecast_does_not_depend_on_anomaly_stage(warehouse, raw_path):
    with pytest.raises(OSError, match="disk"):
        flows.run_daily(
            inject_write_failures(warehouse, tables.ANOMALIES, 2),
            raw_path,
            retry_delay_seconds=0,
        )
    assert warehouse.read(tables.FORECAST).count() == EXPECTED_ROW_COUNTS["forecast"]


def test_missing_source_fails_flow_before_any_write(warehouse, raw_path, tmp_path):
    with pytest.raises(FileNotFoundError, match="export.csv"):
        flows.run_daily(
            warehouse, raw_path, source=f"{tmp_path}/export.csv", retry_delay_seconds=0
        )
    assert not Path(warehouse.root).exists()


def test_run_from_csv_fails_when_sent_and_landed_counts_differ(
    spark, warehouse, tmp_path
):
    source = tmp_path / "export.csv"
    topic = FolderTopic(str(tmp_path / "topic"))
    source.write_text(f"{CSV_HEADER}\nA,2024-01-01,1\n")
    publish_csv(spark, str(source), topic)
    with pytest.raises(GateError, match="1 messages were sent but 2 rows landed"):
        flows.run_from_csv(str(source), topic, warehouse)
    assert not warehouse.has(tables.DAILY)


def test_run_from_csv_ingests_large_export_in_few_batches(warehouse, tmp_path):
    source = tmp_path / "export.csv"
    source.write_text(
        "\n".join([CSV_HEADER, *(f"A,2024-01-0{day},1" for day in range(1, 9))])
    )
    topic = FolderTopic(
        str(tmp_path / "topic"), messages_per_batch=1, messages_per_file=1
    )
    kpis_df = flows.run_from_csv(
        str(source), topic, warehouse, database=generate_database_name()
    )
    assert kpis_df.first().total_readings == 8
    assert list(warehouse.log(tables.RAW).completed().values()) == [2] * 4
