"""Tests for warehouse table layout, overwrites, catalog registration and text exports."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from meterlake.operators.rollups import Rollups
from meterlake.plans import loading
from meterlake.plans.catalog import set_up_catalog
from meterlake.plans.loading import load_readings
from meterlake.sources import exports
from meterlake.sources.inputs import READINGS
from meterlake.sources.loads import LoadLog
from meterlake.sources.tables import ANALYTICS_TABLES, DAILY, MONTHLY, RAW
from meterlake.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    HALF_HOUR,
    list_data_files,
    reading,
    make_readings_df,
    collect_sorted_rows,
    make_reading_series,
    stopped_at,
)
from tests.comparison import assert_same_rows


def test_raw_files_are_partitioned_by_month_and_sorted_by_id_and_time(
    spark, awkward_dir, warehouse
):
    readings_df = READINGS.read(spark, awkward_dir)
    assert load_readings(readings_df, warehouse, "first") == readings_df.count()
    assert_same_rows(warehouse.read(RAW).select(readings_df.columns), readings_df)
    for path in list_data_files(warehouse.path(RAW)):
        file_rows = pq.ParquetFile(path).read().to_pylist()
        sort_keys = [(row["lcl_id"], row["reading_datetime"]) for row in file_rows]
        assert sort_keys == sorted(sort_keys)
        assert {f"year_month={ts:%Y%m}" for _, ts in sort_keys} == {
            path.parent.parent.name
        }


@pytest.mark.parametrize(
    ("household", "minute"),
    [("id % 50", "id div 50"), ("0", "id"), ("0", "0")],
    ids=["many households", "one household", "copies of one reading"],
)
def test_large_load_keeps_rows_per_write_task_bounded(
    spark, warehouse, monkeypatch, household, minute
):
    """Large loads must use more write tasks: one that exceeds its memory spills all its rows to disk."""
    monkeypatch.setattr(loading, "READINGS_PER_WRITER", 200, raising=False)
    timestamp_expr = f"timestampadd(MINUTE, {minute}, TIMESTAMP_NTZ '2024-01-01')"
    readings_df = spark.range(4000, numPartitions=40).selectExpr(
        f"string({household}) AS lcl_id",
        f"{timestamp_expr} AS reading_datetime",
        "1D AS kwh",
        f"{timestamp_expr} AS ingested_at",
    )
    assert load_readings(readings_df, warehouse, "first") == 4000
    row_counts = [
        pq.read_metadata(path).num_rows for path in list_data_files(warehouse.path(RAW))
    ]
    assert sum(row_counts) == 4000
    assert max(row_counts) <= 400


def test_month_filter_prunes_other_partitions(spark, warehouse):
    load_readings(
        make_readings_df(spark, make_reading_series("A", "2024-01-31", DAY, [1, 2])),
        warehouse,
        "first",
    )
    for path in list_data_files(Path(warehouse.path(RAW)) / "year_month=202401"):
        path.write_bytes(b"spoiled on purpose for this test")
    assert collect_sorted_rows(warehouse.read(RAW, months=[202402]), "kwh") == [(2,)]


def test_rejects_reuse_of_completed_load_name(spark, warehouse):
    def load_single_reading(load_name: str, kwh: float) -> None:
        load_readings(
            make_readings_df(spark, [reading("A", "2024-01-01", kwh)]),
            warehouse,
            load_name,
        )

    load_single_reading("first/half", 1)
    load_single_reading("second", 2)
    with pytest.raises(FileExistsError, match="is complete"):
        load_single_reading("first/half", 3)
    assert collect_sorted_rows(warehouse.read(RAW), "kwh") == [(1,), (2,)]


def test_interrupted_load_can_be_retried(spark, warehouse):
    readings_df = make_readings_df(spark, [reading("A", "2024-01-01", 1)])
    with stopped_at(LoadLog, "note_completed"):
        load_readings(readings_df, warehouse, "first")
    load_readings(readings_df, warehouse, "first")
    assert warehouse.read(RAW).count() == 1


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for the test")

    readings_df = make_readings_df(
        spark, make_reading_series("A", "2024-01-20", HALF_HOUR, range(1000))
    )
    flaky_df = readings_df.mapInArrow(fail_on_first_attempt, readings_df.schema)
    assert warehouse.write_load(RAW, flaky_df, "flaky", gather=False) == 1000
    assert_same_rows(warehouse.read(RAW).select(readings_df.columns), readings_df)


def test_rejects_write_modes_unsupported_by_table(warehouse):
    with pytest.raises(ValueError, match="not divided by month"):
        warehouse.replace_partitions(MONTHLY, warehouse.read(MONTHLY))
    with pytest.raises(ValueError, match="does not keep versions"):
        warehouse.upsert(MONTHLY, warehouse.read(MONTHLY))
    with pytest.raises(ValueError, match="not divided into loads"):
        warehouse.write_load(DAILY, warehouse.read(DAILY), "first")


def test_does_not_overwrite_directory_not_owned_by_warehouse(warehouse):
    notes_path = Path(warehouse.path(DAILY)) / "notes.txt"
    daily_df = warehouse.read(DAILY)
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("mine")
    with pytest.raises(FileExistsError, match="not this warehouse's"):
        warehouse.replace(DAILY, daily_df)
    assert notes_path.read_text() == "mine"


def test_catalog_setup_registers_schemas_and_preserves_rows_on_rerun(spark, warehouse):
    view_name = set_up_catalog(warehouse, "typed")
    assert collect_sorted_rows(spark.table(view_name)) == [
        (0, 0, None, None, None, None, 0)
    ]
    for table in ANALYTICS_TABLES:
        column_types = dict(spark.table(f"typed.{table.name}").dtypes)
        assert column_types == table.types | table.partition_types

    load_readings(
        make_readings_df(spark, make_reading_series("A", "2024-01-31", DAY, [1, 2])),
        warehouse,
        "first",
    )
    assert collect_sorted_rows(spark.table(set_up_catalog(warehouse, "typed")))[0][
        :4
    ] == (2, 1, 3, 1.5)
    assert spark.sql("SHOW PARTITIONS typed.raw_loads").count() == 2


def test_catalog_rejects_database_owned_by_another_warehouse(spark, warehouse):
    set_up_catalog(Warehouse.scratch(spark), "taken")
    with pytest.raises(FileExistsError, match="choose another database"):
        set_up_catalog(warehouse, "taken")


def test_catalog_rejects_invalid_database_name(warehouse):
    with pytest.raises(ValueError, match="plain database name"):
        set_up_catalog(warehouse, "two words")


def test_tsv_chunks_are_bounded_and_unescaped(spark, tmp_path):
    readings_df = make_readings_df(
        spark, [reading(' é\t"B"\n', "2024-03-10 02:30", 0.25)] * 25_000
    )
    exports.write_tsv_chunks(readings_df.coalesce(1), str(tmp_path / "tsv"))
    expected_line = 'é"B"\t2024-03-10 02:30:00\t0.2500\n'.encode()
    chunks = sorted(path.read_bytes() for path in list_data_files(tmp_path))
    assert chunks == [
        expected_line * 5_000,
        expected_line * 10_000,
        expected_line * 10_000,
    ]


def test_tsv_lines_round_trip_unchanged(spark, tmp_path):
    household_id = "\N{BYTE ORDER MARK}a\rb"
    output_dir = str(tmp_path / "tsv")
    exports.write_tsv_chunks(
        make_readings_df(spark, [reading(household_id, "2024-01-01", 1)]), output_dir
    )
    expected_line = f"{household_id}\t2024-01-01 00:00:00\t1.0000"
    assert collect_sorted_rows(exports.read_tsv_chunks(spark, output_dir)) == [
        (expected_line,)
    ]


def test_json_lines_export_preserves_order_and_types(spark, tmp_path):
    daily_df = Rollups.of(
        make_readings_df(spark, make_reading_series("A", "2024-01-09", -DAY, range(9)))
    ).daily()
    trend_df = daily_df.select("reading_date", "total_kwh").orderBy("reading_date")
    exports.write_json_lines(trend_df, str(tmp_path / "json"))
    text = "".join(path.read_text() for path in sorted(list_data_files(tmp_path)))
    assert [json.loads(line) for line in text.splitlines()] == [
        {"reading_date": f"2024-01-0{day}", "total_kwh": 9 - day}
        for day in range(1, 10)
    ]
