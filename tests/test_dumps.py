"""Tests for validating and loading the collectors' daily dumps."""

import pytest

from meterlake.operators.dumps import check_integrity
from meterlake.plans.loading import read_dump_readings, load_dumps
from meterlake.sources.inputs import DUMP_FILES, DUMP_LINES
from meterlake.sources.tables import DUMP_LOADS, RAW
from meterlake.sources.warehouse import Warehouse
from tests.builders import CSV_HEADER, at, list_data_files, collect_sorted_rows

EXPECTED_LOADED_ROWS = [
    (1, 2, "A", at("2024-03-01 10:00"), 0.5),
    (1, 6, "B", at("2024-04-01"), 1),
    (2, 2, 'flat "B", é', at("2024-03-10 02:30"), 0.25),
]


@pytest.fixture
def lines(spark, awkward_dir):
    return DUMP_LINES.read(spark, awkward_dir)


@pytest.mark.parametrize("lines_per_block", [1, 2, 1000])
def test_integrity_status_is_independent_of_block_size(
    spark, awkward_dir, lines, lines_per_block
):
    checks_df = check_integrity(
        DUMP_FILES.read(spark, awkward_dir), lines, lines_per_block
    )
    assert dict(collect_sorted_rows(checks_df, "file_id", "status")) == {
        1: "ok",
        2: "ok",
        3: "wrong_checksum",
        4: "ok",
        5: "wrong_length",
        6: "unlisted",
        8: "missing",
        9: "missing",
    }


def test_each_file_is_parsed_with_its_own_header_and_reported(lines, warehouse):
    report_df = load_dumps(lines, warehouse)
    assert collect_sorted_rows(read_dump_readings(warehouse)) == EXPECTED_LOADED_ROWS
    assert collect_sorted_rows(report_df.drop("header", "loaded_at")) == [
        (1, False, 5, 2, 3),
        (2, False, 2, 1, 1),
        (3, True, 1, 0, 1),
        (4, False, 0, 0, 0),
        (5, True, 1, 0, 1),
        (6, True, 1, 0, 1),
    ]
    rejected_headers = dict(
        collect_sorted_rows(report_df.filter("refused"), "file_id", "header")
    )
    assert rejected_headers == {3: CSV_HEADER.lower(), 5: None, 6: ""}
    ingested_df = warehouse.scan(RAW).filter("ingested_at IS NOT NULL")
    assert collect_sorted_rows(ingested_df, "year_month") == [
        (202403,),
        (202403,),
        (202404,),
    ]


def test_already_loaded_files_are_skipped(lines, warehouse):
    load_dumps(lines.filter("file_id = 2"), warehouse)
    assert collect_sorted_rows(load_dumps(lines, warehouse), "file_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    files_before = list_data_files(warehouse.root)
    assert load_dumps(lines, warehouse).isEmpty()
    assert list_data_files(warehouse.root) == files_before
    assert collect_sorted_rows(read_dump_readings(warehouse)) == EXPECTED_LOADED_ROWS


def test_rerun_after_failed_report_write_creates_no_duplicates(lines, warehouse):
    class InterruptedWarehouse(Warehouse):
        def write_load(self, table, rows, load_id, gather=True):
            if table is DUMP_LOADS:
                raise InterruptedError
            return super().write_load(table, rows, load_id, gather)

    with pytest.raises(InterruptedError):
        load_dumps(
            lines.filter("file_id = 1"),
            InterruptedWarehouse(warehouse.spark, warehouse.root),
        )
    report_df = load_dumps(lines, warehouse)
    assert collect_sorted_rows(read_dump_readings(warehouse)) == EXPECTED_LOADED_ROWS
    assert collect_sorted_rows(report_df.filter("file_id = 1"), "loaded_lines") == [
        (2,)
    ]
