"""Tests for compacting loads into monthly files and keeping the catalog in sync. Crashes are simulated."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterlake.plans import flows, incremental
from meterlake.plans.catalog import generate_database_name, set_up_catalog
from meterlake.plans.folding import compact_raw_table, read_compacted_raw
from meterlake.sources import files, loads
from meterlake.sources import warehouse as warehouse_module
from meterlake.sources.catalog import CatalogEntry
from meterlake.sources.inputs import MESSAGES
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import ANALYTICS_TABLES, ANOMALIES, HOUSEHOLD, RAW
from meterlake.sources.topics import FolderTopic
from meterlake.streaming.landing import start_landing
from meterlake.streaming.runner import StreamSetup
from tests.builders import (
    DAY,
    list_data_files,
    make_message_body,
    reading,
    make_readings_df,
    collect_sorted_rows,
    make_reading_series,
    stopped_at,
    write_table,
)

TWO_MONTH_READINGS = [
    reading("B", "2024-01-31", 1),
    *make_reading_series("A", "2024-01-31", DAY, [2, 3]),
]


def write_stream_loads(warehouse, *batch_ids: int, rows=TWO_MONTH_READINGS) -> None:
    for batch_id in batch_ids:
        batch_df = make_readings_df(warehouse.spark, rows).coalesce(1)
        warehouse.write_load(
            RAW, batch_df, loads.format_load_id("stream-test", batch_id), gather=False
        )


def folders(warehouse) -> list[str]:
    root = Path(warehouse.path(RAW))
    return sorted(
        str(path.relative_to(root)) for path in root.glob("year_month=*/load_id=*")
    )


def test_compaction_preserves_rows_in_one_sorted_file_per_month(warehouse):
    write_stream_loads(warehouse, 0, 1, 2)
    rows_before = collect_sorted_rows(warehouse.read(RAW))
    assert collect_sorted_rows(compact_raw_table(warehouse)) == [
        (202401, 6, 3, 6, 1),
        (202402, 3, 3, 3, 1),
    ]
    assert (
        collect_sorted_rows(read_compacted_raw(warehouse), *RAW.types)
        == rows_before
        == collect_sorted_rows(warehouse.read(RAW))
    )
    [january_file] = list_data_files(Path(warehouse.path(RAW)) / "year_month=202401")
    assert pq.ParquetFile(january_file).read()["lcl_id"].to_pylist() == list("AAABBB")

    write_stream_loads(warehouse, 3, rows=TWO_MONTH_READINGS[2:])
    assert collect_sorted_rows(compact_raw_table(warehouse)) == [
        (202401, 6, 1, 6, 1),
        (202402, 4, 2, 4, 1),
    ]
    assert january_file.exists() and len(folders(warehouse)) == 2


def test_directory_count_scales_with_months_not_batches(warehouse):
    write_stream_loads(replace(warehouse, loads_per_fold=3), *range(10))
    assert len(folders(warehouse)) == 4 and len(warehouse.log(RAW).completed()) == 1
    assert warehouse.read(RAW).count() == 30


def test_replaying_compacted_batch_and_recompacting_are_idempotent(warehouse):
    write_stream_loads(warehouse, 0, 1)
    warehouse.fold(RAW)
    files_before = list_data_files(warehouse.path(RAW))
    write_stream_loads(warehouse, 1)
    assert warehouse.read(RAW).count() == 6
    assert warehouse.fold(RAW) == 0
    assert list_data_files(warehouse.path(RAW)) == files_before


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (files, "rename"),
        (CatalogEntry, "show"),
        (CatalogEntry, "forget"),
        (files, "remove_if_own"),
    ],
)
def test_interrupted_compaction_preserves_rows(spark, warehouse, owner, step):
    view = set_up_catalog(warehouse, generate_database_name())

    def get_row_counts() -> set[int]:
        return {warehouse.read(RAW).count(), spark.table(view).first().total_readings}

    write_stream_loads(warehouse, 0, 1)
    with stopped_at(owner, step):
        warehouse.fold(RAW)
    assert get_row_counts() == {6}
    write_stream_loads(warehouse, 2)
    warehouse.fold(RAW)
    assert get_row_counts() == {9} and len(folders(warehouse)) == 2


def test_only_first_concurrent_compaction_to_finish_commits(warehouse):
    def merge_with_concurrent_compaction(rows):
        snapshot_df = materialize(rows)
        write_stream_loads(warehouse, 1)
        warehouse.fold(RAW)
        return snapshot_df

    write_stream_loads(warehouse, 0)
    with pytest.raises(FileExistsError):
        warehouse.fold(RAW, merge=merge_with_concurrent_compaction)
    assert warehouse.read(RAW).count() == 6
    assert warehouse.fold(RAW) == 0 and len(folders(warehouse)) == 2


def test_uncommitted_batch_is_not_compacted(warehouse):
    write_stream_loads(warehouse, 0)
    with stopped_at(loads.LoadLog, "note_completed"):
        write_stream_loads(warehouse, 1, rows=TWO_MONTH_READINGS[:2])
    assert warehouse.fold(RAW) == 3
    write_stream_loads(warehouse, 1)
    assert warehouse.read(RAW).count() == 6


def test_compaction_fails_when_committed_rows_are_missing(warehouse):
    write_stream_loads(warehouse, 0)
    min(list_data_files(warehouse.path(RAW))).unlink()
    with pytest.raises(OSError, match="missing"):
        warehouse.fold(RAW)


def test_directories_from_another_run_are_superseded_but_not_removed(
    warehouse, monkeypatch
):
    write_stream_loads(warehouse, 0, 1)
    load_dirs = folders(warehouse)
    monkeypatch.setattr(files, "_made_in_this_run", set())
    warehouse.fold(RAW)
    assert warehouse.superseded(RAW) == load_dirs and set(load_dirs) < set(
        folders(warehouse)
    )
    assert warehouse.read(RAW).count() == 6


def test_large_monthly_files_are_not_rewritten(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "SETTLED_BYTES", 1)
    for batch_id in (0, 1):
        write_stream_loads(warehouse, batch_id)
        assert warehouse.fold(RAW) == 3
    assert warehouse.read(RAW).count() == 6


def test_catalog_reflects_every_write_after_initial_setup(spark, warehouse, tmp_path):
    database = generate_database_name()
    topic_dir = tmp_path / "topic"
    view = set_up_catalog(warehouse, database)

    def assert_catalog_in_sync(
        reading_count: int, anomaly_count: int, tables=(RAW, ANOMALIES)
    ) -> None:
        kpis = spark.table(view).first()
        assert (kpis.total_readings, kpis.total_anomalies) == (
            reading_count,
            anomaly_count,
        )
        for table in tables:
            catalog_df = spark.table(f"{database}.{table.name}")
            assert collect_sorted_rows(catalog_df, *table.types) == collect_sorted_rows(
                warehouse.read(table)
            )

    topic_dir.mkdir()
    setup = StreamSetup(
        FolderTopic(str(topic_dir)), warehouse, str(tmp_path / "progress"), None
    )
    for batch_id, (household_id, start) in enumerate(
        [("A", "2024-01-01"), ("B", "2024-03-01")]
    ):
        rows = make_reading_series(household_id, start, DAY, [9] + [0] * 27)
        messages = [
            (batch_id, offset, row[1], None, make_message_body(*row[:3]))
            for offset, row in enumerate(rows)
        ]
        write_table(topic_dir / f"{batch_id}.parquet", MESSAGES, messages)
        start_landing(setup).awaitTermination()
        assert_catalog_in_sync(28 * (batch_id + 1), batch_id)
        flows.run_daily(warehouse)
        assert_catalog_in_sync(28 * (batch_id + 1), batch_id + 1, ANALYTICS_TABLES)

    late_rows = [reading("A", "2024-01-02 12:00", 0.1)]
    write_stream_loads(warehouse, 0, rows=late_rows)
    incremental.merge_households(
        warehouse.readings(), make_readings_df(spark, late_rows), warehouse
    )
    assert_catalog_in_sync(57, 2, [HOUSEHOLD])
    for table in (RAW, HOUSEHOLD):
        warehouse.fold(table)
    assert_catalog_in_sync(57, 2, [RAW, HOUSEHOLD])
    assert collect_sorted_rows(warehouse.read(HOUSEHOLD), "reading_count") == [
        (28,),
        (29,),
    ]
