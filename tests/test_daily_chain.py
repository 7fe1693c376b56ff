"""Tests for dump ingestion, next-day forecasts and the daily grid report pipeline.

The tampered files and failures in these tests are synthetic.
"""

import hashlib
import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.operators import boosting, gaps, meter_faults, quality
from meterlake.operators.forecast import daily_demand
from meterlake.operators.rollups import Rollups
from meterlake.plans import daily_chain, incremental, next_day
from meterlake.plans.catalog import generate_database_name
from meterlake.plans.gates import GateError
from meterlake.plans.intake import ingest_dumps
from meterlake.plans.loading import load_readings
from meterlake.queries.models import boosted_forecast_publish_job
from meterlake.session import get_core_count, get_shuffle_partitions
from meterlake.sources import tables
from meterlake.sources.inputs import DUMP_FILES, DUMP_LINES
from meterlake.sources.warehouse import Warehouse
from tests.builders import (
    CSV_HEADER,
    DAY,
    at,
    make_df,
    reading,
    make_readings_df,
    collect_sorted_rows,
    make_reading_series,
)
from tests.comparison import get_physical_plan

VALID_CSV = (
    f"{CSV_HEADER}\nA,2024-02-01 00:00,1\nA,2024-02-01 00:10,2\nB,2024-02-02,4\nB,,1\n"
)
ORIGINAL_CSV = f"{CSV_HEADER}\r\nC,2024-02-01,8\r\n"
TAMPERED_CSV = ORIGINAL_CSV.replace("8", "9")
SINGLE_TREE_SETTINGS = boosting.BoostingSettings(trees=1, min_leaf_examples=1)


def make_manifest_df(spark, *contents: str):
    rows = [
        (
            file_id,
            "dump.csv",
            "north",
            date(2024, 2, file_id),
            None,
            content.count("\n"),
            hashlib.sha256(content.encode()).hexdigest().upper(),
        )
        for file_id, content in enumerate(contents, start=1)
    ]
    return make_df(spark, DUMP_FILES.schema, rows)


def test_ingestion_quarantines_invalid_dumps_and_loads_them_once_fixed(
    spark, warehouse, tmp_path
):
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    file_contents = {
        "1.csv": VALID_CSV,
        "2-north.csv": TAMPERED_CSV,
        "3.csv": "a,b\n",
        "notes.txt": "hello",
    }
    for name, content in file_contents.items():
        (dump_dir / name).write_bytes(content.encode())
    manifest_df = make_manifest_df(
        spark, VALID_CSV, ORIGINAL_CSV, "a,b\n", "never sent\n"
    )

    assert collect_sorted_rows(ingest_dumps(str(dump_dir), manifest_df, warehouse)) == [
        (1, "loaded", len(VALID_CSV), 3, 7, 1, 47 + 48),
        (2, "wrong_checksum", len(TAMPERED_CSV), 0, 0, 0, 0),
        (3, "bad_header", 4, 0, 0, 0, 0),
        (4, "missing", 0, 0, 0, 0, 0),
    ]
    (dump_dir / "2-north.csv").write_bytes(ORIGINAL_CSV.encode())
    rerun_report_df = ingest_dumps(str(dump_dir), manifest_df, warehouse)
    assert collect_sorted_rows(
        rerun_report_df.filter("status = 'loaded'"), "file_id", "loaded_rows"
    ) == [(1, 3), (2, 1)]
    assert collect_sorted_rows(warehouse.read(tables.RAW), "kwh") == [
        (1,),
        (2,),
        (4,),
        (8,),
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.DUMP_QUARANTINE), "file_id", "status", "content"
    ) == [
        (None, "unlisted", b"hello"),
        (2, "wrong_checksum", TAMPERED_CSV.encode()),
        (3, "bad_header", b"a,b\n"),
    ]


def test_ingestion_lists_and_reads_many_small_dumps_per_task(spark, tmp_path):
    session = spark.newSession()
    open_cost_key = "spark.sql.files.openCostInBytes"
    session.conf.unset(open_cost_key)
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    dump_count = 10 * max(get_core_count(session), get_shuffle_partitions(session))
    for file_id in range(1, dump_count + 1):
        partition_dir = tmp_path / "dumps" / f"file_id={file_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "dump.csv").write_bytes(VALID_CSV.encode())

    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=-1)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    report_df = ingest_dumps(
        str(tmp_path / "dumps"), make_manifest_df(session, VALID_CSV), warehouse
    )
    assert collect_sorted_rows(report_df.groupBy("status").count()) == [
        ("loaded", 1),
        ("unlisted", dump_count - 1),
    ]

    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in tracker.getJobIdsForGroup()
        if job_id > last_job_id
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= dump_count / 5
    assert session.conf.get(open_cost_key, None) is None


def test_ingestion_uses_latest_file_per_id_and_handles_malformed_files(
    spark, warehouse, tmp_path
):
    # Synthetic edge cases: a duplicate ID, an empty file, invalid UTF-8 and files without an ID.
    invalid_utf8 = f"{CSV_HEADER}\n\nD,2024-02-03,1\n".encode() + b"\xff"
    file_contents = {
        "1-old.csv": TAMPERED_CSV.encode(),
        "1-new.csv": ORIGINAL_CSV.encode(),
        "2.csv": b"",
        "3.csv": invalid_utf8,
        "a.txt": b"hello",
        "b.txt": b"hello",
    }
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    for mtime, (name, content) in enumerate(file_contents.items(), start=1):
        (dump_dir / name).write_bytes(content)
        os.utime(dump_dir / name, (mtime, mtime))
    no_checksum_row = (3, "dump.csv", "north", date(2024, 2, 3), None, None, None)
    manifest_df = make_manifest_df(spark, ORIGINAL_CSV, "").union(
        make_df(spark, DUMP_FILES.schema, [no_checksum_row])
    )

    assert collect_sorted_rows(ingest_dumps(str(dump_dir), manifest_df, warehouse)) == [
        (1, "loaded", len(ORIGINAL_CSV), 1, 8, 0, 47),
        (2, "missing", 0, 0, 0, 0, 0),
        (3, "loaded", len(invalid_utf8), 1, 1, 2, 47),
    ]
    assert collect_sorted_rows(warehouse.read(tables.DUMP_QUARANTINE), "file_id") == [
        (None,),
        (None,),
    ]


def test_ingestion_raises_on_missing_directory(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="Folder of dumps not found"):
        ingest_dumps(str(tmp_path / "dumps"), make_manifest_df(spark), warehouse)


def test_saved_model_matches_trained_model_and_republishing_overwrites(
    spark, warehouse
):
    rows = make_reading_series(
        "A", "2024-01-01", DAY, [1, 2, 4] * 7
    ) + make_reading_series("B", "2024-01-01", DAY, [5] * 17)
    rows += [
        reading("gone", "2024-01-02", 1),
        reading("A", "2052-01-01", 9, "2024-01-05"),
    ]
    readings_df = make_readings_df(spark, rows)
    model_dir = next_day.default_model_dir(warehouse)
    assert (
        next_day.train_model(readings_df, model_dir, settings=SINGLE_TREE_SETTINGS)[
            "last_date"
        ]
        == "2024-01-21"
    )
    for last_date in (None, date(2024, 1, 20), None):
        assert (
            next_day.publish_forecasts(readings_df, warehouse, model_dir, last_date)
            == 2
        )

    forecasts_df = warehouse.read(tables.NEXT_DAY_FORECASTS).filter(
        "generated_at IS NOT NULL"
    )
    assert collect_sorted_rows(
        forecasts_df, "lcl_id", "forecast_date", "recent_days"
    ) == [
        ("A", date(2024, 1, 21), 7),
        ("A", date(2024, 1, 22), 7),
        ("B", date(2024, 1, 21), 4),
        ("B", date(2024, 1, 22), 3),
    ]
    demand_df = daily_demand(
        readings_df.filter("year(reading_datetime) = 2024"), ["lcl_id"], None
    )
    examples_df = boosting.build_next_day_examples(demand_df, "lcl_id")
    expected_df = boosting.predict(
        boosting.train(examples_df, "lcl_id", SINGLE_TREE_SETTINGS), examples_df
    )
    published_kwh = (
        forecasts_df.filter("lcl_id = 'A' AND forecast_date = '2024-01-22'")
        .first()
        .forecast_kwh
    )
    assert (
        published_kwh
        == expected_df.filter("reading_date = '2024-01-22'").first().predicted_kwh
    )


def test_forecast_falls_back_to_recent_mean_without_training_examples(spark, warehouse):
    readings_df = make_readings_df(
        spark, make_reading_series("A", "2024-01-01", 2 * DAY, [1, 4])
    )
    next_day.train_model(readings_df, warehouse.folder("models"))
    next_day.publish_forecasts(readings_df, warehouse, warehouse.folder("models"))
    forecasts_df = warehouse.read(tables.NEXT_DAY_FORECASTS)
    assert collect_sorted_rows(forecasts_df, "recent_kwh", "forecast_kwh") == [
        (2.5, 2.5)
    ]


def test_published_forecasts_are_close_to_recent_consumption(spark, large_sample_dir):
    published_df = boosted_forecast_publish_job(spark, large_sample_dir).filter(
        "recent_kwh > 0"
    )
    ratios = np.array(
        [row.forecast_kwh / row.recent_kwh for row in published_df.collect()]
    )
    assert len(ratios) >= 50 and 0.8 <= np.median(ratios) <= 1.35
    assert (
        np.mean((ratios >= 0.5) & (ratios <= 2)) >= 0.8 and np.mean(ratios != 1) > 0.9
    )


@pytest.fixture
def run_chain(spark, warehouse):
    history = make_reading_series("A", "2024-01-01", 2 * DAY, [9] + [0] * 14)
    load_readings(make_readings_df(spark, history), warehouse, "history")
    lines = [
        (file_id, line_no, line)
        for file_id, content in [(1, VALID_CSV), (2, TAMPERED_CSV)]
        for line_no, line in enumerate(content.split("\n")[:-1], start=1)
    ]
    input_dfs = make_manifest_df(spark, VALID_CSV, ORIGINAL_CSV, "awaited\n"), make_df(
        spark, DUMP_LINES.schema, lines
    )
    return lambda database: daily_chain.run_daily_pipeline(
        *input_dfs, warehouse, database=database, retry_delay_seconds=0
    )


def test_pipeline_skips_tampered_dump_and_is_idempotent(spark, warehouse, run_chain):
    database = generate_database_name()
    report_rows = collect_sorted_rows(run_chain(database))
    assert report_rows[0] == (date(2024, 1, 1), 9, 1, 0, 1, 0, 1, 0, False, 0, True)
    assert report_rows[-2] == (date(2024, 2, 1), 3, 2, 2, 1, 0, 0, 0, False, 0, True)
    checks = collect_sorted_rows(
        warehouse.read(tables.DUMP_CHECKS), "file_id", "status"
    )
    assert checks == [(1, "ok"), (2, "wrong_checksum"), (3, "missing")]
    assert collect_sorted_rows(warehouse.read(tables.AWAITED_DUMPS)) == [
        ("north", date(2024, 2, 3), True)
    ]
    assert warehouse.read(tables.GAPS).count() == 15

    assert collect_sorted_rows(run_chain(database)) == report_rows
    assert collect_sorted_rows(warehouse.read(tables.NEXT_DAY_FORECASTS), "lcl_id") == [
        ("A",),
        ("B",),
    ]
    kpis_df = spark.table(f"{database}.kpis")
    assert collect_sorted_rows(kpis_df, "total_readings", "total_anomalies") == [
        (18, 1)
    ]


def test_pipeline_writes_no_report_from_stale_summaries(
    warehouse, run_chain, monkeypatch
):
    monkeypatch.setattr(daily_chain, "refresh_summaries", lambda *_: None)
    with pytest.raises(GateError, match="differ on 17 dates"):
        run_chain(generate_database_name())
    assert not warehouse.has(tables.DAILY_REPORT) and warehouse.has(
        tables.NEXT_DAY_FORECASTS
    )


def test_swing_stage_sorts_stored_readings_only_once(spark, warehouse, monkeypatch):
    """Each additional sort of all readings would cause another spill to disk."""
    plans = []
    original_materialize = meter_faults.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(meter_faults, "materialize", materialize_spy)
    rows = make_reading_series("A", "2024-01-31 14:00", DAY / 48, [1] * 20 + [9] * 20)
    load_readings(make_readings_df(spark, rows), warehouse, "landed")
    daily_chain._store_swings(warehouse.readings(), warehouse)
    assert collect_sorted_rows(
        warehouse.read(tables.SWINGS), "previous_kwh", "kwh"
    ) == [(1, 9)]
    operators = [
        line.split()[1] for line in "".join(plans).splitlines() if line.startswith("(")
    ]
    assert operators.count("Sort") == 1


def test_post_load_stages_scan_raw_table_five_times(spark, run_chain, monkeypatch):
    """Expect one scan each for daily totals, summaries, baselines, anomalies and swings."""
    rows_read = spark.sparkContext.accumulator(0)
    original_readings = Warehouse.readings

    def count_row() -> bool:
        rows_read.add(1)
        return True

    count_row_udf = F.udf(count_row, "boolean").asNondeterministic()
    monkeypatch.setattr(
        Warehouse,
        "readings",
        lambda self: original_readings(self).filter(count_row_udf()),
    )
    report_df = run_chain(generate_database_name())
    assert rows_read.value == 5 * report_df.agg(F.sum("reading_count")).first()[0]


# Synthetic data: duplicates, a swing, a gap, off-interval and future timestamps, nulls and a blank ID.
EDGE_CASE_READINGS = [
    *make_reading_series(
        "A", "2024-01-31 14:00", DAY / 48, [0.1] * 20 + [9.0001] * 20 + [None, 0.2]
    )
    * 2,
    reading("A", "2024-02-01 23:59:59", 0.3),
    reading("", "2024-02-02 00:10", 0),
    reading("B", "2052-01-01", 9, "2024-01-05"),
    (None, at("2024-02-01"), 1.0, at("2024-02-01")),
    (None, at("2024-02-01 02:00"), 2.0, at("2024-02-01")),
    ("C", at("2024-02-01"), None, None),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_READINGS, []], ids=["odd rows", "no rows"])
def test_daily_totals_give_same_results_as_raw_readings(spark, rows, monkeypatch):
    monkeypatch.setattr(meter_faults, "FLOOD_READINGS", 41)
    readings_df = make_readings_df(spark, rows)
    daily_totals_df = daily_chain._total_days(readings_df)
    january_rollups = Rollups.shared(readings_df.filter("month(reading_datetime) = 1"))
    monthly_counts_df = make_df(
        spark, "year_month int, reading_count bigint", [(202401, 40), (202402, 1)]
    )
    date_range = date(2024, 2, 1), date(2024, 2, 1)

    def compute_results(source_df):
        return (
            next_day.latest_date(source_df),
            incremental.find_stale_months(source_df, monthly_counts_df),
            collect_sorted_rows(gaps.find_missing_intervals(source_df)),
            collect_sorted_rows(
                daily_demand(
                    incremental.filter_by_date_range(source_df, *date_range),
                    ["lcl_id"],
                    None,
                )
            ),
            collect_sorted_rows(
                quality.daily_parity(
                    source_df, january_rollups.hourly(), january_rollups.daily()
                )
            ),
        )

    assert compute_results(daily_totals_df) == compute_results(readings_df)
    swings = collect_sorted_rows(meter_faults.detect_abnormal_swings(readings_df))
    assert (
        collect_sorted_rows(
            meter_faults.detect_abnormal_swings(readings_df, daily_totals_df)
        )
        == swings
    )
    assert bool(swings) == bool(rows)
