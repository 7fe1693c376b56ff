"""Tests for streams across micro-batches, restarts and replays. All crashes are simulated."""

import os
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterlake.operators.anomalies import compute_hourly_baselines
from meterlake.plans.publish import publish_rows
from meterlake.queries import streams_sql
from meterlake.sources import tables
from meterlake.sources.inputs import EXPORT_ROWS, MESSAGES, READINGS
from meterlake.sources.topics import FolderTopic, resolve_topic
from meterlake.streaming import landing, scoring, sessions, summaries
from meterlake.streaming.runner import StreamSetup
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
    write_table,
)
from tests.comparison import assert_same_rows, run_sql


def without_history(start_stream):
    return lambda setup, history_df: start_stream(setup)


def with_baselines(start_stream):
    return lambda setup, history_df: start_stream(
        setup, compute_hourly_baselines(history_df)
    )


def make_table_reader(table):
    return lambda warehouse: warehouse.read(table)


# Maps each stream's SQL query name to its (start function, result reader) pair.
STREAMS = {
    "LANDING_JOB": (
        without_history(landing.start_landing),
        make_table_reader(tables.RAW),
    ),
    "DEAD_LETTERS": (
        without_history(landing.start_quarantine),
        make_table_reader(tables.QUARANTINE),
    ),
    "DEDUPLICATE": (
        without_history(landing.start_distinct_landing),
        make_table_reader(tables.DISTINCT_READINGS),
    ),
    "HOURLY_ROLLUP": (
        without_history(summaries.start_hourly_summary),
        make_table_reader(tables.LIVE_HOURLY),
    ),
    "DAILY_PEAK": (
        without_history(summaries.start_daily_peaks),
        make_table_reader(tables.LIVE_DAILY),
    ),
    "HOUSEHOLD_SUMMARY": (summaries.start_household_summary, summaries.read_households),
    "ANOMALY_SCORING": (
        with_baselines(scoring.start_scoring),
        make_table_reader(tables.LIVE_ANOMALIES),
    ),
    "CRITICAL_ALERTS": (
        with_baselines(scoring.start_alerts),
        make_table_reader(tables.LIVE_ALERTS),
    ),
    "REPORTING_SESSIONS": (
        without_history(sessions.start_sessions),
        sessions.read_sessions,
    ),
}


class CrashingSetup(StreamSetup):
    """Stream setup that fails after writing the second batch, before it is checkpointed."""

    def start(self, rows, progress, write_batch, *args, **options):
        def write_and_crash(batch):
            write_batch(batch)
            if batch.batch_id == 1:
                raise InterruptedError("planned crash")

        return super().start(rows, progress, write_and_crash, *args, **options)


@pytest.fixture
def setup(warehouse, tmp_path) -> StreamSetup:
    """Return a stream setup with an empty topic that is read one file per batch."""
    (tmp_path / "topic").mkdir()
    topic = FolderTopic(str(tmp_path / "topic"), messages_per_batch=1)
    return StreamSetup(topic, warehouse, str(tmp_path / "progress"), interval=None)


def get_next_file_path(setup: StreamSetup) -> Path:
    topic_dir = Path(setup.topic.path)
    return topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet"


def send_messages(setup: StreamSetup, *payloads: bytes) -> None:
    path = get_next_file_path(setup)
    messages = enumerate(payloads, 1000 * int(path.stem))
    write_table(
        path,
        MESSAGES,
        [(0, offset, at("2024-06-01"), None, payload) for offset, payload in messages],
    )


@pytest.mark.parametrize("name", STREAMS)
def test_crash_and_replay_do_not_change_the_result(spark, awkward_dir, setup, name):
    start_stream, read_result = STREAMS[name]
    history_df = READINGS.read(spark, awkward_dir)
    # Compact every two loads so the replayed batch has already been compacted.
    setup = replace(setup, warehouse=replace(setup.warehouse, loads_per_fold=2))
    messages = pq.read_table(MESSAGES.path_in(awkward_dir))
    for file_index in range(3):
        pq.write_table(messages[file_index::3], get_next_file_path(setup))

    with pytest.raises(StreamingQueryException, match="planned crash"):
        start_stream(CrashingSetup(**vars(setup)), history_df).awaitTermination()
    restarted_query = start_stream(setup, history_df)
    restarted_query.awaitTermination()

    assert [progress.batchId for progress in restarted_query.recentProgress] == [1, 2]
    expected = run_sql(awkward_dir, getattr(streams_sql, f"STREAM_{name}"))
    assert expected.num_rows
    assert_same_rows(
        read_result(setup.warehouse).select(expected.column_names), expected
    )


def test_replay_completes_partially_written_batch(setup):
    send_messages(setup, make_message_body("A", "2023-12-01", 1))
    landing.start_landing(setup).awaitTermination()
    send_messages(
        setup,
        make_message_body("A", "2024-01-01", 2),
        make_message_body("A", "2024-02-01", 3),
    )
    with pytest.raises(StreamingQueryException, match="planned crash"):
        landing.start_landing(CrashingSetup(**vars(setup))).awaitTermination()
    [february_file] = list_data_files(
        Path(setup.warehouse.path(tables.RAW)) / "year_month=202402"
    )
    february_file.write_bytes(february_file.read_bytes()[:100])

    landing.start_landing(setup).awaitTermination()
    assert collect_sorted_rows(setup.warehouse.read(tables.RAW), "kwh") == [
        (1,),
        (2,),
        (3,),
    ]


def test_restart_without_valid_new_messages_writes_nothing(setup):
    reports = []
    send_messages(setup, make_message_body("A", "2024-01-01", 1), b"broken")
    landing.start_landing(setup, reports.append).awaitTermination()
    files_before = list_data_files(setup.warehouse.root)
    landing.start_landing(setup, reports.append).awaitTermination()
    send_messages(setup, b"broken")
    landing.start_landing(setup, reports.append).awaitTermination()

    assert list_data_files(setup.warehouse.root) == files_before
    assert [(report.messages, report.landed_rows) for report in reports] == [
        (2, 1),
        (1, 0),
    ]
    assert (
        setup.warehouse.read(tables.RAW).filter("ingested_at IS NOT NULL").count() == 1
    )


def test_ingests_new_file_with_old_modification_time(setup):
    send_messages(setup, make_message_body("A", "2024-01-01", 1))
    landing.start_landing(setup).awaitTermination()
    backdated_file = get_next_file_path(setup)
    send_messages(setup, make_message_body("A", "2024-01-01", 2))
    os.utime(backdated_file, (0, at("2020-01-01").timestamp()))
    landing.start_landing(setup).awaitTermination()
    assert collect_sorted_rows(setup.warehouse.read(tables.RAW), "kwh") == [(1,), (2,)]


def test_reprocessing_from_start_duplicates_raw_rows_but_resets_aggregates(setup):
    send_messages(setup, make_message_body("A", "2024-01-01", 1))
    for start_stream in (
        landing.start_landing,
        summaries.start_hourly_summary,
        sessions.start_sessions,
    ):
        for run_setup in (setup, replace(setup, from_start=True), setup):
            start_stream(run_setup).awaitTermination()
    warehouse = setup.warehouse
    assert warehouse.read(tables.RAW).count() == 2
    hourly_df = warehouse.read(tables.LIVE_HOURLY)
    assert collect_sorted_rows(hourly_df, "reading_count", "household_count") == [
        (1, 1)
    ]
    assert collect_sorted_rows(sessions.read_sessions(warehouse), "reading_count") == [
        (1,)
    ]


def test_running_stream_ingests_messages_as_they_arrive(spark, setup):
    query = landing.start_landing(replace(setup, interval="100 milliseconds"))
    try:
        for row_number in (1, 2):
            export_df = make_df(
                spark, EXPORT_ROWS.schema, [(row_number, "A", "2024-01-01", "1")]
            )
            publish_rows(export_df, setup.topic)
            deadline = time.monotonic() + 60
            while setup.warehouse.read(tables.RAW).count() < row_number:
                assert time.monotonic() < deadline
                time.sleep(0.2)
        query.processAllAvailable()
    finally:
        query.stop()


def test_inspection_prints_twenty_untruncated_messages_and_uses_own_checkpoint(
    setup, capsys
):
    payload = make_message_body("A" * 300, "2024-01-01", 1)
    send_messages(setup, *[payload] * 30)
    landing.start_landing(setup).awaitTermination()
    landing.start_inspection(setup).awaitTermination()
    assert capsys.readouterr().out.count(payload.decode()) == 20


def test_late_reading_merges_two_sessions_across_months(setup):
    start_ts = at("2024-01-31 23:30")
    late_ts = at("2024-02-01 00:00")
    end_ts = at("2024-02-01 00:30")
    send_messages(
        setup, make_message_body("A", start_ts, 1), make_message_body("A", end_ts, 2)
    )
    sessions.start_sessions(setup).awaitTermination()
    assert sessions.read_sessions(setup.warehouse).count() == 2
    send_messages(setup, make_message_body("A", late_ts, 4))
    sessions.start_sessions(setup).awaitTermination()
    assert collect_sorted_rows(sessions.read_sessions(setup.warehouse)) == [
        ("A", start_ts, end_ts, 3, 7)
    ]


def test_non_anomalous_readings_retract_an_alert(spark, setup):
    baselines_df = compute_hourly_baselines(
        make_readings_df(spark, make_reading_series("A", "2024-01-01", DAY, [0.1, 0.2]))
    )
    for fields, expected_alert_count in [
        (("A", "2024-02-01", 9), 3),
        (("B", "2024-02-01", 9), 0),
    ]:
        send_messages(setup, make_message_body(*fields))
        scoring.start_alerts(setup, baselines_df, alert_share=0.5).awaitTermination()
        assert setup.warehouse.read(tables.LIVE_ALERTS).count() == expected_alert_count


def test_restart_does_not_double_count_streamed_readings_in_history(spark, setup):
    history_rows = [reading("A", "2024-01-01", 1)]
    streamed_row = reading("A", "2024-01-02", 2)
    send_messages(setup, make_message_body(*streamed_row[:3]))
    summaries.start_household_summary(
        setup, make_readings_df(spark, history_rows)
    ).awaitTermination()
    send_messages(setup, make_message_body("A", "2024-01-02 12:00", 4))
    updated_history_df = make_readings_df(spark, [*history_rows, streamed_row])
    summaries.start_household_summary(setup, updated_history_df).awaitTermination()
    assert collect_sorted_rows(summaries.read_households(setup.warehouse)) == [
        ("A", at("2024-01-02 12:00"), 2, 3, 2, 7, "Low Consumer")
    ]


def test_folder_topic_respects_batch_size_limit(setup):
    payload = make_message_body("A", "2024-01-01", 1)
    for _ in range(15):
        send_messages(setup, *[payload] * 10_000)
    reports = []
    limited_setup = replace(setup, topic=resolve_topic(setup.topic.path, 20_000))
    landing.start_landing(limited_setup, reports.append).awaitTermination()
    assert [report.messages for report in reports] == [20_000] * 7 + [10_000]
    assert setup.warehouse.read(tables.RAW).count() == 150_000


def test_oversized_files_reduce_files_per_batch(setup):
    for _ in range(3):
        send_messages(setup, *[b"broken"] * 5)
    reports = []
    topic = FolderTopic(setup.topic.path, messages_per_batch=10, messages_per_file=1)
    landing.start_landing(
        replace(setup, topic=topic), reports.append
    ).awaitTermination()
    assert [report.messages for report in reports] == [10, 5]


@pytest.mark.parametrize("name", ["HOUSEHOLD_SUMMARY", "REPORTING_SESSIONS"])
def test_batch_writes_rows_only_for_affected_households(spark, setup, name):
    start_stream, read_result = STREAMS[name]
    history_df = make_readings_df(
        spark, [reading(f"H{n}", "2023-12-01", 1) for n in range(50)]
    )
    send_messages(
        setup, *[make_message_body(f"H{n}", "2024-01-01", 1) for n in range(50)]
    )
    start_stream(setup, history_df).awaitTermination()
    files_before = list_data_files(setup.warehouse.root)
    send_messages(
        setup,
        *[
            make_message_body(f"H{n % 3}", f"2024-01-01 00:{n:02}", 1)
            for n in range(30)
        ],
    )
    start_stream(setup, history_df).awaitTermination()
    assert read_ids_from_new_files(files_before, setup.warehouse.root) == [
        "H0",
        "H1",
        "H2",
    ]
    assert read_result(setup.warehouse).count() == 50


def test_hourly_state_has_one_row_per_household_and_day(setup):
    timestamps = [f"2024-01-01 {hour:02}:00" for hour in range(24)]
    send_messages(
        setup,
        *[make_message_body(f"H{n}", ts, 1) for n in range(10) for ts in timestamps],
    )
    query = summaries.start_hourly_summary(setup)
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 10 + 24
