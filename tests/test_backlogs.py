"""Tests for the cost of processing a streaming backlog, using synthetic messages."""

from functools import partial
from pathlib import Path

import pytest

from meterlake.operators.anomalies import compute_hourly_baselines
from meterlake.queries import streams, streams_sql
from meterlake.sources.inputs import MESSAGES, READINGS
from meterlake.sources.topics import FolderTopic
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming import runner, scoring
from tests.builders import DAY, at, make_message_body, make_reading_series, write_table
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

NUM_FILES = 8


@pytest.fixture
def backlog_dir(tmp_path) -> str:
    """Write past readings and a topic with one spike per file. Later files repeat earlier spikes."""
    data_dir = str(tmp_path / "data")
    topic_dir = Path(MESSAGES.path_in(data_dir))
    topic_dir.mkdir(parents=True)
    write_table(
        READINGS.path_in(data_dir),
        READINGS,
        make_reading_series("A", "2023-12-01", DAY, [1, 2] * 5),
    )
    for offset, message in enumerate(messages()):
        write_table(topic_dir / f"{offset}.parquet", MESSAGES, [message])
    return data_dir


def messages() -> list[tuple]:
    bodies = [
        make_message_body("A", at("2024-01-01") + n % 3 * DAY, 9)
        for n in range(NUM_FILES)
    ]
    return [
        (0, offset, at("2024-06-01"), None, body) for offset, body in enumerate(bodies)
    ]


@pytest.fixture
def batches_of(spark, backlog_dir, tmp_path, monkeypatch):
    """Return a function that runs a query, checks its output and counts its micro-batches.

    The normal micro-batch limit is set to one file.
    """
    batch_ids = set()
    batch_cls = runner.Batch
    reference_dir = tmp_path / "whole"
    reference_dir.mkdir()
    write_table(MESSAGES.path_in(str(reference_dir)), MESSAGES, messages())
    Path(READINGS.path_in(str(reference_dir))).symlink_to(READINGS.path_in(backlog_dir))

    def batch_spy(df, batch_id, generation):
        batch_ids.add(batch_id)
        return batch_cls(df, batch_id, generation)

    def run_and_count_batches(query_name: str) -> int:
        result_df = getattr(streams, f"stream_{query_name}")(spark, backlog_dir)
        assert_same_rows(
            result_df,
            run_sql(
                str(reference_dir), getattr(streams_sql, f"STREAM_{query_name.upper()}")
            ),
        )
        assert not result_df.isEmpty()
        return len(batch_ids)

    monkeypatch.setattr(runner, "Batch", batch_spy)
    monkeypatch.setattr(
        streams, "FolderTopic", partial(FolderTopic, messages_per_batch=1)
    )
    return run_and_count_batches


@pytest.mark.parametrize("start", [scoring.start_scoring, scoring.start_alerts])
def test_batches_do_not_broadcast_the_baselines(
    spark, backlog_dir, warehouse, capsys, start
):
    topic = FolderTopic(MESSAGES.path_in(backlog_dir))
    setup = runner.StreamSetup(
        topic, warehouse, warehouse.folder("progress"), interval=None
    )
    stream = start(setup, compute_hourly_baselines(READINGS.read(spark, backlog_dir)))
    stream.awaitTermination()
    stream.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "SortMergeJoin" in joins[0]


@pytest.mark.parametrize("name", ["anomaly_scoring", "critical_alerts"])
def test_baselines_are_not_scanned_once_per_backlog_file(batches_of, name):
    assert batches_of(name) == 4


def test_landing_respects_batch_limit_on_backlog(batches_of):
    assert batches_of("landing_job") == NUM_FILES


def test_hourly_rollup_catches_up_without_broadcasting_its_table(
    batches_of, monkeypatch
):
    plans, original_upsert = [], Warehouse.upsert

    def upsert_spy(warehouse, table, df):
        plans.append(get_physical_plan(df))
        return original_upsert(warehouse, table, df)

    monkeypatch.setattr(Warehouse, "upsert", upsert_spy)
    assert batches_of("hourly_rollup") == 4
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_deduplicates_across_catch_up_batches(batches_of):
    assert batches_of("deduplicate") == 4


def test_daily_peaks_are_updated_across_catch_up_batches(batches_of):
    assert batches_of("daily_peak") == 4
