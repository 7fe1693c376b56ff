"""End-to-end tests for the command-line interface."""

import json
from contextlib import redirect_stdout
from io import StringIO

import pytest

from meterlake.cli.commands import CHARTS, COMMANDS
from meterlake.cli.main import main
from meterlake.cli.streams import STREAMS
from meterlake.plans.loading import load_readings
from meterlake.sources import inputs
from meterlake.streaming.summaries import read_households
from tests.builders import (
    CSV_HEADER,
    DAY,
    list_data_files,
    make_readings_df,
    collect_sorted_rows,
    make_reading_series,
)


def run(*args: object, status: int = 0) -> str:
    with redirect_stdout(StringIO()) as stdout:
        assert main([str(arg) for arg in args]) == status
    return stdout.getvalue()


def run_cli_json(output_dir, *args: object) -> list[dict]:
    run(*args, "--json", output_dir / "listing")
    text = "".join(
        path.read_text() for path in sorted(list_data_files(output_dir / "listing"))
    )
    return [json.loads(line) for line in text.splitlines()]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Create a directory with a CSV export and the topic and warehouse populated from it."""
    site_dir = tmp_path_factory.mktemp("site")
    rows = make_reading_series("North", "2024-01-01", DAY, [1] * 35 + [9] + [1] * 4)
    rows += make_reading_series("South", "2024-01-01", DAY, [20] * 40)
    lines = [
        CSV_HEADER,
        *[f"{lcl_id},{time},{kwh}" for lcl_id, time, kwh, _ in rows],
        "North,,1",
    ]
    (site_dir / "export.csv").write_text("\n".join(lines))
    run(
        "from-csv",
        "--source",
        site_dir / "export.csv",
        "--topic",
        site_dir / "topic",
        "--warehouse",
        site_dir / "warehouse",
        "--database",
        "site",
    )
    return site_dir


@pytest.fixture
def on_site_readings(site, tmp_path) -> list:
    return ["--raw", site / "warehouse" / "raw", "--warehouse", tmp_path / "warehouse"]


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"meterlake {name}" in capsys.readouterr().out


def test_publish_reports_resume_position(site, tmp_path):
    path_args = ["--source", site / "export.csv", "--topic", tmp_path / "topic"]
    metrics = json.loads(run("publish", *path_args, "--start-after", 70))
    assert metrics == {"scanned": 81, "sent": 10, "skipped": 1}


@pytest.mark.parametrize(
    ("command", "figures"),
    [
        ("summarise", {"daily": 40, "household": 2}),
        ("backfill", {"monthly": 2}),
        ("refresh", {"months": [202401, 202402]}),
        ("terciles", {"Low": 1, "High": 1}),
        ("baselines", {"baselines": 1}),
        ("anomalies", {"critical_count": 1}),
        ("forecast --horizon 5", {"total_rows": 45, "future_rows": 5}),
        ("grid-report --alert-share 0.6", {"alert_days": 0}),
        ("train grid", {"rows": 30}),
        ("compact", {"written": 80}),
    ],
)
def test_job_prints_metrics(on_site_readings, command, figures):
    assert (
        figures.items() <= json.loads(run(*command.split(), *on_site_readings)).items()
    )


@pytest.mark.parametrize("kind", STREAMS)
def test_stream_consumes_topic_and_stops(site, on_site_readings, tmp_path, kind):
    run("baselines", *on_site_readings)
    run(
        "stream",
        kind,
        "--topic",
        site / "topic",
        "--once",
        "--log-batches",
        *on_site_readings,
    )
    assert list((tmp_path / "warehouse" / "progress").glob("*/*/commits/0"))


def test_household_stream_does_not_double_count_landed_readings(site, warehouse):
    stream_args = ["--topic", site / "topic", "--warehouse", warehouse.root, "--once"]
    historical_df = make_readings_df(
        warehouse.spark, make_reading_series("North", "2023-01-01", DAY, [1, 1])
    )
    load_readings(historical_df, warehouse, "earlier")
    run("stream", "landing", *stream_args)
    run("stream", "households", *stream_args)
    household_counts = collect_sorted_rows(
        read_households(warehouse), "lcl_id", "reading_count", "streamed_count"
    )
    assert household_counts == [("North", 42, 40), ("South", 40, 40)]


@pytest.mark.parametrize("chart", CHARTS)
def test_every_chart_has_rows(site, tmp_path, chart):
    assert run_cli_json(tmp_path, "dashboard", chart, "--warehouse", site / "warehouse")


@pytest.mark.parametrize(
    ("slicers", "figures"),
    [
        ([], {"total_kwh": 848, "total_households": 2, "critical_anomalies": 1}),
        (["--year", 2024, "--month", 1], {"total_kwh": 651, "future_demand_kwh": None}),
        (
            ["--year", 2023],
            {"total_kwh": None, "total_anomalies": 0, "total_households": 0},
        ),
        (["--tier", "High Consumer"], {"total_households": 1}),
        (["--search", "SOUTH"], {"total_households": 1, "total_anomalies": 0}),
    ],
)
def test_slicers_filter_dashboard_cards(site, tmp_path, slicers, figures):
    [cards] = run_cli_json(
        tmp_path, "dashboard", "cards", "--warehouse", site / "warehouse", *slicers
    )
    assert figures.items() <= cards.items()


def test_loads_merges_and_export_share_one_warehouse(spark, awkward_dir, tmp_path):
    def run_job(command: str, *args: object) -> dict:
        return json.loads(run(command, *warehouse_args, *args))

    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    readings_path, lines_path, topic_path, runs_path = (
        table.path_in(awkward_dir)
        for table in (
            inputs.READINGS,
            inputs.DUMP_LINES,
            inputs.MESSAGES,
            inputs.FORECAST_RUNS,
        )
    )
    load_metrics = run_job("load", "--readings", readings_path, "--name", "first")
    assert CSV_HEADER.lower() in run(
        "load-dumps", *warehouse_args, "--lines", lines_path
    )
    assert run_job("merge-backlog", "--topic", topic_path)["written"] > 0
    assert run_job("merge-forecasts", "--runs", runs_path) == {"written": 5}
    assert run_job("export-tsv", "--target", tmp_path / "tsv")["bytes"] > 0
    view = run_job("set-up", "--database", "loaded")["view"]
    assert spark.table(view).first().total_readings == load_metrics["loaded"] + 3


def test_parity_and_segments_output_results(site, awkward_dir, tmp_path):
    months = run_cli_json(tmp_path, "parity", "--warehouse", site / "warehouse")
    assert [month["in_parity"] for month in months] == [True] * 6
    raw_path = inputs.READINGS.path_in(awkward_dir)
    assert "distance" in run(
        "segments", "--raw", raw_path, "--warehouse", tmp_path / "warehouse"
    )


def test_forecasts_are_published_only_after_training(on_site_readings, caplog):
    run("publish-next-day", *on_site_readings, status=1)
    assert "No model found" in caplog.text
    model_metadata = json.loads(
        run("train-next-day", *on_site_readings, "--last-date", "2024-02-01")
    )
    assert model_metadata["last_date"] == "2024-02-01"
    assert json.loads(run("publish-next-day", *on_site_readings)) == {"published": 2}


def test_fold_command_reports_monthly_row_counts(site, tmp_path):
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    run("stream", "landing", "--topic", site / "topic", "--once", *warehouse_args)
    assert [
        month["rows_after"] for month in run_cli_json(tmp_path, "fold", *warehouse_args)
    ] == [62, 18]
    assert json.loads(run("superseded", *warehouse_args)) == {"folders": []}


def test_command_preserves_active_session_config(spark, site):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_query_prints_results_up_to_row_limit(spark, awkward_dir):
    output = run("query", "top_consumers", "--data", awkward_dir, "--rows", 1).replace(
        " ", ""
    )
    assert "|1|dropping|" in output and "|2|" not in output


def test_missing_input_logs_error_and_exits_nonzero(site, tmp_path, caplog):
    run("daily", "--warehouse", tmp_path, "--retry-delay", 0, status=1)
    run(
        "stream",
        "scoring",
        "--topic",
        site / "topic",
        "--warehouse",
        tmp_path,
        status=1,
    )
    assert "Source not found" in caplog.text and "baselines not found" in caplog.text
