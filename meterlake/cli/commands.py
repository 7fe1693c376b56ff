"""CLI commands. Each returns a DataFrame to display or a dict to print as one line of JSON."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake.cli.options import (
    DATABASE_OPTION,
    DECLARED_OPTION,
    OUTPUT_OPTIONS,
    MULTILINE_OPTION,
    NEXT_DAY_OPTIONS,
    RAW_OPTION,
    RETRY_DELAY_OPTION,
    SOURCE_OPTION,
    TOPIC_OPTION,
    WAREHOUSE_OPTION,
    Option,
    flag,
    option,
    get_readings_and_warehouse,
    get_warehouse,
)
from meterlake.cli.streams import STREAMS
from meterlake.operators.forecast import HORIZON_DAYS
from meterlake.operators.reports import ALERT_RATE_THRESHOLD
from meterlake.operators.segments import DEFAULT_NUM_SEGMENTS
from meterlake.plans import (
    catalog,
    compaction,
    detection,
    flows,
    forecasting,
    gates,
    incremental,
    loading,
    next_day,
    summaries,
    training,
)
from meterlake.plans.daily_chain import run_daily_pipeline
from meterlake.plans.dashboard import Dashboard
from meterlake.plans.folding import compact_raw_table
from meterlake.plans.intake import ingest_dumps
from meterlake.plans.publish import publish_csv
from meterlake.queries.listing import QUERIES
from meterlake.sources import exports, files, inputs, tables
from meterlake.sources.topics import MESSAGES_PER_BATCH, resolve_topic
from meterlake.sources.warehouse import LOADS_PER_FOLD, Warehouse
from meterlake.streaming import scoring
from meterlake.streaming.runner import BATCH_INTERVAL, StreamSetup


class Command(NamedTuple):
    """A command's handler, options and help epilog."""

    run: Callable[[SparkSession, Namespace], DataFrame | dict]
    options: tuple[Option, ...]
    epilog: str | None


COMMANDS: dict[str, Command] = {}

CHARTS = {
    name.replace("_", "-"): chart
    for name, chart in inspect.getmembers(Dashboard, inspect.isfunction)
    if not name.startswith("_")
}
MODELS = {
    "households": training.train_household_demand,
    "grid": training.train_grid_load,
}
_LINES_OPTION = option("--lines", "a Parquet table of dump lines", required=True)
_ALERT_SHARE_OPTION = option(
    "--alert-share", "the threshold", type=float, default=ALERT_RATE_THRESHOLD
)


def command(*options: Option, epilog: str | None = None) -> Callable:
    """Register the decorated function as a CLI command named after it."""

    def register(handler: Callable) -> Callable:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(handler, options, epilog)
        return handler

    return register


def _format_function_help(functions: dict[str, Callable]) -> str:
    """Format help text listing each name with the first line of its function's docstring."""
    descriptions = {
        name: function.__doc__.splitlines()[0] for name, function in functions.items()
    }
    return "\n".join(
        f"{name}\n    {description}" for name, description in descriptions.items()
    )


# Ingestion.


@command(WAREHOUSE_OPTION, DATABASE_OPTION)
def set_up(spark: SparkSession, args: Namespace) -> dict:
    """Create the catalog's tables and KPI view."""
    return {"view": catalog.set_up_catalog(get_warehouse(spark, args), args.database)}


@command(
    SOURCE_OPTION,
    TOPIC_OPTION,
    MULTILINE_OPTION,
    option("--start-after", "rows to pass over, good or bad", type=int, default=0),
    option("--max-sent", "messages to send at most; 0 for all", type=int, default=0),
)
def publish(spark: SparkSession, args: Namespace) -> dict:
    """Clean a CSV export and publish its readings to the topic."""
    result = publish_csv(
        spark,
        args.source,
        resolve_topic(args.topic),
        start_after=args.start_after,
        max_sent=args.max_sent,
        multiline=args.multiline,
    )
    return {"scanned": result.scanned, "sent": result.sent, "skipped": result.skipped}


@command(
    option("kind", "which stream to run", choices=STREAMS),
    TOPIC_OPTION,
    WAREHOUSE_OPTION,
    RAW_OPTION,
    option("--progress", "where progress is saved, if not in the warehouse"),
    option("--interval", "the time between batches", default=BATCH_INTERVAL),
    option("--batch-size", "messages per batch", type=int, default=MESSAGES_PER_BATCH),
    option(
        "--fold-every",
        "batches between folds; 0 for none",
        type=int,
        default=LOADS_PER_FOLD,
    ),
    option(
        "--alert-share",
        "for alerts: the threshold",
        type=float,
        default=scoring.ALERT_SHARE,
    ),
    flag("--log-batches", "for landing: keep each batch's throughput in the batch log"),
    flag("--once", "work off the messages that are there, then stop"),
    flag("--from-start", "disregard saved progress and begin at the earliest message"),
)
def stream(spark: SparkSession, args: Namespace) -> dict:
    """Run a stream from the topic into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse, args.fold_every)
    setup = StreamSetup(
        resolve_topic(args.topic, args.batch_size),
        warehouse,
        args.progress or warehouse.folder("progress"),
        interval=None if args.once else args.interval,
        from_start=args.from_start,
    )
    streaming_query = STREAMS[args.kind](setup, args)
    streaming_query.awaitTermination()
    return {"stream": args.kind, "id": streaming_query.id}


@command(
    WAREHOUSE_OPTION,
    option("--readings", "a Parquet table of clean readings", required=True),
    option(
        "--name",
        "a new name, under which a load that broke off is repeated",
        required=True,
    ),
)
def load(spark: SparkSession, args: Namespace) -> dict:
    """Append clean readings to the raw table."""
    readings = inputs.READINGS.read_path(spark, args.readings)
    return {
        "loaded": loading.load_readings(readings, get_warehouse(spark, args), args.name)
    }


@command(WAREHOUSE_OPTION, _LINES_OPTION, *OUTPUT_OPTIONS)
def load_dumps(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new daily dumps into the raw table and list them, rejected dumps first."""
    lines = inputs.DUMP_LINES.read_path(spark, args.lines)
    report = loading.load_dumps(lines, get_warehouse(spark, args))
    return report.orderBy(report.refused.desc(), "file_id")


@command(
    WAREHOUSE_OPTION,
    option("--folder", "the CSV dump files", required=True),
    DECLARED_OPTION,
    *OUTPUT_OPTIONS,
)
def intake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a directory of dump files, load each valid file once and quarantine the rest."""
    manifest = inputs.DUMP_FILES.read_path(spark, args.declared)
    return ingest_dumps(args.folder, manifest, get_warehouse(spark, args)).orderBy(
        "file_id"
    )


# End-to-end pipelines.


@command(
    WAREHOUSE_OPTION,
    RAW_OPTION,
    option("--source", "a path that must exist too"),
    RETRY_DELAY_OPTION,
    *OUTPUT_OPTIONS,
)
def daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the data, rebuild summaries, anomalies and forecast, and report table row counts."""
    warehouse = get_warehouse(spark, args)
    delay = args.retry_delay
    return flows.run_daily(
        warehouse, args.raw, source=args.source, retry_delay_seconds=delay
    )


@command(
    WAREHOUSE_OPTION,
    _LINES_OPTION,
    DECLARED_OPTION,
    DATABASE_OPTION,
    _ALERT_SHARE_OPTION,
    RETRY_DELAY_OPTION,
    *OUTPUT_OPTIONS,
)
def daily_chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate and load dumps, update summaries, findings and forecasts, and show the report."""
    report = run_daily_pipeline(
        inputs.DUMP_FILES.read_path(spark, args.declared),
        inputs.DUMP_LINES.read_path(spark, args.lines),
        get_warehouse(spark, args),
        database=args.database,
        alert_share=args.alert_share,
        retry_delay_seconds=args.retry_delay,
    )
    return report.orderBy(report.reading_date.desc())


@command(
    SOURCE_OPTION,
    TOPIC_OPTION,
    WAREHOUSE_OPTION,
    DATABASE_OPTION,
    MULTILINE_OPTION,
    *OUTPUT_OPTIONS,
)
def from_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish and ingest a CSV export, run the daily flow and show the KPI view."""
    return flows.run_from_csv(
        args.source,
        resolve_topic(args.topic),
        get_warehouse(spark, args),
        database=args.database,
        multiline=args.multiline,
    )


# Individual table builds.


@command(WAREHOUSE_OPTION, RAW_OPTION)
def summarise(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the hourly, daily, monthly and household tables."""
    return summaries.build_summaries(*get_readings_and_warehouse(spark, args))


@command(WAREHOUSE_OPTION, RAW_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the hourly, daily and monthly tables without rounding."""
    return summaries.backfill_summaries(*get_readings_and_warehouse(spark, args))


@command(WAREHOUSE_OPTION, RAW_OPTION)
def refresh(spark: SparkSession, args: Namespace) -> dict:
    """Incrementally refresh the summary tables for months with new or late-arriving readings."""
    return {
        "months": incremental.refresh_summaries(
            *get_readings_and_warehouse(spark, args)
        )
    }


@command(WAREHOUSE_OPTION, RAW_OPTION)
def terciles(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the household table with tiers based on terciles instead of fixed thresholds."""
    return summaries.build_tercile_households(*get_readings_and_warehouse(spark, args))


@command(WAREHOUSE_OPTION, RAW_OPTION)
def baselines(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the household-hour baselines that the scoring and alert streams use."""
    return {
        "baselines": detection.build_baselines(*get_readings_and_warehouse(spark, args))
    }


@command(WAREHOUSE_OPTION, RAW_OPTION)
def anomalies(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the anomaly table."""
    return detection.build_anomalies(*get_readings_and_warehouse(spark, args))


@command(
    WAREHOUSE_OPTION,
    RAW_OPTION,
    option("--horizon", "days to forecast", type=int, default=HORIZON_DAYS),
)
def forecast(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the daily grid demand forecast."""
    return forecasting.build_forecast(
        *get_readings_and_warehouse(spark, args), args.horizon
    )


@command(WAREHOUSE_OPTION, RAW_OPTION, _ALERT_SHARE_OPTION)
def grid_report(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the daily grid report, flagging days with a high rate of Critical readings."""
    readings, warehouse = get_readings_and_warehouse(spark, args)
    return {
        "alert_days": detection.build_grid_report(readings, warehouse, args.alert_share)
    }


@command(
    option("model", "whose next day to predict", choices=MODELS),
    WAREHOUSE_OPTION,
    RAW_OPTION,
)
def train(spark: SparkSession, args: Namespace) -> dict:
    """Train and save a gradient-boosted model, and report its test error metrics."""
    result = MODELS[args.model](*get_readings_and_warehouse(spark, args))
    return {"model_path": result.model_path, **result.errors}


@command(WAREHOUSE_OPTION, RAW_OPTION, *NEXT_DAY_OPTIONS)
def train_next_day(spark: SparkSession, args: Namespace) -> dict:
    """Train the household demand model on all dates and save it for publishing forecasts."""
    readings, warehouse = get_readings_and_warehouse(spark, args)
    model_dir = args.models or next_day.default_model_dir(warehouse)
    return next_day.train_model(readings, model_dir, args.last_date)


@command(WAREHOUSE_OPTION, RAW_OPTION, *NEXT_DAY_OPTIONS)
def publish_next_day(spark: SparkSession, args: Namespace) -> dict:
    """Write a next-day forecast for each active household using the latest saved model."""
    readings, warehouse = get_readings_and_warehouse(spark, args)
    model_dir = args.models or next_day.default_model_dir(warehouse)
    return {
        "published": next_day.publish_forecasts(
            readings, warehouse, model_dir, args.last_date
        )
    }


@command(
    WAREHOUSE_OPTION,
    RAW_OPTION,
    option("--count", "segments", type=int, default=DEFAULT_NUM_SEGMENTS),
    *OUTPUT_OPTIONS,
)
def segments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster households by daily load shape, save the centroids and list the assignments."""
    return training.build_segments(
        *get_readings_and_warehouse(spark, args), args.count
    ).drop("shape")


# Maintenance.


@command(WAREHOUSE_OPTION, *OUTPUT_OPTIONS)
def fold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact raw batches into monthly files and show row and file counts before and after."""
    return compact_raw_table(get_warehouse(spark, args))


@command(WAREHOUSE_OPTION)
def superseded(spark: SparkSession, args: Namespace) -> dict:
    """List directories superseded by compaction that are still on disk and can be deleted."""
    warehouse = get_warehouse(spark, args)
    superseded_dirs = [
        warehouse.folder(table.name, subdir)
        for table in vars(tables).values()
        if isinstance(table, tables.Table) and table.by_load
        for subdir in warehouse.superseded(table)
    ]
    return {"folders": superseded_dirs}


@command(WAREHOUSE_OPTION, RAW_OPTION)
def compact(spark: SparkSession, args: Namespace) -> dict:
    """Update the compacted table, deduplicated by household and timestamp."""
    return {"written": compaction.compact(*get_readings_and_warehouse(spark, args))}


@command(TOPIC_OPTION, WAREHOUSE_OPTION, RAW_OPTION)
def merge_backlog(spark: SparkSession, args: Namespace) -> dict:
    """Update the corrected table, with topic messages overriding ingested readings."""
    readings, warehouse = get_readings_and_warehouse(spark, args)
    backlog = resolve_topic(args.topic).backlog(spark)
    return {"written": compaction.merge_backlog(readings, backlog, warehouse)}


@command(
    WAREHOUSE_OPTION,
    option("--runs", "a Parquet table of forecast runs", required=True),
)
def merge_forecasts(spark: SparkSession, args: Namespace) -> dict:
    """Upsert household forecast runs into the table of latest forecasts."""
    runs = inputs.FORECAST_RUNS.read_path(spark, args.runs)
    return {"written": compaction.merge_forecast_runs(runs, get_warehouse(spark, args))}


@command(WAREHOUSE_OPTION, RAW_OPTION, *OUTPUT_OPTIONS)
def parity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the summary tables with the raw table by month, listing stale months first."""
    report = gates.check_parity(*get_readings_and_warehouse(spark, args))
    return report.orderBy("in_parity", "year_month", "layer")


# Reporting and export.


@command(
    option("chart", "one of the charts below", choices=CHARTS, metavar="CHART"),
    WAREHOUSE_OPTION,
    option("--year", "keep one year", type=int),
    option("--month", "keep one month, 1 to 12", type=int),
    option("--tier", "keep one consumer tier"),
    option("--search", "keep the households whose id contains this"),
    *OUTPUT_OPTIONS,
    epilog=_format_function_help(CHARTS),
)
def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a dashboard chart's data from the warehouse tables."""
    filtered_dashboard = Dashboard(
        get_warehouse(spark, args), args.year, args.month, args.tier, args.search
    )
    return CHARTS[args.chart](filtered_dashboard)


@command(
    WAREHOUSE_OPTION, RAW_OPTION, option("--target", "a new folder", required=True)
)
def export_tsv(spark: SparkSession, args: Namespace) -> dict:
    """Export the readings as TSV chunks for bulk loading into a database."""
    readings, _ = get_readings_and_warehouse(spark, args)
    exports.write_tsv_chunks(readings, args.target)
    return {"bytes": files.size_bytes(spark, args.target)}


@command(
    option("name", "one of the queries below", choices=QUERIES, metavar="NAME"),
    option("--data", "the folder of input tables", required=True),
    *OUTPUT_OPTIONS,
    epilog=_format_function_help(QUERIES),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return QUERIES[args.name](spark, args.data)
