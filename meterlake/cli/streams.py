"""Stream types available to the ``stream`` command, and loading of their additional inputs."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.offsets import find_rows_expired_from_topic
from meterlake.sources import files
from meterlake.sources.inputs import READINGS
from meterlake.sources.tables import BASELINES, RAW
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming import landing, scoring, sessions, summaries
from meterlake.streaming.runner import StreamSetup

StreamStarter = Callable[[StreamSetup, Namespace], StreamingQuery]


def _without_options(
    start_stream: Callable[[StreamSetup], StreamingQuery],
) -> StreamStarter:
    return lambda setup, args: start_stream(setup)


def _start_landing(setup: StreamSetup, args: Namespace) -> StreamingQuery:
    on_batch = (
        partial(landing.record_batch, setup.warehouse) if args.log_batches else None
    )
    return landing.start_landing(setup, on_batch)


def _households(setup: StreamSetup, args: Namespace) -> StreamingQuery:
    spark = setup.warehouse.spark
    if args.raw:
        history = READINGS.read_path(spark, args.raw)
    else:
        history = find_rows_expired_from_topic(
            setup.warehouse.read(RAW), setup.topic.backlog(spark)
        )
    return summaries.start_household_summary(setup, history)


def _start_scoring(setup: StreamSetup) -> StreamingQuery:
    return scoring.start_scoring(setup, _read_baselines(setup.warehouse))


def _start_alerts(setup: StreamSetup, args: Namespace) -> StreamingQuery:
    return scoring.start_alerts(
        setup, _read_baselines(setup.warehouse), args.alert_share
    )


def _read_baselines(warehouse: Warehouse) -> DataFrame:
    files.require_exists(
        warehouse.spark, warehouse.path(BASELINES), "Table of baselines"
    )
    return warehouse.read(BASELINES)


STREAMS: dict[str, StreamStarter] = {
    "landing": _start_landing,
    "distinct": _without_options(landing.start_distinct_landing),
    "quarantine": _without_options(landing.start_quarantine),
    "inspect": _without_options(landing.start_inspection),
    "hourly": _without_options(summaries.start_hourly_summary),
    "daily": _without_options(summaries.start_daily_peaks),
    "households": _households,
    "sessions": _without_options(sessions.start_sessions),
    "scoring": _without_options(_start_scoring),
    "alerts": _start_alerts,
}
