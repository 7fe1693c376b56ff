"""The whole day's work, from the collectors' dumps to the grid report."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import now
from meterlake.operators import dumps, gaps, meter_faults, quality, reports
from meterlake.plans import gates, next_day
from meterlake.plans.catalog import DEFAULT_DATABASE, set_up_catalog
from meterlake.plans.detection import build_anomalies
from meterlake.plans.flows import RETRY_DELAY_SECONDS
from meterlake.plans.forecasting import forecast_from_daily_table
from meterlake.plans.incremental import refresh_summaries
from meterlake.plans.loading import read_dump_readings, load_dumps
from meterlake.plans.stages import side_by_side, with_one_retry
from meterlake.sources import tables
from meterlake.sources.scratch import materialize
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_daily_pipeline(
    declared: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    *,
    database: str = DEFAULT_DATABASE,
    alert_share: float = reports.ALERT_RATE_THRESHOLD,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Verify and load the dumps, bring everything derived up to date and return the grid report.

    Each stage reads what earlier ones stored and is retried once. One that fails again stops those
    that depend on it, while the others finish. A second run loads nothing twice.

    The raw table is totalled by household and day once, for all stages that need no more than that.
    The summaries come from a scan of their own, so parity compares two separate counts.
    """
    spark = warehouse.spark

    def stage(step, *arguments: object):
        name = step.__name__.strip("_")
        return partial(
            with_one_retry, name, step, *arguments, delay_seconds=retry_delay_seconds
        )

    def in_turn(*stages):
        return lambda: [run() for run in stages]

    def together(*stages):
        return partial(side_by_side, spark, *stages)

    intake = together(
        stage(set_up_catalog, warehouse, database),
        stage(_verify_dumps, declared, lines, warehouse),
        stage(_list_awaited_dumps, declared, lines, warehouse),
    )
    in_turn(intake, stage(_load_verified_dumps, lines, warehouse))()

    readings = warehouse.readings()
    model_dir = next_day.default_model_dir(warehouse)
    days = stage(_total_days, readings)()

    def retrain_and_publish():
        last_date = stage(next_day.latest_date, days)()
        stage(next_day.train_model, days, model_dir, last_date)()
        stage(next_day.publish_forecasts, days, warehouse, model_dir, last_date)()

    findings = together(
        stage(refresh_summaries, readings, warehouse, days),
        stage(build_anomalies, readings, warehouse),
        stage(_store_swings, readings, warehouse, days),
    )
    outputs = together(
        stage(_write_report, warehouse, alert_share),
        stage(forecast_from_daily_table, warehouse),
    )
    together(
        in_turn(findings, stage(_require_parity, days, warehouse), outputs),
        retrain_and_publish,
        stage(_store_gaps, days, warehouse),
    )()
    return warehouse.read(tables.DAILY_REPORT)


def _verify_dumps(declared: DataFrame, lines: DataFrame, warehouse: Warehouse) -> None:
    warehouse.replace(tables.DUMP_CHECKS, dumps.check_integrity(declared, lines))
    statuses = dict(
        warehouse.read(tables.DUMP_CHECKS).groupBy("status").count().collect()
    )
    log.info(
        "Dumps by status: %s; see %s", statuses, warehouse.path(tables.DUMP_CHECKS)
    )


def _list_awaited_dumps(
    declared: DataFrame, lines: DataFrame, warehouse: Warehouse
) -> None:
    awaited = warehouse.replace(
        tables.AWAITED_DUMPS, dumps.find_missing_days(declared, lines)
    )
    log.info(
        "%d dumps are awaited; see %s", awaited, warehouse.path(tables.AWAITED_DUMPS)
    )


def _load_verified_dumps(lines: DataFrame, warehouse: Warehouse) -> None:
    """The new rows land after all others, even after one that a fast clock has stamped."""
    sound = warehouse.read(tables.DUMP_CHECKS).filter(
        F.col("status") == dumps.STATUS_OK
    )
    moment = F.greatest(now(), F.max("ingested_at") + timedelta(seconds=1)).cast(
        "string"
    )
    stamp = F.lit(warehouse.read(tables.RAW).agg(moment).first()[0]).cast(
        "timestamp_ntz"
    )
    load_dumps(lines.join(sound, "file_id", "left_semi"), warehouse, stamp)


def _total_days(readings: DataFrame) -> DataFrame:
    return materialize(gaps.day_totals(readings))


def _store_swings(
    readings: DataFrame, warehouse: Warehouse, days: DataFrame | None = None
) -> None:
    warehouse.replace(
        tables.SWINGS, meter_faults.detect_abnormal_swings(readings, days)
    )


def _store_gaps(days: DataFrame, warehouse: Warehouse) -> None:
    found = warehouse.replace(tables.GAPS, gaps.find_missing_intervals(days))
    log.info(
        "%d runs of half hours are missing; see %s", found, warehouse.path(tables.GAPS)
    )


def _require_parity(days: DataFrame, warehouse: Warehouse) -> None:
    summaries = warehouse.read(tables.HOURLY), warehouse.read(tables.DAILY)
    warehouse.replace(tables.DAILY_PARITY, quality.daily_parity(days, *summaries))
    stale = warehouse.read(tables.DAILY_PARITY).filter("NOT in_parity")
    count, first = stale.agg(F.count("*"), F.min("reading_date")).first()
    if count:
        raise gates.GateError(
            f"Summary and raw counts differ on {count} dates, first on {first}"
        )


def _write_report(warehouse: Warehouse, alert_share: float) -> None:
    report = reports.build_operations_report(
        warehouse.read(tables.DAILY).join(
            warehouse.read(tables.DAILY_PARITY), "reading_date"
        ),
        warehouse.read(tables.ANOMALIES),
        alert_share,
        loaded_count=read_dump_readings(warehouse),
        swing_count=warehouse.read(tables.SWINGS),
    )
    days = warehouse.replace(tables.DAILY_REPORT, report)
    alert_days = warehouse.read(tables.DAILY_REPORT).filter("alert")
    alerts = warehouse.replace(tables.DAILY_ALERTS, alert_days)
    log.log(
        logging.WARNING if alerts else logging.INFO,
        "Alerts on %d of %d days",
        alerts,
        days,
    )
