"""End-to-end pipelines that a scheduler can start with a single command."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.quality import row_counts
from meterlake.operators.reports import compute_reading_statistics
from meterlake.operators.rollups import Rollups
from meterlake.plans import gates
from meterlake.plans.catalog import DEFAULT_DATABASE, set_up_catalog
from meterlake.plans.detection import build_anomalies
from meterlake.plans.forecasting import forecast_from_daily_table
from meterlake.plans.publish import publish_csv
from meterlake.plans.stages import side_by_side, with_one_retry
from meterlake.plans.summaries import store_summaries
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import ANALYTICS_TABLES, RAW
from meterlake.sources.topics import Topic
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming.landing import start_landing
from meterlake.streaming.runner import StreamSetup

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 60


def run_daily(
    warehouse: Warehouse,
    raw_path: str | None = None,
    *,
    source: str | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Validate the input, rebuild the summaries, then build anomalies and the forecast in parallel.

    ``raw_path`` locates a raw table outside the warehouse, and ``source`` is another path that must
    exist, such as the export. Each check and stage is retried once; a second failure stops all
    downstream stages. Stages overwrite their tables, so retries cannot duplicate rows. Returns the
    row counts of the seven stored tables.

    The readings are scanned three times: once for statistics, summaries and forecast, once for
    the baselines, and once for anomaly scoring.
    """
    spark = warehouse.spark
    run_stage = partial(with_one_retry, delay_seconds=retry_delay_seconds)

    def read_and_check_readings() -> DataFrame:
        readings = warehouse.readings(raw_path)
        gates.require_readings(readings)
        return readings

    def count_table_rows() -> DataFrame:
        tables = {
            table.name: warehouse.read(table)
            for table in ANALYTICS_TABLES
            if table != RAW
        }
        raw_count = rollups.hours.agg(F.lit(RAW.name), F.sum("reading_count"))
        return materialize(row_counts(tables).union(raw_count))

    run_stage(
        "source check",
        gates.check_source,
        spark,
        source or raw_path or warehouse.path(RAW),
    )
    readings = run_stage("ingestion gate", read_and_check_readings)
    rollups = run_stage("rollups", Rollups.shared, readings)
    statistics = run_stage(
        "statistics", compute_reading_statistics(rollups.household_months).first
    )
    log.info("Ingestion: %s", statistics.asDict())
    run_stage("summaries", store_summaries, rollups, warehouse)
    side_by_side(
        spark,
        partial(run_stage, "anomalies", build_anomalies, readings, warehouse),
        partial(run_stage, "forecast", forecast_from_daily_table, warehouse),
    )
    return run_stage("final count", count_table_rows)


def run_from_csv(
    source: str,
    topic: Topic,
    warehouse: Warehouse,
    *,
    database: str = DEFAULT_DATABASE,
    multiline: bool = False,
) -> DataFrame:
    """Publish a CSV export, ingest it, run the daily pipeline and return the KPI view.

    No other producer may write to the topic during the run, because the ingested and sent counts
    must match. The whole export is published before ingestion starts and is consumed as a backlog.
    """
    publish_result = publish_csv(warehouse.spark, source, topic, multiline=multiline)
    initial_count = warehouse.scan(RAW).count()
    setup = StreamSetup(
        topic.catching_up(), warehouse, warehouse.folder("progress"), interval=None
    )
    start_landing(setup).awaitTermination()
    gates.verify_ingested_count(
        publish_result.sent, warehouse.scan(RAW).count() - initial_count
    )
    if warehouse.has(RAW):
        run_daily(warehouse, source=source)
    return warehouse.spark.table(set_up_catalog(warehouse, database))
