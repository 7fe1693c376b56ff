"""Deduplicate rows and upsert newer versions into tables with one row per key."""

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import year_month
from meterlake.operators import versions
from meterlake.operators.messages import get_valid_readings
from meterlake.plans.incremental import (
    filter_by_months,
    list_reading_months,
    find_stale_months,
)
from meterlake.sources.scratch import cached
from meterlake.sources.tables import COMPACTED, CORRECTED, HOUSEHOLD_FORECASTS
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def compact(readings: DataFrame, warehouse: Warehouse) -> int:
    """Refresh the compacted table, which holds one reading per household and timestamp.

    The raw table is append-only, so only months whose reading count has changed are recompacted.
    Returns the number of rows written.
    """
    if warehouse.has(COMPACTED):
        readings = filter_by_months(
            readings, _find_stale_months(readings, warehouse.scan(COMPACTED))
        )
    rows_written = warehouse.replace_partitions(
        COMPACTED, versions.compact_readings(readings)
    )
    log.info("Wrote %d compacted readings", rows_written)
    return rows_written


def merge_backlog(
    readings: DataFrame, messages: DataFrame, warehouse: Warehouse
) -> int:
    """Refresh the corrected table by applying a backlog of correction messages to the readings.

    The table stores each correction's source message, so merges are idempotent and can run in any
    order. Only months that appear in the backlog, or whose reading count has changed, are
    rewritten. Returns the number of rows written.
    """
    corrections = get_valid_readings(messages)
    if not warehouse.has(CORRECTED):
        return warehouse.replace(
            CORRECTED, versions.apply_corrections(readings, corrections)
        )
    with cached(corrections):
        stale_months = _find_stale_months(readings, warehouse.scan(CORRECTED))
        months = sorted({*list_reading_months(corrections), *stale_months})
        log.info("Merging the backlog into %s", months)
        existing_corrections = warehouse.read(CORRECTED, months).filter(
            "action IS NOT NULL"
        )
        all_corrections = corrections.unionByName(
            existing_corrections.select(corrections.columns)
        )
        merged = versions.apply_corrections(
            filter_by_months(readings, months), all_corrections
        )
        return warehouse.replace_partitions(CORRECTED, merged)


def _find_stale_months(readings: DataFrame, existing: DataFrame) -> list[int]:
    return find_stale_months(
        readings, existing.withColumnRenamed("copies", "reading_count")
    )


def merge_forecast_runs(runs: DataFrame, warehouse: Warehouse) -> int:
    """Upsert runs into the household forecast table, keeping the latest version of each key.

    Only the months that the runs forecast are read and written. Each merge is identified by a hash
    of its input rows, so a rerun never double-counts a version, even after a partial failure.
    Returns the number of rows written.
    """
    month = year_month("forecast_date")
    row_hash = F.xxhash64(*versions.FORECAST_KEY, *versions.FORECAST_PRECEDENCE)
    checksums = sorted(
        runs.groupBy(month).agg(F.sum(row_hash.cast("decimal(20,0)"))).collect()
    )
    merge_id = hashlib.sha256(
        str([tuple(map(int, row)) for row in checksums]).encode()
    ).hexdigest()[:32]
    if merge_id in warehouse.log(HOUSEHOLD_FORECASTS).completed():
        return 0
    months = [month_key for month_key, _ in checksums]
    existing = None
    if warehouse.has(HOUSEHOLD_FORECASTS):
        already_merged = warehouse.read(HOUSEHOLD_FORECASTS, months).filter(
            F.col("merged_by") == merge_id
        )
        months = sorted(
            {*months}
            - {row[0] for row in already_merged.select(month).distinct().collect()}
        )
        existing = warehouse.read(HOUSEHOLD_FORECASTS, months).drop("merged_by")
    merged = versions.get_latest_forecasts(runs.filter(month.isin(months)), existing)
    with_merge_id = merged.withColumn("merged_by", F.lit(merge_id))
    rows_written = warehouse.replace_partitions(HOUSEHOLD_FORECASTS, with_merge_id)
    warehouse.log(HOUSEHOLD_FORECASTS).note_completed(merge_id, rows_written)
    return rows_written
