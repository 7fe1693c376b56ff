"""Dump file ingestion: validate each file, load the valid ones and quarantine the rest."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import now
from meterlake.operators import dumps
from meterlake.plans.loading import read_dump_readings, load_dumps
from meterlake.sources.dump_folder import (
    tune_for_small_files,
    split_into_numbered_lines,
    read_dump_files,
)
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import DUMP_LOADS, DUMP_QUARANTINE
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
_METRIC_COLUMNS = [
    "size_bytes",
    "loaded_rows",
    "loaded_kwh",
    "skipped_lines",
    "missing_slots",
]


def ingest_dumps(dump_dir: str, manifest: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the files in ``dump_dir`` that match the manifest and have a valid header.

    Rejected files are quarantined once per version, with their content and the rejection reason.
    Later runs load new and corrected files, but never the same file_id twice. If several files
    share an ID, the latest is used. Returns one row per file_id in the manifest or directory, with
    its status and load metrics.
    """
    with tune_for_small_files(warehouse.spark):
        dump_files = read_dump_files(warehouse.spark, dump_dir)
        checked_files = materialize(
            dumps.check_files(manifest, dump_files, sound=LOADED)
        )
    status = F.col("status")

    dedup_keys = ["path", "sha256", "status"]
    rejected_files = checked_files.filter(~status.isin(LOADED, "missing")).join(
        warehouse.read(DUMP_QUARANTINE).select(dedup_keys), dedup_keys, "left_anti"
    )
    quarantined_count = warehouse.write_load(
        DUMP_QUARANTINE,
        rejected_files.withColumn("refused_at", now()),
        f"intake-{uuid.uuid4().hex}",
    )
    log.info(
        "%d more files are held in %s",
        quarantined_count,
        warehouse.path(DUMP_QUARANTINE),
    )
    load_dumps(
        split_into_numbered_lines(checked_files.filter(status == LOADED)), warehouse
    )

    file_statuses = checked_files.dropna(subset="file_id").select(
        "file_id", "status", "size_bytes", "dump_date"
    )
    loaded_files = (
        warehouse.read(DUMP_LOADS)
        .filter("NOT refused")
        .select("file_id", "skipped_lines")
    )
    return (
        file_statuses.join(loaded_files, "file_id", "left")
        .join(
            dumps.compute_load_metrics(read_dump_readings(warehouse), file_statuses),
            "file_id",
            "left",
        )
        .withColumn(
            "status", F.when(F.isnotnull("skipped_lines"), LOADED).otherwise(status)
        )
        .select("file_id", "status", *_METRIC_COLUMNS)
        .fillna(0, _METRIC_COLUMNS)
    )
