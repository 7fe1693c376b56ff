"""Compaction of the landing stream's micro-batches into monthly files, with row and file counts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.loads import COMPACTION_PREFIX
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import RAW
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def compact_raw_table(warehouse: Warehouse) -> DataFrame:
    """Compact committed raw batches and return monthly row and file counts before and after.

    Ingestion may run concurrently, which is the only reason the row counts can differ.
    """

    def count_rows_and_files(suffix: str) -> DataFrame:
        raw_readings = warehouse.scan(RAW).withColumn("file", F.input_file_name())
        return materialize(
            raw_readings.groupBy("year_month").agg(
                F.count("*").alias(f"rows_{suffix}"),
                F.count_distinct("file").alias(f"files_{suffix}"),
            )
        )

    counts_before = count_rows_and_files("before")
    log.info("Wrote %d rows to month files", warehouse.fold(RAW))
    if superseded_dirs := warehouse.superseded(RAW):
        log.warning(
            "%d folders that other runs wrote below %s are superseded and may be deleted",
            len(superseded_dirs),
            warehouse.path(RAW),
        )
    return (
        counts_before.join(count_rows_and_files("after"), "year_month", "full")
        .fillna(0)
        .orderBy("year_month")
    )


def read_compacted_raw(warehouse: Warehouse) -> DataFrame:
    """Return the raw table rows stored in compacted monthly files."""
    return warehouse.scan(RAW).filter(F.col("load_id").startswith(COMPACTION_PREFIX))
