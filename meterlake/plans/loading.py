"""Jobs that load readings and daily CSV dumps into the raw table."""

import logging
import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import now, year_month
from meterlake.operators.cleansing import is_accepted
from meterlake.operators.dumps import check_headers, clean_lines
from meterlake.session import get_core_count
from meterlake.sources.scratch import materialize_with_metrics
from meterlake.sources.tables import DUMP_LOADS, RAW
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Target number of readings each bulk load task sorts and writes, using about 200 MB.
READINGS_PER_WRITER = 1_000_000
_DUMP_LOAD_PREFIX = "dump-"


def load_readings(readings: DataFrame, warehouse: Warehouse, name: str) -> int:
    """Append clean readings to the raw table unchanged.

    An interrupted load can be retried under the same name. Reusing the name of a completed load
    raises ``FileExistsError``, because the raw table is append-only.
    """
    load_id = f"bulk-{name}"
    if load_id in warehouse.log(RAW).completed():
        raise FileExistsError(
            f"The load {name!r} is complete; other readings need another name"
        )
    loaded_count = warehouse.write_load(
        RAW, _repartition_by_range(readings), load_id, gather=False
    )
    log.info("Loaded %d readings as %r", loaded_count, name)
    return loaded_count


def _repartition_by_range(readings: DataFrame) -> DataFrame:
    """Range-partition readings so that each partition can be sorted in memory.

    The ranges follow the table's sort order, keeping each household-month contiguous so downstream
    aggregations can combine it before their shuffle. Duplicate readings are spread by their source
    partition ID.
    """
    min_partitions = math.ceil(readings.count() / READINGS_PER_WRITER)
    num_partitions = max(get_core_count(readings.sparkSession), min_partitions)
    return (
        readings.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(
            num_partitions, year_month(RAW.month_of), *RAW.key, "_source"
        )
        .drop("_source")
    )


def load_dumps(
    lines: DataFrame, warehouse: Warehouse, ingested_at: Column | None = None
) -> DataFrame:
    """Append the accepted lines of all new files to the raw table; ``ingested_at`` defaults to now.

    Returns one row per new file with its actual header, whether that header was rejected, and its
    scanned, loaded and skipped line counts. These rows are stored in ``dump_loads`` so later runs
    skip the file. They are written last; lines already stored by an interrupted run are
    deduplicated by file ID and line number.
    """
    load_id = _DUMP_LOAD_PREFIX + uuid.uuid4().hex
    new_files, metrics = materialize_with_metrics(
        check_headers(lines).join(warehouse.read(DUMP_LOADS), "file_id", "left_anti"),
        files=F.count("*"),
        refused=F.count_if(~F.col("usable")),
        first=F.min("file_id"),
        last=F.max("file_id"),
    )
    in_file_id_range = F.col("file_id").between(metrics["first"], metrics["last"])

    accepted = clean_lines(lines, new_files).filter(is_accepted())
    existing_readings = read_dump_readings(warehouse).filter(in_file_id_range)
    if not existing_readings.isEmpty():
        accepted = accepted.join(existing_readings, ["file_id", "line_no"], "left_anti")
    new_readings = accepted.withColumn(
        "ingested_at", now() if ingested_at is None else ingested_at
    )
    warehouse.write_load(RAW, new_readings, load_id)

    counts_by_file = (
        read_dump_readings(warehouse)
        .filter(in_file_id_range)
        .groupBy("file_id")
        .count()
    )
    loaded_count = F.coalesce("count", F.lit(0))
    report = new_files.join(counts_by_file, "file_id", "left").withColumns(
        {
            "refused": ~F.col("usable"),
            "loaded_lines": loaded_count,
            "skipped_lines": F.col("scanned_lines") - loaded_count,
            "loaded_at": now(),
        }
    )
    warehouse.write_load(DUMP_LOADS, report, load_id)
    log.info(
        "%d new dump files, %d of them refused; each is listed with its header in %s",
        metrics["files"],
        metrics["refused"],
        warehouse.path(DUMP_LOADS),
    )
    return (
        warehouse.scan(DUMP_LOADS).filter(F.col("load_id") == load_id).drop("load_id")
    )


def read_dump_readings(warehouse: Warehouse) -> DataFrame:
    """Return the raw table rows loaded from dumps, pruning the partitions of other loads."""
    dump_readings = warehouse.scan(RAW).filter(
        F.col("load_id").startswith(_DUMP_LOAD_PREFIX)
    )
    return dump_readings.select(
        "file_id", "line_no", "lcl_id", "reading_datetime", "kwh"
    )
