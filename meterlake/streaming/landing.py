"""Streaming queries that consume messages from the topic and append them to a table."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.calendar import now
from meterlake.operators.messages import get_rejected_messages, get_valid_readings
from meterlake.sources.tables import (
    BATCH_LOG,
    DISTINCT_READINGS,
    INSPECTED,
    QUARANTINE,
    RAW,
)
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming.novelty import is_new_key, with_batch_time
from meterlake.streaming.runner import Batch, StreamSetup

log = logging.getLogger(__name__)

MAX_PRINTED_MESSAGES = 20


@dataclass(frozen=True)
class BatchReport:
    """Throughput metrics for one micro-batch of the landing stream."""

    load_id: str
    batch_id: int
    messages: int
    landed_rows: int
    seconds: float
    rows_per_second: float


def start_landing(
    setup: StreamSetup, on_batch: Callable[[BatchReport], object] | None = None
) -> StreamingQuery:
    """Append the reading from every valid message to the raw table, exactly once.

    Each batch is parsed, counted and written in a single pass. It gets its own partition in each
    month it covers, so a replay overwrites it and an empty batch writes nothing. The warehouse
    periodically compacts these partitions into monthly files. ``on_batch`` is called with each
    batch's report after its rows are written.
    """

    def write_batch(batch: Batch) -> None:
        start_time = time.monotonic()
        observation = Observation()
        df = get_valid_readings(
            batch.rows.observe(observation, F.count("*").alias("messages"))
        )
        row_count = setup.warehouse.write_load(
            RAW, df.withColumn("ingested_at", now()), batch.load_id, gather=False
        )
        elapsed = time.monotonic() - start_time
        message_count = observation.get["messages"]
        report = BatchReport(
            batch.load_id,
            batch.batch_id,
            message_count,
            row_count,
            elapsed,
            row_count / elapsed,
        )
        log.info(
            "Batch %d: %d of %d messages landed in %.2f s (%.0f rows/s)",
            batch.batch_id,
            row_count,
            message_count,
            elapsed,
            report.rows_per_second,
        )
        if on_batch:
            on_batch(report)

    return setup.start(
        setup.messages().drop("message_key"), setup.progress("landing"), write_batch
    )


def record_batch(warehouse: Warehouse, report: BatchReport) -> None:
    """Write a batch's report to the batch log so that throughput can be charted."""
    metrics = {name: F.lit(value) for name, value in asdict(report).items()}
    report_df = warehouse.spark.range(1, numPartitions=1).withColumns(metrics)
    warehouse.write_load(BATCH_LOG, report_df, report.load_id, gather=False)


def start_distinct_landing(setup: StreamSetup) -> StreamingQuery:
    """Append deduplicated readings, regardless of how often or how late duplicates arrive."""

    def write_batch(batch: Batch) -> None:
        setup.warehouse.write_load(
            DISTINCT_READINGS, batch.rows, batch.load_id, gather=False
        )

    deduplicated_df = (
        with_batch_time(setup.readings())
        .groupBy("lcl_id", "reading_datetime", "kwh")
        .agg(is_new_key().alias("is_new"))
        .filter("is_new")
        .withColumn("ingested_at", now())
    )
    checkpoint = setup.progress("distinct-landing")
    return setup.start(
        deduplicated_df, checkpoint, write_batch, "update", large_state=True
    )


def start_quarantine(setup: StreamSetup) -> StreamingQuery:
    """Quarantine messages the landing stream drops, with their raw payload and rejection reason."""

    def write_batch(batch: Batch) -> None:
        setup.warehouse.write_load(QUARANTINE, batch.rows, batch.load_id)

    return setup.start(
        get_rejected_messages(setup.messages()),
        setup.progress("quarantine"),
        write_batch,
    )


def start_inspection(setup: StreamSetup, keep: bool = False) -> StreamingQuery:
    """Print each batch's first raw messages. If ``keep`` is set, store all messages as text."""

    def show_batch(batch: Batch) -> None:
        batch.rows.show(MAX_PRINTED_MESSAGES, truncate=False)
        if keep:
            setup.warehouse.write_load(
                INSPECTED, batch.rows, batch.load_id, gather=False
            )

    decoded_df = setup.messages().select(
        F.col("topic_partition").alias("partition"),
        F.col("topic_offset").alias("offset"),
        F.col("sent_at").alias("kafka_timestamp"),
        F.make_valid_utf8(F.col("message_value").cast("string")).alias("message"),
    )
    return setup.start(decoded_df, setup.progress("inspection"), show_batch)
