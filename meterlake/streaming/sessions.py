"""Sessionise each meter's readings into periods of continuous reporting.

A late reading can merge two sessions of any age. Spark's session windows support that only by
emitting every session ever seen in each batch, and they send all rows of a shared ID to one task.
Instead, each batch appends its own spans to a table, and spans are merged on compaction or read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.energy import to_kwh, to_ticks
from meterlake.operators.spans import to_spans, merge_spans
from meterlake.sources.tables import SESSION_PARTS
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming.runner import Batch, StreamSetup

# A gap of a full hour (one missed half-hourly reading) ends a session.
MAX_SESSION_GAP_SECONDS = 3599
_SESSION_AGGREGATES = {"reading_count": F.sum, "ticks": F.sum}


def start_sessions(setup: StreamSetup) -> StreamingQuery:
    """Incrementally update the stored sessions; query them with :func:`read_sessions`.

    Starting from a new checkpoint clears any existing sessions.
    """
    warehouse = setup.warehouse
    checkpoint = setup.progress("sessions")
    if checkpoint.is_new and warehouse.has(SESSION_PARTS):
        warehouse.replace(
            SESSION_PARTS, warehouse.spark.createDataFrame([], SESSION_PARTS.columns)
        )

    def write_batch(batch: Batch) -> None:
        spans = _merge_sessions(
            to_spans(batch.rows).withColumn("ticks", to_ticks("kwh"))
        )
        warehouse.write_load(
            SESSION_PARTS, spans, batch.load_id, gather=False, merge=_merge_sessions
        )

    readings_df = setup.readings().select("lcl_id", "reading_datetime", "kwh")
    return setup.start(readings_df, checkpoint, write_batch)


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions, including those that are still open."""
    return _merge_sessions(warehouse.read(SESSION_PARTS)).select(
        "lcl_id",
        F.col("span_start").alias("session_start"),
        F.col("span_end").alias("session_end"),
        "reading_count",
        to_kwh("ticks").alias("total_kwh"),
    )


def _merge_sessions(spans: DataFrame) -> DataFrame:
    return merge_spans(spans, ["lcl_id"], MAX_SESSION_GAP_SECONDS, _SESSION_AGGREGATES)
