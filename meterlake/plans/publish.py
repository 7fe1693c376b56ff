"""Jobs that publish the bulk CSV export to the topic."""

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.cleansing import clean_fields, is_accepted
from meterlake.operators.messages import encode_messages
from meterlake.operators.resume import ExportIndex
from meterlake.session import get_core_count, unless_set
from meterlake.sources.csv_export import read_export
from meterlake.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Published:
    """The result of a publish run. To resume, pass ``scanned`` as the next ``start_after``.

    Rows before the start offset count as ``scanned`` but not as ``skipped``. ``rows`` holds the
    rows sent; with a send limit, they are numbered by ``scanned`` and ``sent`` columns.
    """

    scanned: int
    sent: int
    skipped: int
    rows: DataFrame = field(repr=False, compare=False)


def publish_csv(
    spark: SparkSession,
    source: str,
    topic: Topic,
    *,
    start_after: int = 0,
    max_sent: int = 0,
    multiline: bool = False,
    order_column: str | None = None,
) -> Published:
    """Read the CSV export at ``source`` and publish it; see :func:`publish_rows`."""
    # Rows are numbered within file splits, which must stay stable as the executor count changes.
    with unless_set(spark, {"spark.sql.files.minPartitionNum": get_core_count(spark)}):
        export = read_export(
            spark, source, multiline=multiline, order_column=order_column
        )
        return publish_rows(export, topic, start_after=start_after, max_sent=max_sent)


def publish_rows(
    export: DataFrame, topic: Topic, *, start_after: int = 0, max_sent: int = 0
) -> Published:
    """Clean export rows and send the accepted ones as JSON messages keyed by household.

    The first ``start_after`` rows are ignored, whether valid or not. At most ``max_sent`` messages
    are sent; 0 means no limit. With neither option set, this is a single pass with no shuffle.
    """
    start_time = time.monotonic()
    observation = Observation()
    rows = _rows_to_scan(export, start_after, max_sent)
    observed_rows = rows.observe(
        observation, F.count("*").alias("rows"), F.count_if(is_accepted()).alias("sent")
    )
    topic.publish(encode_messages(observed_rows.filter(is_accepted())))

    read_count = observation.get["rows"]
    sent_count = observation.get["sent"]
    scanned_count = start_after + read_count if read_count else export.count()
    result = Published(
        scanned_count, sent_count, read_count - sent_count, rows.filter(is_accepted())
    )
    log.info(
        "%s at %.0f messages/s", result, sent_count / (time.monotonic() - start_time)
    )
    return result


def _rows_to_scan(export: DataFrame, start_after: int, max_sent: int) -> DataFrame:
    if start_after < 0 or max_sent < 0:
        raise ValueError("The start position and the send limit must not be negative")
    if max_sent:
        return ExportIndex(export).rows_until_sent(start_after, max_sent)
    return (
        ExportIndex(export).rows_after(start_after)
        if start_after
        else clean_fields(export)
    )
