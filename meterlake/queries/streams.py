"""Queries that replay a full archived topic through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.anomalies import compute_hourly_baselines
from meterlake.sources import tables
from meterlake.sources.inputs import MESSAGES, READINGS
from meterlake.sources.topics import FolderTopic
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming import landing, scoring, sessions, summaries
from meterlake.streaming.runner import StreamSetup


def _set_up_replay(
    spark: SparkSession, data_dir: str, *, catch_up: bool = True
) -> StreamSetup:
    warehouse = Warehouse.scratch(spark)
    archive = FolderTopic(MESSAGES.path_in(data_dir))
    topic = archive.catching_up() if catch_up else archive
    return StreamSetup(topic, warehouse, warehouse.folder("progress"), interval=None)


def stream_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid messages and return the raw table.

    A valid message has an ID, a valid timestamp and a finite, non-negative kWh value. Invalid
    messages are dropped without failing the stream.
    """
    setup = _set_up_replay(spark, data_dir, catch_up=False)
    landing.start_landing(setup).awaitTermination()
    return setup.warehouse.read(tables.RAW).select("lcl_id", "reading_datetime", "kwh")


def stream_topic_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message as text with its partition, offset and timestamp.

    Payloads are not parsed, so the output shows what the producer actually sent.
    """
    setup = _set_up_replay(spark, data_dir)
    landing.start_inspection(setup, keep=True).awaitTermination()
    return setup.warehouse.read(tables.INSPECTED)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined messages with their rejection reasons.

    These are exactly the messages the landing stream drops, retained to help fix their producers.
    """
    setup = _set_up_replay(spark, data_dir)
    landing.start_quarantine(setup).awaitTermination()
    quarantined_df = setup.warehouse.read(tables.QUARANTINE)
    return quarantined_df.select(
        "topic_partition", "topic_offset", "reason", "size_bytes"
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream and return the distinct readings.

    A different value for the same household and timestamp is a correction and is also ingested.
    """
    setup = _set_up_replay(spark, data_dir)
    landing.start_distinct_landing(setup).awaitTermination()
    return setup.warehouse.read(tables.DISTINCT_READINGS).drop("ingested_at")


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly summary, maintained incrementally from the topic.

    No nightly batch job is needed, and late readings update their hour regardless of age.
    """
    setup = _set_up_replay(spark, data_dir)
    summaries.start_hourly_summary(setup).awaitTermination()
    return setup.warehouse.read(tables.LIVE_HOURLY).drop("generation", "batch_id")


def stream_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's demand and peak hour from the topic, including late readings."""
    setup = _set_up_replay(spark, data_dir)
    summaries.start_daily_peaks(setup).awaitTermination()
    return setup.warehouse.read(tables.LIVE_DAILY)


def stream_household_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's totals and tier across historical and streamed readings."""
    setup = _set_up_replay(spark, data_dir)
    summaries.start_household_summary(
        setup, READINGS.read(spark, data_dir)
    ).awaitTermination()
    return summaries.read_households(setup.warehouse)


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score messages against historical baselines and return the anomalies.

    Spikes are detected within one micro-batch of arrival. Households without history are not scored.
    """
    setup = _set_up_replay(spark, data_dir)
    scoring.start_scoring(
        setup, compute_hourly_baselines(READINGS.read(spark, data_dir))
    ).awaitTermination()
    return setup.warehouse.read(tables.LIVE_ANOMALIES)


def stream_critical_alerts(
    spark: SparkSession, data_dir: str, alert_share: float = scoring.ALERT_SHARE
) -> DataFrame:
    """Return the three-hour windows whose share of Critical readings exceeds ``alert_share``.

    Windows slide by one hour, so bursts that span a window boundary are still detected.
    """
    setup = _set_up_replay(spark, data_dir)
    baselines = compute_hourly_baselines(READINGS.read(spark, data_dir))
    scoring.start_alerts(setup, baselines, alert_share).awaitTermination()
    return setup.warehouse.read(tables.LIVE_ALERTS)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each meter's readings into sessions of continuous reporting.

    A session ends after an hour without a reading, so gaps between sessions are outages.
    """
    setup = _set_up_replay(spark, data_dir)
    sessions.start_sessions(setup).awaitTermination()
    return sessions.read_sessions(setup.warehouse)
