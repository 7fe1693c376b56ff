"""Completeness checks for the readings and the topic."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import gaps, offsets, quality
from meterlake.plans.gates import verify_ingestion
from meterlake.sources.inputs import MESSAGES, READINGS


def ingestion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and time range of ingested readings, raising an error if there are none.

    Run this before building the summaries to fail fast on an empty raw table.
    """
    return verify_ingestion(READINGS.read(spark, data_dir))


def missing_interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing half-hour intervals in each household's history.

    A gap must have a reading on both sides, so joining late or leaving early does not count.
    """
    return gaps.find_missing_intervals(READINGS.read(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of expected half-hourly readings received per calendar day.

    Use this to distinguish low demand from missing data.
    """
    return gaps.completeness_by_day(READINGS.read(spark, data_dir))


def gap_filled_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with missing intervals imputed, so outages do not appear as dips."""
    return gaps.demand_with_gaps_filled(READINGS.read(spark, data_dir))


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and late readings per month, and the excess kWh from duplicates.

    A reading is late if it was ingested more than a day after it was taken.
    """
    return quality.summarise_delivery_by_month(READINGS.read(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and missing offsets for the topic.

    The landing stream silently skips missing offsets, so use this audit to detect them.
    """
    return offsets.audit_offsets(MESSAGES.read(spark, data_dir))
