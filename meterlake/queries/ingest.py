"""Ingestion and export queries for the CSV export, daily dumps, raw table and text exports."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import cleansing, dumps, quality, reports
from meterlake.operators.rollups import Rollups
from meterlake.plans import loading
from meterlake.plans.catalog import generate_database_name, set_up_catalog
from meterlake.plans.publish import publish_rows
from meterlake.sources import exports
from meterlake.sources.csv_export import split_into_sections
from meterlake.sources.inputs import DUMP_FILES, DUMP_LINES, EXPORT_ROWS, READINGS
from meterlake.sources.scratch import get_unique_work_dir
from meterlake.sources.tables import RAW
from meterlake.sources.topics import FolderTopic
from meterlake.sources.warehouse import Warehouse


def csv_publish_resume(
    spark: SparkSession,
    data_dir: str,
    start_after: int | None = None,
    max_sent: int = 10_000,
) -> DataFrame:
    """Resume publishing the CSV export and return the published rows.

    By default, the first third of the export is skipped. Set ``max_sent`` to 0 to publish all
    remaining rows.
    """
    export_df = split_into_sections(EXPORT_ROWS.read(spark, data_dir))
    row_count = export_df.count()
    result = publish_rows(
        export_df,
        FolderTopic(get_unique_work_dir(spark)),
        start_after=row_count // 3 if start_after is None else start_after,
        max_sent=max_sent or max(row_count, 1),
    )
    return result.rows.select(
        "row_no", "scanned", "sent", "lcl_id", "reading_datetime", "kwh"
    )


def csv_reject_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export rows that would be published or rejected, by rejection reason.

    Use this to validate an export before publishing. Each row is counted once, under its first
    failed check, and ``first_row_no`` identifies an example row.
    """
    return cleansing.count_outcomes(
        cleansing.clean_fields(EXPORT_ROWS.read(spark, data_dir))
    )


def warehouse_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog tables, load the readings and profile the raw table by month.

    Catalog setup is idempotent, so rerunning it after the load has no effect.
    """
    warehouse = Warehouse.scratch(spark)
    database = generate_database_name()
    set_up_catalog(warehouse, database)
    loading.load_readings(READINGS.read(spark, data_dir), warehouse, "initial")
    set_up_catalog(warehouse, database)
    return quality.profile_readings_by_month(spark.table(f"{database}.{RAW.name}"))


def dump_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily dumps into the raw table and return the loaded rows by file and line.

    Column order varies by collector, so each file is parsed using its own header. A file missing
    a required column is rejected without blocking the others.
    """
    warehouse = Warehouse.scratch(spark)
    loading.load_dumps(DUMP_LINES.read(spark, data_dir), warehouse)
    return loading.read_dump_readings(warehouse)


def dump_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily dumps and report the loaded and skipped line counts for each file."""
    report_df = loading.load_dumps(
        DUMP_LINES.read(spark, data_dir), Warehouse.scratch(spark)
    )
    return report_df.drop("loaded_at")


def dump_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump's header and the positions of the three required columns.

    Use this to diagnose why a collector's files are rejected.
    """
    return dumps.check_headers(DUMP_LINES.read(spark, data_dir)).drop("scanned_lines")


def dump_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dump against the line count and checksum declared in the manifest.

    Detects files truncated or modified in transit, files listed but never received, and files
    received but not listed.
    """
    return dumps.check_integrity(
        DUMP_FILES.read(spark, data_dir), DUMP_LINES.read(spark, data_dir)
    )


def dump_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with a missing dump for each collector.

    A dump is expected for every date since the collector's first. ``announced`` distinguishes a
    file lost in transit from one that was never produced.
    """
    return dumps.find_missing_days(
        DUMP_FILES.read(spark, data_dir), DUMP_LINES.read(spark, data_dir)
    )


def tsv_chunk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as TSV chunks and read the lines back.

    Each chunk has at most 10,000 lines, so a database can load it in a single insert.
    """
    output_dir = get_unique_work_dir(spark)
    exports.write_tsv_chunks(READINGS.read(spark, data_dir), output_dir)
    return exports.read_tsv_chunks(spark, output_dir)


def daily_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily trend as JSON Lines in date order and read it back.

    This is the feed for dashboards that can fetch files but not query tables.
    """
    trend_df = (
        Rollups.of(READINGS.read(spark, data_dir))
        .daily()
        .select(reports.DAILY_TREND_COLUMNS)
    )
    output_dir = get_unique_work_dir(spark)
    exports.write_json_lines(trend_df.orderBy("reading_date"), output_dir)
    return exports.read_json_lines(spark, output_dir, trend_df.schema)
