"""Parse and validate the collectors' daily CSV dumps: headers, rows, checksums and missing days."""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import ColumnOrName, with_columns_evaluated_once
from meterlake.functions.calendar import SLOTS_PER_DAY
from meterlake.functions.energy import to_kwh
from meterlake.functions.text import ascii_lower, split_csv_line, trimmed, unquoted
from meterlake.operators.cleansing import clean_fields
from meterlake.operators.gaps import filled_slots
from meterlake.operators.lookup import Lookup
from meterlake.sources.csv_export import HEADER_NAMES
from meterlake.sources.scratch import materialize_with_metrics

LINES_PER_BLOCK = 8192
STATUS_OK = "ok"

# Maps each required field to the column that holds its position in a file's header.
_POSITION_COLUMNS = {
    "id_text": "id_column",
    "datetime_text": "time_column",
    "kwh_text": "kwh_column",
}


def check_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header, the positions of its required columns and a ``usable`` flag.

    ``scanned_lines`` counts the lines after the header; ``data_lines`` counts the non-empty ones.
    """
    is_header = F.col("line_no") == 1
    positions = [
        F.nullif(F.array_position("names", HEADER_NAMES[field]), F.lit(0))
        .cast("int")
        .alias(column)
        for field, column in _POSITION_COLUMNS.items()
    ]
    headers = with_columns_evaluated_once(
        lines.filter(is_header), names=_parse_header("line_text")
    ).select("file_id", F.col("line_text").alias("header"), *positions)
    line_counts = lines.groupBy("file_id").agg(
        F.count_if(~is_header & (F.col("line_text") != "")).alias("data_lines"),
        F.count_if(~is_header).alias("scanned_lines"),
    )
    is_usable = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in _POSITION_COLUMNS.values())
    )
    return line_counts.join(headers, "file_id", "left").select(
        *headers.columns, is_usable.alias("usable"), "data_lines", "scanned_lines"
    )


def clean_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse and clean the data lines of usable files, using each file's own column positions."""
    layouts = headers.filter("usable").select(
        "file_id", *_POSITION_COLUMNS.values(), "scanned_lines"
    )
    data_lines = lines.filter(F.col("line_no") != 1)
    lines_with_layout = Lookup.of(layouts, ["file_id"], weight="scanned_lines").attach(
        data_lines
    )
    fields = [
        unquoted(F.try_element_at("fields", column)).alias(field)
        for field, column in _POSITION_COLUMNS.items()
    ]
    parsed = with_columns_evaluated_once(
        lines_with_layout, fields=split_csv_line("line_text")
    )
    return clean_fields(parsed.select("file_id", "line_no", *fields))


def check_integrity(
    manifest: DataFrame, lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Validate line counts and checksums against the manifest, skipping null manifest values.

    Lines are sorted and concatenated in blocks to distribute large files across the cluster.
    Single-block files are hashed in the same pass. Multi-block files need a second pass, which
    runs only for those that passed the other checks.
    """
    file_stats = (
        _group_lines_into_blocks(lines, lines_per_block)
        .groupBy("file_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(F.octet_length("content")).alias("size_bytes"),
            F.when(F.count("*") == 1, F.max(F.sha2("content", 256))).alias("sha256"),
        )
    )
    status = _first_integrity_error().otherwise(STATUS_OK)
    needs_digest = (
        (status == STATUS_OK) & F.isnull("sha256") & F.isnotnull("declared_sha256")
    )
    files, metrics = materialize_with_metrics(
        manifest.join(file_stats, "file_id", "full").fillna(
            0, ["line_count", "size_bytes"]
        ),
        long_files=F.count_if(needs_digest),
    )
    if metrics["long_files"]:
        files_to_hash = files.filter(needs_digest).select("file_id", "line_count")
        lines_to_hash = Lookup.of(
            files_to_hash, ["file_id"], weight="line_count"
        ).attach(lines)
        digests = _compute_file_digests(
            _group_lines_into_blocks(lines_to_hash, lines_per_block)
        )
        files = files.join(digests, "file_id", "left").withColumn(
            "sha256", F.coalesce("sha256", "digest")
        )
    return files.select(
        "file_id", "file_name", "line_count", "size_bytes", status.alias("status")
    )


def check_files(
    manifest: DataFrame, received_files: DataFrame, sound: str = STATUS_OK
) -> DataFrame:
    """Validate whole files like :func:`check_integrity`, with an added ``bad_header`` check.

    Files are deduplicated by id, keeping the latest. Files without an id are marked ``unlisted``.
    ``sound`` is the status given to valid files.
    """
    file_window = Window.partitionBy(
        "file_id", F.when(F.isnull("file_id"), F.col("path"))
    )
    recency_rank = F.row_number().over(file_window.orderBy(F.desc("modified"), "path"))
    header = F.make_valid_utf8(
        F.substring_index(F.col("content").cast("string"), "\n", 1)
    )
    missing_columns = F.array_except(
        F.lit(list(HEADER_NAMES.values())), _parse_header(header)
    )
    status = (
        _first_integrity_error()
        .when(F.size(missing_columns) > 0, "bad_header")
        .otherwise(sound)
    )
    return (
        received_files.withColumn("age", recency_rank)
        .filter("age = 1")
        .withColumn("size_bytes", F.octet_length("content").cast("bigint"))
        .withColumn("sha256", F.sha2("content", 256))
        .join(manifest, "file_id", "full")
        .fillna(0, ["line_count", "size_bytes"])
        .withColumn("status", status)
    )


def compute_load_metrics(readings: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each file's row count, total kWh and its households' missing slots on the dump date."""
    filled_count = F.when(
        F.col("reading_date") == F.col("dump_date"), F.bit_count("slots")
    ).otherwise(0)
    return (
        filled_slots(readings, "file_id")
        .join(manifest.select("file_id", "dump_date"), "file_id")
        .groupBy("file_id")
        .agg(
            F.sum("reading_count").alias("loaded_rows"),
            to_kwh(F.sum("ticks")).alias("loaded_kwh"),
            (F.count_distinct("lcl_id") * SLOTS_PER_DAY - F.sum(filled_count)).alias(
                "missing_slots"
            ),
        )
    )


def _first_integrity_error() -> Column:
    return (
        F.when(F.col("file_name").isNull(), "unlisted")
        .when(F.col("line_count") == 0, "missing")
        .when(F.col("line_count") != F.col("declared_lines"), "wrong_length")
        .when(F.col("sha256") != ascii_lower("declared_sha256"), "wrong_checksum")
    )


def _parse_header(header: ColumnOrName) -> Column:
    return F.transform(split_csv_line(header), lambda field: trimmed(unquoted(field)))


def _group_lines_into_blocks(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Bucket each file's lines by line number and concatenate each block into ``content``."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("line_no", "line_text"))
    ).line_text
    content = F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).cast("binary")
    block = F.floor(F.col("line_no") / lines_per_block).alias("block")
    return lines.groupBy("file_id", block).agg(
        F.count("*").alias("line_count"), content.alias("content")
    )


def _compute_file_digests(blocks: DataFrame) -> DataFrame:
    """Compute each file's SHA-256 incrementally, in block order, without buffering the whole file."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_id, file_blocks in groupby(rows, key=lambda row: row["file_id"]):
            digest = hashlib.sha256()
            for block in file_blocks:
                digest.update(block["content"])
            yield pa.record_batch(
                {"file_id": [file_id], "digest": [digest.hexdigest()]}
            )

    return (
        blocks.repartition("file_id")
        .sortWithinPartitions("file_id", "block")
        .select("file_id", "content")
        .mapInArrow(hash_partition, "file_id bigint, digest string")
    )


def find_missing_days(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Return dates with no received lines, from each collector's first date to the latest overall."""
    received_files = lines.select("file_id", F.lit(True).alias("has_lines")).distinct()
    manifest_dates = (
        manifest.join(received_files, "file_id", "left")
        .groupBy("collector", F.col("dump_date").alias("listed_date"))
        .agg((F.count("has_lines") > 0).alias("arrived"))
    )
    # Expand each manifest date to cover the unlisted dates that follow it.
    next_date = F.lead("listed_date").over(
        Window.partitionBy("collector").orderBy("listed_date")
    )
    latest_date = manifest.agg(F.max("dump_date")).scalar()
    return (
        manifest_dates.withColumn(
            "until", F.coalesce(F.date_sub(next_date, 1), latest_date)
        )
        .withColumn("dump_date", F.explode(F.sequence("listed_date", "until")))
        .withColumn("announced", F.col("dump_date") == F.col("listed_date"))
        .filter(~(F.col("announced") & F.col("arrived")))
        .select("collector", "dump_date", "announced")
    )
