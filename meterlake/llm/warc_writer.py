"""Write fetched pages as WARC 1.1 archives (ISO 28500), with one gzip member per record."""

import gzip
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import ColumnOrName, as_column, with_columns_evaluated_once
from meterlake.llm.expressions import or_empty
from meterlake.llm.frames import checkpoint_and_release
from meterlake.operators.lookup import Lookup
from meterlake.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    fetches: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captures_per_file: int = 20_000,
) -> None:
    """Write request, response and metadata records for each fetch to a new directory.

    ``fetches`` has capture_id, url, fetched_at (timezone-naive UTC), request_head, response_head
    (the HTTP lines up to the blank line), payload (binary) and metadata (``name: value`` lines).
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the smallest
    capture_id (nulls last) stores the payload, and the rest become revisit records referencing it.

    Nulls default to ``about:blank`` for url, the Unix epoch for fetched_at, a 200 status line for
    response_head, and an empty value otherwise. Rows with the same capture_id, url, fetched_at and
    payload get the same record ids. Other columns are ignored. Spark commits the files, so task
    retries do not produce duplicate output.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    url = F.replace(F.regexp_replace("url", r"\p{Cntrl}", ""), F.lit(" "), F.lit("%20"))
    fetched_at = F.coalesce(
        F.col("fetched_at").cast("string"), F.lit("1970-01-01 00:00:00")
    )
    cleaned = fetches.select(
        "capture_id",
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        F.concat(F.replace(fetched_at, F.lit(" "), F.lit("T")), F.lit("Z")).alias(
            "date"
        ),
        F.coalesce("response_head", F.lit("HTTP/1.1 200 OK\r\n\r\n")).alias(
            "response_head"
        ),
        *(or_empty(name).alias(name) for name in ("request_head", "metadata")),
        payload.alias("payload"),
    )
    capture_hash = F.md5(F.concat_ws(" ", "capture_id", "url", "date", "sha1"))
    captures = with_columns_evaluated_once(
        with_columns_evaluated_once(cleaned, sha1=F.sha1("payload")),
        identity=capture_hash,
    )
    revisits = _find_revisits(
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
    )
    captures_with_originals = Lookup.of(revisits, ["identity"], weight="rows").attach(
        captures, "left"
    )

    # Spark's text writer passes bytes through unchanged but appends a separator to each row.
    # Each row therefore omits its trailing zero byte, which the NUL separator restores.
    compressed = captures_with_originals.select(
        _gzip_records(*_build_capture_records()).cast("string")
    )
    compressed.write.option("maxRecordsPerFile", captures_per_file).text(
        path, "none", lineSep="\0"
    )
    spark = fetches.sparkSession
    for name in files.list_names(spark, path):
        if name.startswith("part-"):
            archive_name = name.removesuffix(".txt") + ".warc.gz"
            files.rename(
                spark, files.join_path(path, name), files.join_path(path, archive_name)
            )


def sha1_to_base32(sha1: ColumnOrName) -> Column:
    """Convert a hex SHA-1 to RFC 4648 Base32, encoding every ten hex digits as eight characters."""
    chunks = [
        F.conv(F.substring(sha1, start, 10), 16, 32) for start in range(1, 40, 10)
    ]
    digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
    letters = string.ascii_uppercase
    return F.translate(digits, string.digits + letters[:22], letters + "234567")


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each capture that duplicates an earlier payload to the ``original`` capture."""
    sort_key = F.struct(
        F.isnull("capture_id").alias("last"), "capture_id", "identity", "url", "date"
    )
    capture_keys = checkpoint_and_release(
        captures.select("sha1", sort_key.alias("capture"))
    )
    originals = capture_keys.groupBy("sha1").agg(
        F.min("capture").alias("original"), (F.count("*") > 1).alias("repeated")
    )
    return (
        capture_keys.join(checkpoint_and_release(originals.filter("repeated")), "sha1")
        .filter(F.col("capture") != F.col("original"))
        .groupBy("capture.identity", "original")
        .agg(F.count("*").alias("rows"))
    )


def _build_capture_records() -> list[Column]:
    """Build a capture's request, response (or revisit) and metadata records.

    The response references the request, and the metadata references the response.
    """
    is_original = F.isnull("original")
    request_id, response_id, metadata_id = (
        _record_id("identity", index) for index in range(3)
    )
    response_head = F.col("response_head").cast("binary")
    return [
        _format_record(
            F.lit("request"),
            F.col("request_head"),
            {
                "WARC-Record-ID": request_id,
                "Content-Type": "application/http; msgtype=request",
            },
        ),
        _format_record(
            F.when(is_original, "response").otherwise("revisit"),
            F.when(is_original, F.concat(response_head, "payload")).otherwise(
                response_head
            ),
            {
                "WARC-Record-ID": response_id,
                "WARC-Concurrent-To": request_id,
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_to_base32("sha1")),
                "WARC-Profile": F.when(~is_original, REVISIT_PROFILE),
                "WARC-Refers-To": _record_id("original.identity", 1),
                "WARC-Refers-To-Target-URI": F.col("original.url"),
                "WARC-Refers-To-Date": F.col("original.date"),
                "Content-Type": "application/http; msgtype=response",
            },
        ),
        _format_record(
            F.lit("metadata"),
            F.col("metadata"),
            {
                "WARC-Record-ID": metadata_id,
                "WARC-Concurrent-To": response_id,
                "Content-Type": "application/warc-fields",
            },
        ),
    ]


def _format_record(
    record_type: Column, block: Column, headers: dict[str, Column | str]
) -> Column:
    """Serialize a WARC record, omitting headers with null values."""
    headers = {
        "WARC-Type": record_type,
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        **headers,
        "Content-Length": F.octet_length(block).cast("string"),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in headers.items()
    ]
    header_text = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit("\r\n"))
    return F.concat(
        header_text.cast("binary"), block.cast("binary"), F.lit(b"\r\n\r\n")
    )


def _record_id(capture_hash: ColumnOrName, record_index: int) -> Column:
    """Build a UUIDv8 from a capture's MD5, with ``record_index`` as the last digit."""
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{11})."
    return F.regexp_replace(
        as_column(capture_hash), pattern, rf"<urn:uuid:$1-$2-8$3-8$4-$5\{record_index}>"
    )


def _gzip_records(*records: Column) -> Column:
    """Compress records into concatenated gzip members and drop the trailing zero byte.

    The last byte is the most significant byte of the gzip size field. If it is nonzero, an empty
    member is appended so that the dropped byte is always zero.
    """

    def compress_row(row: list[bytes]) -> bytes:
        data = b"".join(
            gzip.compress(record, compresslevel=1, mtime=0) for record in row
        )
        return (data + gzip.compress(b"", mtime=0) if data[-1] else data)[:-1]

    @F.arrow_udf("binary")
    def compress(rows: pa.Array) -> pa.Array:
        return pa.array([compress_row(row.as_py()) for row in rows], pa.binary())

    return compress(F.array(*records))
