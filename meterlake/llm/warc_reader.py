"""Read WARC archives into a DataFrame with one row per record."""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The prefix of every record in WARC 1.0 and 1.1.
_RECORD_MARKER = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_BATCH_BYTES = 8 * 1024 * 1024
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_ARROW_TYPE = pa.struct(
    {
        "record_id": pa.string(),
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "complete": pa.bool_(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_RECORD_SCHEMA = (
    f"record_id string, {', '.join(f'{name} string' for name in _HEADER_FIELDS)}, "
    "concurrent_to array<string>, complete boolean, http_head string, payload binary"
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``.warc.gz`` and ``.warc`` files under ``path`` recursively, one task per file.

    Compressed files are streamed and can be any size; uncompressed files are loaded whole. Spark
    splits the stream at every record marker, and Content-Length determines the actual record
    boundaries. An HTTP record's block is split into http_head and payload. The payload is not
    decoded.

    Bytes between records are skipped. ``complete`` is false for records that are truncated or have
    no valid length. A missing record id falls back to the file path and record index.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    compressed = reader.text(
        path, lineSep=_RECORD_MARKER.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = reader.load(path, "binaryFile", pathGlobFilter="*.warc")
    chunks = compressed.select(
        "_metadata.file_path", F.col("value").cast("binary")
    ).union(uncompressed.select("path", "content"))
    return chunks.mapInArrow(_iter_record_batches, _RECORD_SCHEMA)


def _iter_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        (path.as_py(), chunk)
        for batch in batches
        for path, data in zip(*batch.columns, strict=True)
        for chunk in data.as_py().split(_RECORD_MARKER)
    )
    rows, buffered_bytes = [], 0
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        for index, (headers, block, is_complete) in enumerate(
            _parse_records(map(itemgetter(1), file_chunks))
        ):
            rows.append(
                _record_to_row(
                    headers, block, is_complete, fallback_id=f"{path}#{index}"
                )
            )
            if (buffered_bytes := buffered_bytes + len(block) + 1024) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, _RECORD_ARROW_TYPE)
                )
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_ARROW_TYPE))


def _parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict, bytes, bool]]:
    """Yield ``(headers, block, is_complete)`` per record from a file split on the record marker."""
    for chunk in chunks:
        if chunk[1:3] != b"\r\n":
            continue
        buffer = bytearray(chunk)
        while _BLANK_LINE not in chunk and (chunk := next(chunks, None)) is not None:
            buffer += _RECORD_MARKER + chunk
        raw_headers, _, block = buffer.partition(_BLANK_LINE)
        headers = defaultdict(list)
        for line in re.sub(
            r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
        ).split("\r\n")[1:]:
            name, _, value = line.partition(":")
            headers[name.lower()].append(value.strip())
        raw_length = headers.get("content-length", [""])[0]
        length = (
            int(raw_length) if raw_length.isdecimal() and len(raw_length) < 20 else None
        )
        while len(block) < (length or 0) and (chunk := next(chunks, None)) is not None:
            block += _RECORD_MARKER + chunk
        yield headers, bytes(block[:length]), length is not None and len(
            block
        ) >= length


def _record_to_row(
    headers: dict, block: bytes, is_complete: bool, fallback_id: str
) -> tuple:
    http_head = None
    if headers.get("content-type", [""])[0].lower().startswith("application/http"):
        header_end = _HTTP_HEADER_END_PATTERN.search(block).end()
        http_head = block[:header_end].decode(errors="replace")
        block = block[header_end:]
    return (
        headers.get("warc-record-id", [fallback_id])[0],
        *(headers.get(name, [None])[0] for name in _HEADER_FIELDS.values()),
        headers["warc-concurrent-to"],
        is_complete,
        http_head,
        block,
    )
