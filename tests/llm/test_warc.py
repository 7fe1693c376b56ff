"""Tests for writing, reading and assembling WARC records, using synthetic fetches and archives."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import AnalysisException

from meterlake.llm import queries
from meterlake.llm.captures import assemble_captures
from meterlake.llm.warc_reader import read_records
from meterlake.llm.warc_writer import write_archives
from tests.builders import at, make_df, collect_sorted_rows
from tests.llm.texts import with_conflicting_columns

FETCHES_SCHEMA = (
    "capture_id bigint, url string, fetched_at timestamp_ntz, request_head string, "
    "response_head string, payload binary, metadata string"
)
HTTP_HEADS = "GET / HTTP/1.1\r\n\r\n", "HTTP/1.1 200 OK\r\n\r\n"


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b"x"
) -> bytes:
    fields = [f"warc-type: {record_type}", f"WARC-Record-ID:\r\n <{record_id}>"]
    fields += [f"Content-Length: {len(block)}"]
    fields += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return "\r\n".join(["WARC/1.0", *fields, "\r\n"]).encode() + block + b"\r\n\r\n"


def make_fetches_df(
    spark, payloads, url="http://example.org/WARC/1.1 a\r\nWARC-Type: x"
):
    rows = [
        (
            capture_id,
            url,
            at("2024-03-10 02:30"),
            *HTTP_HEADS,
            payload,
            f"page-id: {capture_id}\r\n",
        )
        for capture_id, payload in enumerate(payloads)
    ]
    return with_conflicting_columns(make_df(spark, FETCHES_SCHEMA, rows))


def test_payloads_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    nested_payload = make_warc_record("response", "inner") * 2
    large_payload = bytes(range(256)) * 9_000
    payloads = [
        b"same",
        None,
        nested_payload,
        large_payload,
        b"",
        b"same",
        b"\r\n\r\n",
        b"same",
    ]
    archive_dir = str(tmp_path / "archives")
    fetches_df = make_fetches_df(spark, payloads)
    write_archives(
        fetches_df.union(fetches_df.limit(2)).repartition(3),
        archive_dir,
        captures_per_file=2,
    )

    payloads, expected = [payload or b"" for payload in payloads], []
    for capture_id, payload in enumerate(payloads):
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        original_id = payloads.index(payload)
        type_and_reference = (
            ("response", None)
            if original_id == capture_id
            else ("revisit", original_id)
        )
        expected.append(
            (capture_id, len(payload), digest.decode(), *type_and_reference, 3)
        )
    assert (
        collect_sorted_rows(queries.read_archived_pages(spark, archive_dir)) == expected
    )
    responses = (
        read_records(spark, archive_dir).filter("record_type = 'response'").collect()
    )
    assert {bytes(row.payload) for row in responses} == set(payloads)
    assert {row.declared_digest for row in responses} == {
        f"sha1:{row[2]}" for row in expected
    }
    assert {row.date for row in responses} == {"2024-03-10T02:30:00Z"}


def test_each_record_is_a_gzip_member_with_correct_content_length(spark, tmp_path):
    fetches_df = make_fetches_df(spark, [b"ab", b"ab"], url=None).coalesce(1)
    write_archives(fetches_df, str(tmp_path / "archives"), min_revisit_bytes=3)
    [archive] = (tmp_path / "archives").glob("*.warc.gz")
    remaining_bytes = archive.read_bytes()
    record_types = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining_bytes).partition(
            b"\r\n\r\n"
        )
        fields = dict(re.findall(r"\r\n([\w-]+): (.*?)(?=\r|$)", header.decode()))
        assert (
            decompressor.eof and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert re.fullmatch(r"<urn:uuid:[\da-f-]{36}>", fields["WARC-Record-ID"])
        remaining_bytes = decompressor.unused_data
        record_types.append(fields["WARC-Type"])
    assert record_types == ["request", "response", "metadata"] * 2
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(fetches_df, str(tmp_path / "archives"))


def test_payload_is_preserved_when_other_fields_are_null(spark, tmp_path):
    write_archives(
        make_df(spark, FETCHES_SCHEMA, [(*[None] * 5, b"a\n\nb", None)]),
        str(tmp_path / "new"),
    )
    [capture] = assemble_captures(read_records(spark, str(tmp_path / "new"))).collect()
    assert (capture.response.target_uri, capture.response.payload) == (
        "about:blank",
        b"a\n\nb",
    )


def test_concurrent_records_are_linked_in_either_direction_and_across_files(
    spark, tmp_path
):
    gzip_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "r1", "q1"),
        make_warc_record("revisit", "r2"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records * 2)))
    uncompressed_records = [
        make_warc_record("request", "q1", "r1"),
        b"junk between records",
        make_warc_record("request", "q2", "r2"),
        make_warc_record("metadata", "m2", "q2"),
        make_warc_record("metadata", "m1", "r2", "q2"),
        make_warc_record("request", "failed", "lost"),
        make_warc_record("metadata", "why", "failed"),
        make_warc_record("resource", "cut", block=b"0123456789")[:-8],
    ]
    (tmp_path / "b.warc").write_bytes(b"".join(uncompressed_records))
    captures = assemble_captures(
        with_conflicting_columns(read_records(spark, str(tmp_path)))
    )
    actual_df = captures.select(
        "capture_id", "response.complete", "requests.record_id", "metadata.record_id"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("<cut>", False, [], []),
        ("<failed>", None, ["<failed>"], ["<why>"]),
        ("<r1>", True, ["<q1>"], []),
        ("<r2>", True, ["<q2>"], ["<m1>", "<m2>"]),
    ]


def test_empty_table(spark, tmp_path):
    write_archives(make_fetches_df(spark, []), str(tmp_path / "archives"))
    assert (
        queries.read_archived_pages(spark, str(tmp_path / "archives")).collect() == []
    )
