"""Tests for publishing a CSV export in full or in batches. The malformed files are synthetic."""

import pytest

from meterlake.operators.messages import get_valid_readings
from meterlake.plans.publish import publish_csv, publish_rows
from meterlake.session import unless_set
from meterlake.sources.csv_export import MissingColumnError, split_into_sections
from meterlake.sources.inputs import EXPORT_ROWS
from meterlake.sources.topics import FolderTopic
from tests.builders import CSV_HEADER, at, list_data_files, make_df, collect_sorted_rows


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "topic"))


def write_csv_file(tmp_path, content: bytes) -> str:
    path = tmp_path / "export.csv"
    path.write_bytes(content)
    return str(path)


def counts(result) -> tuple:
    return result.scanned, result.sent, result.skipped


def test_matches_columns_by_trimmed_name_and_replaces_invalid_bytes(
    spark, tmp_path, topic
):
    csv_path = write_csv_file(
        tmp_path,
        b"KWH/hh (per half hour) ,tariff, DateTime,LCLid\r\n"
        b" 0.12345 ,Std,2024-03-10 02:30:00.0000000,A\xff\r\n"
        b'1,Std,20240311,"flat ""B"", rear",surplus\r\n'
        b"Null,Std,2024-03-12,C\r\n"
        b"1,Std\r\n",
    )
    assert counts(publish_csv(spark, csv_path, topic)) == (4, 2, 2)
    messages = topic.backlog(spark)
    assert collect_sorted_rows(
        get_valid_readings(messages), "lcl_id", "reading_datetime", "kwh"
    ) == [
        ("A\ufffd", at("2024-03-10 02:30"), 0.1235),
        ('flat "B", rear', at("2024-03-11"), 1),
    ]
    assert collect_sorted_rows(messages, "message_key") == [
        ("A\ufffd".encode(),),
        (b'flat "B", rear',),
    ]


def test_missing_file_fails(spark, tmp_path, topic):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        publish_csv(spark, str(tmp_path / "nowhere.csv"), topic)


def test_missing_column_error_includes_actual_header(spark, tmp_path, topic):
    with pytest.raises(
        MissingColumnError, match=r"'DateTime'.*\['LCLid', 'datetime'\]"
    ):
        publish_csv(
            spark, write_csv_file(tmp_path, b"LCLid,datetime\nA,2024-01-01\n"), topic
        )


def test_uses_first_duplicate_column_and_ignores_byte_order_mark(
    spark, tmp_path, topic
):
    content = f"{CSV_HEADER},,LCLid\nA,2024-01-01,1,,B\n".encode("utf-8-sig")
    result = publish_csv(spark, write_csv_file(tmp_path, content), topic)
    assert collect_sorted_rows(result.rows, "lcl_id") == [("A",)]


def test_rejects_directory_with_mismatched_headers(spark, tmp_path, topic):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "1.csv").write_text(f"{CSV_HEADER}\n7,2024-01-01,1\n")
    (export_dir / "2.csv").write_text(
        "KWH/hh (per half hour),DateTime,LCLid\n1,2024-01-01,7\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        publish_csv(spark, str(export_dir), topic)
    assert not list_data_files(topic.path)


def test_resuming_across_file_splits_sends_each_valid_row_exactly_once(
    spark, tmp_path, topic
):
    kwh_values = ["Null" if i % 7 == 0 else i for i in range(1, 301)]
    lines = [CSV_HEADER, *[f"A,2024-01-01,{kwh}" for kwh in kwh_values]]
    csv_path = write_csv_file(tmp_path, "\n".join(lines).encode())
    with unless_set(spark, {"spark.sql.files.maxPartitionBytes": 400}):
        first_run = publish_csv(spark, csv_path, topic, max_sent=60)
        second_run = publish_csv(
            spark, csv_path, topic, start_after=first_run.scanned, max_sent=100
        )
        final_run = publish_csv(spark, csv_path, topic, start_after=second_run.scanned)
    assert counts(first_run) == (69, 60, 9)
    assert counts(second_run) == (186, 100, 17)
    assert counts(final_run) == (300, 98, 16)
    sent_df = get_valid_readings(topic.backlog(spark))
    assert collect_sorted_rows(sent_df, "kwh") == [
        (kwh,) for kwh in kwh_values if kwh != "Null"
    ]
    assert (
        len(set(collect_sorted_rows(sent_df, "topic_partition", "topic_offset"))) == 258
    )


@pytest.mark.parametrize(
    ("start_after", "max_sent", "expected"),
    [
        (1, 2, (42, 2, 39)),
        (1, 9, (44, 3, 40)),
        (41, 0, (44, 2, 1)),
        (44, 0, (44, 0, 0)),
        (99, 5, (44, 0, 0)),
    ],
)
def test_publish_counts_account_for_rejected_rows(
    spark, topic, start_after, max_sent, expected
):
    kwh_values = ["1", "1", *["bad"] * 39, "1", "1", "bad"]
    rows = [(i * 20_000, "A", "2024-01-01", kwh) for i, kwh in enumerate(kwh_values)]
    export = split_into_sections(make_df(spark, EXPORT_ROWS.schema, rows[::-1]))
    result = publish_rows(export, topic, start_after=start_after, max_sent=max_sent)
    assert counts(result) == expected
    assert topic.backlog(spark).count() == result.sent


def test_rejects_negative_start_position(spark, topic):
    with pytest.raises(ValueError, match="negative"):
        publish_rows(
            split_into_sections(make_df(spark, EXPORT_ROWS.schema, [])),
            topic,
            start_after=-1,
        )
