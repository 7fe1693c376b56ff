"""Tests for encoding and decoding topic messages. The malformed messages are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from meterlake.operators.messages import decode_messages, encode_messages
from meterlake.sources.inputs import MESSAGES
from meterlake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    to_kafka,
    resolve_topic,
)
from tests.builders import at, make_df, reading, make_readings_df, collect_sorted_rows

TIME = "2024-03-10 02:30:00"


def body(household='"A"', time=f'"{TIME}"', energy="0.5") -> bytes:
    fields = (
        f'"household_id":{household},"timestamp":{time},"energy_consumption":{energy}'
    )
    return b"{" + fields.encode() + b"}"


def decode_values(spark, values) -> list:
    messages = make_df(spark, "message_value binary", [(value,) for value in values])
    return decode_messages(messages).drop("message_value").collect()


def test_invalid_messages_get_first_matching_rejection_reason(spark):
    invalid_values_by_reason = {
        "not_json": [
            None,
            b"",
            b" ",
            b"null",
            b'"text"',
            b"[" + body() + b"]",
            body()[:-1],
            body() + body(),
            body() + b"," + body(),
            body() + b"]",
            body().replace(b'"', b"'"),
            body(energy="01"),
            body().replace(b"A", b"\xff"),
            body() + b',{"timestamp":"meterlake: end of message"}',
        ],
        "no_household": [
            b"{}",
            body("null", "null"),
            body().replace(b"household", b"Household"),
        ],
        "bad_time": [
            body(time=time, energy="-1")
            for time in (
                "null",
                "1710037800",
                '"2024-02-30 00:00:00"',
                f'"{TIME}Z"',
                f'"{TIME} "',
            )
        ],
        "bad_value": [
            body(energy=energy)
            for energy in (
                "null",
                '"0.5"',
                "true",
                "[1]",
                "NaN",
                "Infinity",
                "1e999",
                "-0.00001",
            )
        ],
    }
    expected = {
        value: reason
        for reason, values in invalid_values_by_reason.items()
        for value in values
    }
    reasons = [row.reason for row in decode_values(spark, expected)]
    assert dict(zip(expected, reasons, strict=True)) == expected


def test_decodes_valid_edge_case_messages(spark):
    expected = {
        body(energy="2"): ("A", 2),
        body(energy="12.345e-2"): ("A", 0.1235),
        body(energy="0.12344999999999999999"): ("A", 0.1234),
        body(energy="1e-999999999"): ("A", 0),
        body(energy="-0.0"): ("A", 0),
        body('" a\\tb\\u00a0"'): ("ab", 0.5),
        body('" "'): ("", 0.5),
        body("1.50"): ("1.50", 0.5),
        b'\n{"more": {"timestamp": ["'
        + b"x" * 100_000
        + b'"]},'
        + body()[1:]
        + b" ": ("A", 0.5),
    }
    assert [tuple(row) for row in decode_values(spark, expected)] == [
        (None, household, at(TIME), kwh) for household, kwh in expected.values()
    ]


def test_decoding_fast_path_matches_json_parser(spark):
    rng, values = random.Random(1), []
    for _ in range(3000):
        energy = f"{rng.uniform(0, 20):.{rng.randrange(7)}f}"
        value = bytearray(body('"EM-01"', energy=energy))
        value[rng.randrange(len(value))] = rng.choice(b'0123456789 -:."\\,}e')
        values.append(bytes(value))
    # A leading space is insignificant in JSON but bypasses the fast path.
    assert decode_values(spark, values) == decode_values(
        spark, [b" " + value for value in values]
    )


def test_encoded_messages_are_compact_and_round_trip(spark):
    readings = make_readings_df(
        spark, [reading('é "B"\\', TIME, 0.0001), reading("A", TIME, 0.5)]
    )
    messages = encode_messages(readings).select("message_key", "message_value")
    (_, plain_value), (key, escaped_value) = collect_sorted_rows(messages)
    assert plain_value.encode() == body()
    assert json.loads(escaped_value)["household_id"] == key == 'é "B"\\'
    columns = ("lcl_id", "reading_datetime", "kwh")
    assert collect_sorted_rows(
        decode_messages(messages), *columns
    ) == collect_sorted_rows(readings, *columns)


def test_kafka_records_convert_to_message_schema(spark):
    sent_df = make_df(
        spark,
        "row_no bigint, message_key string, message_value string",
        [(7, "A", "{}")],
    )
    records = to_kafka(sent_df)
    assert collect_sorted_rows(records) == [(b"A", b"{}", [("row_no", b"7")])]
    metadata_columns = {
        "partition": F.lit(3),
        "offset": F.lit(2**40),
        "timestamp": F.current_timestamp(),
    }
    received_df = from_kafka(records.withColumns(metadata_columns))
    assert received_df.dtypes == make_df(spark, MESSAGES.schema, []).dtypes
    assert collect_sorted_rows(received_df.drop("sent_at")) == [(3, 2**40, b"A", b"{}")]


@pytest.mark.parametrize(("cores", "tasks"), [(2, 2), (8000, 8)])
def test_kafka_options_limit_batch_size_and_tolerate_data_loss(cores, tasks):
    options = KafkaTopic("broker:9092", "readings").stream_options(cores)
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    assert (options["maxOffsetsPerTrigger"], options["minPartitions"]) == (
        100_000,
        tasks,
    )


def test_resolve_topic_parses_addresses():
    assert resolve_topic("kafka://a:1,b:2/readings") == KafkaTopic(
        "a:1,b:2", "readings", 100_000
    )
    assert resolve_topic("/archive/readings") == FolderTopic("/archive/readings")
    with pytest.raises(ValueError, match="host:port/name"):
        resolve_topic("kafka://a:1")
