"""Serialize readings to JSON messages, and parse and validate incoming messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import with_columns_evaluated_once, text
from meterlake.functions.energy import KWH_DIGITS, is_finite

MESSAGE_SCHEMA = (
    "struct<household_id: string, timestamp: string, energy_consumption: double>"
)

# A canonical message matches the publisher's format: these three fields, clean and without escapes.
_ID_PREFIX = '{"household_id":"'
_TIME_PREFIX = '","timestamp":"'
_KWH_PREFIX = '","energy_consumption":'
_CANONICAL_MESSAGE_PATTERN = (
    rf"\A\Q{_ID_PREFIX}\E[\w-]*+{_TIME_PREFIX}{text.MESSAGE_TIME_PATTERN}{_KWH_PREFIX}"
    r"(?:0|[1-9]\d{0,9}+)(?:\.\d{1,4}+)?+\}\z"
)
_TIME_LENGTH = len("YYYY-MM-DD HH:MM:SS")

_NUMERIC_ID_PATTERN = (
    r'("household_id"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)
_END_SENTINEL = "meterlake: end of message"


def encode_messages(readings: DataFrame) -> DataFrame:
    """Add ``message_key`` and a compact JSON ``message_value`` to readings."""
    body = F.struct(
        F.col("lcl_id").alias("household_id"),
        F.col("reading_datetime").cast("string").alias("timestamp"),
        F.col("kwh").alias("energy_consumption"),
    )
    return readings.withColumns(
        {"message_key": F.col("lcl_id"), "message_value": F.to_json(body)}
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse ``message_value`` in a batch or a stream, without failing on malformed messages.

    No rows are dropped. ``reason`` holds the first validation error, or null for a valid message,
    whose reading is returned in ``lcl_id``, ``reading_datetime`` and ``kwh``.

    Nearly all messages are canonical, so their fields are extracted by position, which is several
    times faster than JSON parsing. The rest fall back to the JSON parser with ``MESSAGE_SCHEMA``.
    """
    value = F.col("message_value").cast("string")
    id_end = F.col("id_end")
    closing_quote = F.locate('"', value, len(_ID_PREFIX) + 1)
    prepared = messages.withColumn(
        "id_end", F.when(value.rlike(_CANONICAL_MESSAGE_PATTERN), closing_quote)
    )
    decoded = with_columns_evaluated_once(
        prepared.withColumn("items", F.when(id_end.isNull(), _parse_json(value))),
        reading=F.when(id_end.isNull(), _parse_json_reading(value)).otherwise(
            _extract_canonical_reading(value, id_end)
        ),
    )
    reason = (
        F.when(F.isnull("reading"), "not_json")
        .when(F.isnull("reading.lcl_id"), "no_household")
        .when(F.isnull("reading.reading_datetime"), "bad_time")
        .when(F.isnull("reading.kwh"), "bad_value")
    )
    return decoded.select(*messages.columns, reason.alias("reason"), "reading.*")


def _parse_json(value: Column) -> Column:
    """Parse a message into ``[fields, sentinel]`` if it is a single complete JSON value.

    ``from_json`` ignores trailing content and returns the same nulls for malformed JSON as for an
    empty object. Wrapping the message in an array with a sentinel detects both: it is complete only
    if the sentinel is the second item. Numeric ids are quoted so the parser does not reformat them.
    """
    body = F.regexp_replace(F.try_validate_utf8(value), _NUMERIC_ID_PATTERN, '$1"$2"')
    wrapped = F.concat(F.lit("["), body, F.lit(f',{{"timestamp":"{_END_SENTINEL}"}}]'))
    return F.from_json(
        wrapped, f"array<{MESSAGE_SCHEMA}>", {"allowSingleQuotes": "false"}
    )


def _parse_json_reading(value: Column) -> Column:
    """Return a reading with invalid fields set to null, or null if the message is not a JSON object."""
    body = F.get("items", 0)
    sentinel = F.get("items", 1)
    energy = body.energy_consumption
    # Reparse as decimal where precision matters: a double can fall on the wrong side of a rounding tie.
    decimal_kwh = F.from_json(
        value, f"energy_consumption decimal(38,{KWH_DIGITS})"
    ).energy_consumption
    rounded_kwh = F.when(energy.between(1e-6, 1e15), decimal_kwh.cast("double"))
    reading = _build_reading_struct(
        F.when(body.household_id.isNotNull(), text.stored_id(body.household_id)),
        text.parse_message_time(body.timestamp),
        F.when(
            is_finite(energy) & (energy >= 0),
            F.coalesce(rounded_kwh, F.round(energy, KWH_DIGITS)),
        ),
    )
    is_complete = (F.array_size("items") == 2) & (sentinel.timestamp == _END_SENTINEL)
    return F.when(body.isNotNull() & is_complete, reading)


def _extract_canonical_reading(value: Column, id_end: Column) -> Column:
    """Extract a canonical message's reading; ``id_end`` is the position of the id's closing quote."""

    def slice_bytes(start: Column, end: Column) -> Column:
        return value.cast("binary").substr(start, end - start).cast("string")

    time_start = id_end + len(_TIME_PREFIX)
    time_end = time_start + _TIME_LENGTH
    return _build_reading_struct(
        slice_bytes(F.lit(len(_ID_PREFIX) + 1), id_end),
        slice_bytes(time_start, time_end).try_cast("timestamp_ntz"),
        slice_bytes(time_end + len(_KWH_PREFIX), F.octet_length(value)).try_cast(
            "double"
        ),
    )


def _build_reading_struct(
    household_id: Column, timestamp: Column, kwh: Column
) -> Column:
    return F.struct(
        household_id.alias("lcl_id"),
        timestamp.alias("reading_datetime"),
        kwh.alias("kwh"),
    )


def get_valid_readings(messages: DataFrame) -> DataFrame:
    """Return the readings from valid messages, with partition, offset and ``sent_at``."""
    decoded = decode_messages(messages).filter("reason IS NULL")
    return decoded.drop("reason", "message_key", "message_value")


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages unchanged, with their rejection reason and size in bytes."""
    size_bytes = F.octet_length("message_value").cast("bigint").alias("size_bytes")
    rejected = decode_messages(messages).filter("reason IS NOT NULL")
    return rejected.select(*messages.columns, "reason", size_bytes)
