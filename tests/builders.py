"""Test helpers for building small input tables and inspecting job output on disk."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.inputs import READINGS, InputTable

HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
CSV_HEADER = "LCLid,DateTime,KWH/hh (per half hour)"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(time: str | datetime) -> datetime:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def reading(
    household: str,
    time: str | datetime,
    kwh: float,
    landed: str | datetime | None = None,
) -> tuple:
    """Build a raw table row. The ingestion time defaults to one minute after the reading."""
    return (
        household,
        at(time),
        float(kwh),
        at(landed or at(time) + timedelta(minutes=1)),
    )


def make_reading_series(
    household: str, start: str | datetime, step: timedelta, values: Iterable
) -> list[tuple]:
    """Build readings at a fixed interval. A None value leaves a gap."""
    return [
        reading(household, at(start) + index * step, kwh)
        for index, kwh in enumerate(values)
        if kwh is not None
    ]


def make_message_body(household: str, time: str | datetime, kwh: float) -> bytes:
    payload = {
        "household_id": household,
        "timestamp": str(at(time)),
        "energy_consumption": kwh,
    }
    return json.dumps(payload, separators=(",", ":")).encode()


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    types = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_readings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, READINGS.schema, rows)


def write_table(path: str | Path, table: InputTable, rows: Iterable[tuple]) -> str:
    pq.write_table(make_arrow_table(table.schema, rows), path)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the data files in a directory. Each write produces new file names."""
    return set(Path(directory).rglob("part-*"))


def read_ids_from_new_files(
    previous_files: set[Path], directory: str | Path
) -> list[str]:
    """Return the household ID of each row in new files, asserting all previous files remain."""
    assert previous_files <= list_data_files(directory)
    tables = [
        pq.ParquetFile(path).read()
        for path in list_data_files(directory) - previous_files
    ]
    return sorted(
        household for table in tables for household in table["lcl_id"].to_pylist()
    )


@contextmanager
def stopped_at(owner: object, step: str) -> Iterator[None]:
    """Patch ``step`` on a module or class to simulate a crash, and assert that the block raises."""
    with patch.object(owner, step, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield
