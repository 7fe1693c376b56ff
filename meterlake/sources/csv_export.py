"""Read the bulk CSV export as raw string fields in a deterministic order.

Both entry points return ``section``, ``row_no``, ``id_text``, ``datetime_text`` and ``kwh_text``.
A section is a range of consecutive rows small enough for one task. Rows are ordered by section
and then by ``row_no``, which lets publishing resume without a global sort.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterlake.functions.text import WHITE_SPACE
from meterlake.sources import files

# Header names of the columns required in every export and dump.
HEADER_NAMES = {
    "id_text": "LCLid",
    "datetime_text": "DateTime",
    "kwh_text": "KWH/hh (per half hour)",
}
_SECTION_BITS = 16


class MissingColumnError(ValueError):
    """The export's header lacks a required column."""


def read_export(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = False,
    order_column: str | None = None,
) -> DataFrame:
    """Read a UTF-8 CSV file, or a directory of files with the same header, in file order.

    Columns are matched by trimmed name, and invalid bytes become U+FFFD. Set ``multiline`` if
    quoted fields may contain line breaks; Spark then cannot split a file across tasks.
    ``order_column`` names a column of unique row numbers that overrides the file order.
    """
    files.require_exists(spark, path, "CSV export")
    options = {
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": multiline,
        "mode": "PERMISSIVE",
    }
    first_line = spark.read.options(**options).csv(path).first() or ()
    header = [name or "" for name in first_line]
    required_columns = HEADER_NAMES | ({"row_no": order_column} if order_column else {})
    positions = {
        field: _find_column_index(header, name)
        for field, name in required_columns.items()
    }
    raw_df = _read_as_text(spark.read.options(**options), path, header)
    fields = [
        F.make_valid_utf8(raw_df[index]).alias(field)
        for field, index in positions.items()
    ]
    if order_column:
        return split_into_sections(
            raw_df.select(fields).withColumn("row_no", F.col("row_no").cast("bigint"))
        )
    split_id = F.concat_ws(
        " ", "_metadata.file_path", F.lpad("_metadata.file_block_start", 19, "0")
    )
    return raw_df.select(
        split_id.alias("section"),
        F.monotonically_increasing_id().alias("row_no"),
        *fields,
    )


def _read_as_text(reader: DataFrameReader, path: str, header: list[str]) -> DataFrame:
    """Read the data rows as strings, with positional column names.

    If the header names form a valid schema, Spark rejects any file with a different header.
    """
    positional_names = [f"field_{position}" for position in range(len(header))]
    is_valid_header = all(header) and len({name.lower() for name in header}) == len(
        header
    )
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (header if is_valid_header else positional_names)
        ]
    )
    return reader.csv(
        path, schema, header=True, enforceSchema=not is_valid_header
    ).toDF(*positional_names)


def split_into_sections(export_df: DataFrame) -> DataFrame:
    """Assign rows to sections of at most 65,536 rows, based on their unique ``row_no``."""
    return export_df.withColumn("section", F.shiftright("row_no", _SECTION_BITS))


def _find_column_index(header: list[str], name: str) -> int:
    names = [raw_name.strip(WHITE_SPACE) for raw_name in header]
    if name not in names:
        raise MissingColumnError(
            f"The export has no column {name!r}; its header is {header}"
        )
    return names.index(name)
