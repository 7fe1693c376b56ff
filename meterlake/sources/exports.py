"""Text exports for downstream systems. Writes fail if the output directory already exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions.text import kwh_text, stored_id

LINES_PER_CHUNK = 10_000
_JSON_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_tsv_chunks(
    readings_df: DataFrame, export_dir: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Write ID, timestamp and kWh as TSV files sized for a database bulk load."""
    line = F.concat_ws(
        "\t",
        stored_id("lcl_id"),
        F.col("reading_datetime").cast("string"),
        kwh_text("kwh"),
    )
    writer = readings_df.select(line).write.option("maxRecordsPerFile", lines_per_chunk)
    writer.text(export_dir, lineSep="\n")


def read_tsv_chunks(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported lines exactly as written.

    Chunks are small, so each is read whole. Spark's line reader would treat a carriage return in
    an ID as a line ending, and a leading U+FEFF as a byte order mark.
    """
    chunks_df = spark.read.text(export_dir, wholetext=True)
    return chunks_df.select(F.explode(F.split("value", "\n")).alias("line")).filter(
        "line != ''"
    )


def write_json_lines(df: DataFrame, export_dir: str) -> None:
    """Write one JSON object per row. Reading the files in name order preserves any sort order."""
    df.write.options(ignoreNullFields=False, **_JSON_FORMATS).json(export_dir)


def read_json_lines(
    spark: SparkSession, export_dir: str, schema: StructType | str
) -> DataFrame:
    """Read a JSON Lines export, failing on any record that does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_JSON_FORMATS)
        .json(export_dir)
    )
