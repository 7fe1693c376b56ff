"""Input tables and their explicit schemas. Schemas are never inferred."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources import files


@dataclass(frozen=True)
class InputTable:
    """A Parquet input table, stored as a single file or a directory of files."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return files.join_path(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return self.read_path(spark, self.path_in(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from an explicit path, including any partition columns."""
        files.require_exists(spark, path, f"Table {self.name}")
        return spark.read.schema(self.schema).parquet(path)


# Landed readings: no nulls, whole seconds, kWh finite and non-negative with at most 4 decimals.
READINGS = InputTable(
    "meter_readings",
    "lcl_id string, reading_datetime timestamp_ntz, kwh double, ingested_at timestamp_ntz",
)
# Topic messages, unique by partition and offset. Key and value may contain arbitrary bytes.
MESSAGES = InputTable(
    "meter_messages",
    "topic_partition bigint, topic_offset bigint, sent_at timestamp_ntz, "
    "message_key binary, message_value binary",
)
# The bulk CSV export split into raw fields. row_no is unique and defines the file order.
EXPORT_ROWS = InputTable(
    "export_rows",
    "row_no bigint, id_text string, datetime_text string, kwh_text string",
)
# The text lines of the collectors' daily CSV dumps. Line 1 of a file is its header.
DUMP_LINES = InputTable(
    "dump_lines", "file_id bigint, line_no bigint, line_text string"
)
# The dump manifest: file metadata declared by the collectors.
DUMP_FILES = InputTable(
    "dump_files",
    "file_id bigint, file_name string, collector string, dump_date date, "
    "received_at timestamp_ntz, declared_lines bigint, declared_sha256 string",
)
# Appended household forecast runs. generated_at is the version column.
FORECAST_RUNS = InputTable(
    "forecast_versions",
    "lcl_id string, forecast_date date, model_name string, actual_kwh double, "
    "forecast_kwh double, lower_bound double, upper_bound double, generated_at timestamp_ntz",
)
