"""Warehouse table definitions: schemas, keys and partitioning."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import year_month


@dataclass(frozen=True)
class Table:
    """A Parquet table.

    Attributes:
        name: the table's directory name in the warehouse and its name in the catalog.
        columns: comma-separated ``name type`` pairs.
        key: the sort key within each file, and the merge key for upserts.
        month_of: the date or timestamp column used to partition the table by month.
        by_load: partition by load ID, so that rerunning a load overwrites it.
        versioned: with ``by_load``, store upserts as loads and expose the latest row per key.
        calendar_sized: size depends only on the date range, so one file per partition is enough.
        grouped: rows are aggregated by ``year_month`` and key, and keep that ``year_month``. They
            are already evenly distributed and sorted, so each task writes one file per month.
        optional: columns that default to null when missing from the input.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    month_of: str | None = None
    by_load: bool = False
    versioned: bool = False
    calendar_sized: bool = False
    grouped: bool = False
    optional: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The declared columns and their types."""
        return dict(column.split() for column in self.columns.split(","))

    @property
    def partition_types(self) -> dict[str, str]:
        """The partition columns and their types, outermost first."""
        return {
            **({"year_month": "int"} if self.month_of else {}),
            **({"load_id": "string"} if self.by_load else {}),
        }

    @property
    def stored_types(self) -> dict[str, str]:
        """All stored columns and their types, including any version and partition columns."""
        return (
            self.types
            | ({"version": "bigint"} if self.versioned else {})
            | self.partition_types
        )

    @property
    def schema(self) -> str:
        """The full schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.stored_types.items()
        )

    @property
    def is_newest(self) -> str:
        """SQL that flags each key's latest version. Month and key filters can be pushed down."""
        window_keys = ", ".join(
            ["year_month", *self.key] if self.month_of else self.key
        )
        return (
            f"row_number() OVER (PARTITION BY {window_keys} ORDER BY version DESC) = 1"
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the table's schema, including partition columns."""
        derived_cols: dict[str, Column] = {
            name: F.lit(None) for name in self.optional if name not in rows.columns
        }
        if self.month_of and not (self.grouped and "year_month" in rows.columns):
            derived_cols["year_month"] = year_month(self.month_of)
        types = self.stored_types
        return (rows.withColumns(derived_cols) if derived_cols else rows).selectExpr(
            *[
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in types.items()
            ]
        )


_READING = "lcl_id string, reading_datetime timestamp_ntz, kwh double"
_READING_KEY = ("lcl_id", "reading_datetime")
_MESSAGE = "topic_partition bigint, topic_offset bigint"
_MESSAGE_KEY = ("topic_partition", "topic_offset")
_SPREAD_AND_COUNTS = "avg_kwh double, min_kwh double, max_kwh double, reading_count bigint, household_count bigint"
_WRITTEN_BY = "generation string, batch_id bigint"
_BAND = "actual_kwh double, forecast_kwh double, lower_bound double, upper_bound double"

# The seven analytics tables.

RAW = Table(
    "raw",
    f"{_READING}, ingested_at timestamp_ntz, {_MESSAGE}, file_id bigint, line_no bigint",
    key=_READING_KEY,
    month_of="reading_datetime",
    by_load=True,
    optional=(*_MESSAGE_KEY, "file_id", "line_no"),
)
HOURLY = Table(
    "hourly",
    "reading_hour timestamp_ntz, year int, month int, day int, hour int, day_of_week int, "
    f"is_weekend int, total_kwh double, {_SPREAD_AND_COUNTS}",
    key=("reading_hour",),
    month_of="reading_hour",
    calendar_sized=True,
)
DAILY = Table(
    "daily",
    "reading_date date, year int, month int, day int, day_of_week int, day_name string, "
    f"is_weekend int, total_kwh double, {_SPREAD_AND_COUNTS}, peak_hour int",
    key=("reading_date",),
    month_of="reading_date",
    calendar_sized=True,
)
MONTHLY = Table(
    "monthly",
    "year int, month int, month_name string, season string, total_kwh double, "
    f"avg_daily_kwh double, {_SPREAD_AND_COUNTS}",
    key=("year", "month"),
    calendar_sized=True,
)
HOUSEHOLD = Table(
    "household",
    "lcl_id string, first_reading timestamp_ntz, last_reading timestamp_ntz, days_active int, "
    "total_kwh double, avg_kwh_per_reading double, avg_daily_kwh double, min_kwh double, "
    "max_kwh double, reading_count bigint, consumer_tier string",
    key=("lcl_id",),
    by_load=True,
    versioned=True,
)
ANOMALIES = Table(
    "anomalies",
    f"{_READING}, expected_kwh double, baseline_std double, z_score double, "
    "anomaly_method string, severity string, detected_at timestamp_ntz",
    key=_READING_KEY,
    month_of="reading_datetime",
)
FORECAST = Table(
    "forecast",
    f"forecast_date date, {_BAND}, model_name string, generated_at timestamp_ntz",
    key=("forecast_date", "model_name"),
    calendar_sized=True,
)
ANALYTICS_TABLES = (RAW, HOURLY, DAILY, MONTHLY, HOUSEHOLD, ANOMALIES, FORECAST)

# Tables written by the other batch jobs.

HOUSEHOLD_MONTHS = Table(
    "household_months",
    "lcl_id string, month_start date, ticks double, reading_count bigint, min_kwh double, "
    "max_kwh double, first_reading timestamp_ntz, last_reading timestamp_ntz, hour_mask int, "
    "day_mask int",
    key=("lcl_id", "month_start"),
    month_of="month_start",
    by_load=True,
    versioned=True,
)
BASELINES = Table(
    "baselines",
    "lcl_id string, hour_of_day int, avg_kwh double, std_kwh double, reading_count bigint",
    key=("lcl_id", "hour_of_day"),
)
COMPACTED = Table(
    "compacted",
    f"{_READING}, ingested_at timestamp_ntz, copies bigint, conflicting boolean",
    key=_READING_KEY,
    month_of="reading_datetime",
)
CORRECTED = Table(
    "corrected",
    f"{_READING}, previous_kwh double, action string, ingested_at timestamp_ntz, copies bigint, "
    f"sent_at timestamp_ntz, {_MESSAGE}",
    key=_READING_KEY,
    month_of="reading_datetime",
    grouped=True,
)
HOUSEHOLD_FORECASTS = Table(
    "household_forecasts",
    f"lcl_id string, forecast_date date, model_name string, {_BAND}, "
    "generated_at timestamp_ntz, versions bigint, merged_by string",
    key=("lcl_id", "forecast_date", "model_name"),
    month_of="forecast_date",
)
DUMP_LOADS = Table(
    "dump_loads",
    "file_id bigint, header string, refused boolean, scanned_lines bigint, loaded_lines bigint, "
    "skipped_lines bigint, loaded_at timestamp_ntz",
    key=("file_id",),
    by_load=True,
)
DUMP_CHECKS = Table(
    "dump_checks",
    "file_id bigint, file_name string, line_count bigint, size_bytes bigint, status string",
    key=("file_id",),
)
DUMP_QUARANTINE = Table(
    "dump_quarantine",
    "file_id bigint, path string, status string, sha256 string, content binary, "
    "refused_at timestamp_ntz",
    key=("path",),
    by_load=True,
)
AWAITED_DUMPS = Table(
    "awaited_dumps",
    "collector string, dump_date date, announced boolean",
    key=("collector", "dump_date"),
)
GAPS = Table(
    "gaps",
    "lcl_id string, gap_start timestamp_ntz, gap_end timestamp_ntz, missing_slots bigint",
    key=("lcl_id", "gap_start"),
)
SWINGS = Table(
    "swings",
    "lcl_id string, reading_datetime timestamp_ntz, previous_kwh double, kwh double, "
    "change_kwh double, z_score double",
    key=_READING_KEY,
    month_of="reading_datetime",
)
NEXT_DAY_FORECASTS = Table(
    "next_day_forecasts",
    "lcl_id string, forecast_date date, recent_days int, recent_kwh double, forecast_kwh double, "
    "model_name string, generated_at timestamp_ntz",
    key=("lcl_id", "forecast_date", "model_name"),
    month_of="forecast_date",
    by_load=True,
    versioned=True,
)
DAILY_PARITY = Table(
    "daily_parity",
    "reading_date date, raw_count bigint, hourly_count bigint, daily_count bigint, "
    "in_parity boolean",
    key=("reading_date",),
    calendar_sized=True,
)
DAILY_REPORT = Table(
    "daily_report",
    "reading_date date, total_kwh double, reading_count bigint, loaded_count bigint, "
    "household_count bigint, peak_hour int, anomaly_count bigint, critical_count bigint, "
    "alert boolean, swing_count bigint, in_parity boolean",
    key=("reading_date",),
    calendar_sized=True,
)
DAILY_ALERTS = replace(DAILY_REPORT, name="daily_alerts")
GRID_REPORT = Table(
    "grid_report",
    "reading_date date, total_kwh double, reading_count bigint, household_count bigint, "
    "peak_hour int, peak_kwh double, anomaly_count bigint, critical_count bigint, alert boolean",
    key=("reading_date",),
    calendar_sized=True,
)
GRID_ALERTS = replace(GRID_REPORT, name="grid_alerts")
SEGMENTS = Table(
    "segments",
    "segment int, household_count bigint, centre array<double>",
    key=("segment",),
    calendar_sized=True,
)

# Tables maintained by streaming jobs.

BATCH_LOG = Table(
    "batch_log",
    "batch_id bigint, messages bigint, landed_rows bigint, seconds double, rows_per_second double",
    key=("batch_id",),
    by_load=True,
)
INSPECTED = Table(
    "inspected",
    "partition bigint, offset bigint, kafka_timestamp timestamp_ntz, message string",
    key=("partition", "offset"),
    by_load=True,
)
QUARANTINE = Table(
    "quarantine",
    f"{_MESSAGE}, reason string, size_bytes bigint, sent_at timestamp_ntz, message_key binary, "
    "message_value binary",
    key=_MESSAGE_KEY,
    by_load=True,
)
DISTINCT_READINGS = Table(
    "distinct_readings",
    f"{_READING}, ingested_at timestamp_ntz",
    key=_READING_KEY,
    month_of="reading_datetime",
    by_load=True,
)
LIVE_ANOMALIES = Table(
    "live_anomalies",
    f"{_MESSAGE}, {_READING}, expected_kwh double, z_score double, severity string",
    key=_READING_KEY,
    month_of="reading_datetime",
    by_load=True,
)
LIVE_ALERTS = Table(
    "live_alerts",
    "period_start timestamp_ntz, reading_count bigint, critical_count bigint",
    key=("period_start",),
    calendar_sized=True,
)
LIVE_HOURLY = Table(
    "live_hourly",
    f"reading_hour timestamp_ntz, total_kwh double, {_SPREAD_AND_COUNTS}, {_WRITTEN_BY}",
    key=("reading_hour",),
    by_load=True,
    versioned=True,
    calendar_sized=True,
)
LIVE_DAILY = Table(
    "live_daily",
    "reading_date date, total_kwh double, reading_count bigint, peak_hour int, peak_kwh double, "
    "late_count bigint",
    key=("reading_date",),
    by_load=True,
    versioned=True,
    calendar_sized=True,
)
LIVE_HOUSEHOLD = Table(
    "live_household",
    "lcl_id string, month_start date, last_reading timestamp_ntz, day_mask int, "
    "reading_count bigint, streamed_count bigint, ticks double",
    key=("lcl_id", "month_start"),
    by_load=True,
)
SESSION_PARTS = Table(
    "session_parts",
    "lcl_id string, span_start timestamp_ntz, span_end timestamp_ntz, reading_count bigint, "
    "ticks double",
    key=("lcl_id", "span_start"),
    by_load=True,
)
