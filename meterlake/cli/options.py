"""Shared CLI options and helpers for resolving their values."""

from argparse import Namespace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans.catalog import DEFAULT_DATABASE
from meterlake.plans.flows import RETRY_DELAY_SECONDS
from meterlake.sources.warehouse import Warehouse


class Option(NamedTuple):
    """An option's name and its keyword arguments for ``ArgumentParser.add_argument``."""

    name: str
    details: dict[str, Any]


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Define an option, appending its default value, if any, to the help text."""
    suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return Option(name, {"help": help_text + suffix, **kwargs})


def flag(name: str, help_text: str) -> Option:
    """Define a boolean flag."""
    return option(name, help_text, action="store_true")


WAREHOUSE_OPTION = option(
    "--warehouse", "the folder that holds the tables", required=True
)
RAW_OPTION = option(
    "--raw", "a Parquet table of readings to use instead of the warehouse's raw table"
)
TOPIC_OPTION = option(
    "--topic", "kafka://host:port/name, or a folder of messages", required=True
)
SOURCE_OPTION = option("--source", "the CSV export", required=True)
MULTILINE_OPTION = flag(
    "--multiline", "quoted fields may hold line breaks; files then cannot be split"
)
DATABASE_OPTION = option("--database", "the catalog database", default=DEFAULT_DATABASE)
DECLARED_OPTION = option(
    "--declared", "a Parquet table of the collectors' declarations", required=True
)
RETRY_DELAY_OPTION = option(
    "--retry-delay",
    "seconds before a failed stage is retried",
    type=float,
    default=RETRY_DELAY_SECONDS,
)
NEXT_DAY_OPTIONS = (
    option("--models", "the folder of trained models, if not in the warehouse"),
    option(
        "--last-date",
        "the last date to use, if not the latest",
        type=date.fromisoformat,
    ),
)
# For commands that return a DataFrame.
OUTPUT_OPTIONS = (
    option("--rows", "how many rows to print", type=int, default=20),
    option(
        "--json",
        "write all rows as JSON lines to this new folder instead",
        metavar="FOLDER",
    ),
)


def get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Return the warehouse specified by ``--warehouse``."""
    return Warehouse(spark, args.warehouse)


def get_readings_and_warehouse(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Warehouse]:
    """Return the readings (from ``--raw`` if set, otherwise the raw table) and the warehouse."""
    warehouse = get_warehouse(spark, args)
    return warehouse.readings(args.raw), warehouse
