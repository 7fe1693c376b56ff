"""Register a warehouse's analytics tables and KPI view in the catalog for SQL clients."""

import re
import uuid
from collections.abc import Iterable
from functools import partial

from meterlake.operators.reports import KPI_VIEW_SQL
from meterlake.plans.stages import side_by_side
from meterlake.sources import files
from meterlake.sources.catalog import CatalogEntry, to_sql_literal
from meterlake.sources.inputs import READINGS
from meterlake.sources.tables import ANALYTICS_TABLES, ANOMALIES, RAW, Table
from meterlake.sources.warehouse import Warehouse

DEFAULT_DATABASE = "meterlake"
KPI_VIEW = "kpis"


def generate_database_name() -> str:
    """Generate a unique database name for a scratch warehouse."""
    return f"{DEFAULT_DATABASE}_{uuid.uuid4().hex}"


def set_up_catalog(
    warehouse: Warehouse,
    database: str = DEFAULT_DATABASE,
    raw_path: str | None = None,
    tables: Iterable[Table] = ANALYTICS_TABLES,
) -> str:
    """Create the KPI view, its two source tables and ``tables``; return the view's name.

    ``raw_path`` is the raw table's location if it is outside the warehouse. Existing tables and rows
    are preserved. This only needs to run once, as later warehouse writes keep the catalog in sync.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain database name")
    spark = warehouse.spark
    location = to_sql_literal(files.qualify_path(spark, warehouse.root))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
    tables_to_register = (RAW, ANOMALIES, *tables)
    steps = {
        table: partial(warehouse.register, table, database)
        for table in tables_to_register
    }
    if raw_path:
        external_entry = CatalogEntry(
            spark, database, Table(RAW.name, READINGS.schema, RAW.key)
        )
        steps[RAW] = partial(external_entry.create, raw_path)
    side_by_side(spark, *steps.values())
    view_name = f"{database}.{KPI_VIEW}"
    view_sql = KPI_VIEW_SQL.format(
        readings=f"{database}.{RAW.name}", anomalies=f"{database}.{ANOMALIES.name}"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {view_sql}")
    return view_name
