"""Spark catalog registration for warehouse tables."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from meterlake.sources import files
from meterlake.sources.loads import CompactionState
from meterlake.sources.tables import Table

Partition = Mapping[str, str | int]


@dataclass(frozen=True)
class CatalogEntry:
    """A table's catalog entry. The table is external, so these statements never modify data files.

    A table partitioned by load is registered as ``<name>_loads``. The unsuffixed name is a view
    of the active rows, which compaction updates atomically.
    """

    spark: SparkSession
    database: str
    table: Table

    @property
    def name(self) -> str:
        """The qualified name of the table or view that clients query."""
        return f"{self.database}.{self.table.name}"

    @property
    def stored_name(self) -> str:
        """The qualified name of the underlying external table."""
        return f"{self.name}_loads" if self.table.by_load else self.name

    def exists(self) -> bool:
        """Return whether the table exists in this session's catalog."""
        return self.spark.catalog.tableExists(self.stored_name)

    def create(self, path: str) -> None:
        """Register the table at ``path``. Fail if it is already registered at another location."""
        location = files.qualify_path(self.spark, path)
        partition_cols = ", ".join(self.table.partition_types)
        partition_clause = (
            f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        )
        if not self.exists():
            self.spark.sql(
                f"CREATE TABLE {self.stored_name} ({self.table.schema}) USING parquet "
                f"{partition_clause} LOCATION {to_sql_literal(location)} COMMENT {to_sql_literal(location)}"
            )
        elif self.spark.catalog.getTable(self.stored_name).description != location:
            raise FileExistsError(
                f"{self.stored_name} is not at {path}; choose another database"
            )

    def rediscover(self) -> None:
        """Sync partition metadata and refresh the table. Required after a full overwrite."""
        if self.table.partition_types:
            self.spark.sql(f"REPAIR TABLE {self.stored_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.stored_name)

    def add(self, partitions: Iterable[Partition]) -> None:
        """Register new or overwritten partitions and refresh the table."""
        if specs := " ".join(map(_format_partition_spec, partitions)):
            self.spark.sql(f"ALTER TABLE {self.stored_name} ADD IF NOT EXISTS {specs}")
            self.spark.catalog.refreshTable(self.stored_name)

    def forget(self, partitions: Iterable[Partition]) -> None:
        """Drop obsolete partitions from the catalog."""
        if specs := ", ".join(map(_format_partition_spec, partitions)):
            self.spark.sql(f"ALTER TABLE {self.stored_name} DROP IF EXISTS {specs}")

    def show(self, state: CompactionState) -> None:
        """Create or update a load-partitioned table's view of the rows active in ``state``."""
        source_sql = f"{self.stored_name} WHERE {state.condition(self.table)}"
        if self.table.versioned:
            source_sql = f"(SELECT *, {self.table.is_newest} AS is_newest FROM {source_sql}) WHERE is_newest"
        columns = ", ".join(
            f"`{name}`" for name in self.table.types | self.table.partition_types
        )
        command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(
            f"{command} VIEW {self.name} AS SELECT {columns} FROM {source_sql}"
        )


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _format_partition_spec(partition: Partition) -> str:
    values = ", ".join(
        f"{name} = {to_sql_literal(str(value))}" for name, value in partition.items()
    )
    return f"PARTITION ({values})"
