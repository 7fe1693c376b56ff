"""Read and write Parquet tables under a single root directory.

There is no plain append. Every write overwrites a well-defined target (a table, its month
partitions, its keys or one load), so any job can be rerun after a failure without duplicating rows.
Each table expects a single writer, except that distinct loads and compactions may be written
concurrently. A non-empty directory that was not created for the table is never written to.
"""

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.session import get_core_count
from meterlake.sources import files, loads
from meterlake.sources.catalog import CatalogEntry
from meterlake.sources.inputs import READINGS
from meterlake.sources.loads import CompactionState, LoadLog
from meterlake.sources.scratch import get_unique_work_dir
from meterlake.sources.tables import RAW, Table

# Ten minutes of micro-batches at the default trigger interval.
LOADS_PER_FOLD = 120
# Compacted partitions this large are not rewritten, so compaction cost scales with the new data.
SETTLED_BYTES = 1024**3
_STRIPES_PER_ID = 8

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Warehouse:
    """A directory with one subdirectory per table. All writes return the number of rows written.

    Numbered loads are compacted every ``loads_per_fold`` loads; 0 disables automatic compaction.
    """

    spark: SparkSession
    root: str
    loads_per_fold: int = LOADS_PER_FOLD

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, get_unique_work_dir(spark))

    def path(self, table: Table) -> str:
        """Return the table's directory path."""
        return self.folder(table.name)

    def folder(self, *names: str) -> str:
        """Return a path under the warehouse root, e.g. for a model or a streaming checkpoint."""
        return files.join_path(self.root, *names)

    def log(self, table: Table) -> LoadLog:
        """Return the log of the table's loads and compactions."""
        return LoadLog(self.spark, self.folder("_tables", table.name))

    def has(self, table: Table) -> bool:
        """Return whether the table's directory is non-empty, ignoring Spark's hidden files."""
        return any(
            name[0] not in "._"
            for name in files.list_names(self.spark, self.path(table))
        )

    def scan(self, table: Table) -> DataFrame:
        """Read the table with its partition columns, so filters on them can prune partitions."""
        if not self.has(table):
            return self.spark.createDataFrame([], table.schema).limit(0)
        reader = self.spark.read.schema(table.schema)
        if not table.by_load:
            return reader.parquet(self.path(table))
        previous_state = None
        state = self.log(table).folds()
        while previous_state != state:
            previous_state = state
            df = reader.parquet(self.path(table))
            state = self.log(table).folds()
        df = df.filter(state.condition(table))
        versions = filter(state.counts, self._parts(table)) if table.versioned else ()
        return df if all(map(loads.is_fold, versions)) else _newest(table, df)

    def read(self, table: Table, months: list[int] | None = None) -> DataFrame:
        """Read the declared columns, optionally filtered to ``months`` such as ``[202402]``."""
        df = self.scan(table)
        if months is not None:
            df = df.filter(F.col("year_month").isin(months))
        return df.select(*table.types)

    def readings(self, raw_path: str | None = None) -> DataFrame:
        """Load readings with their ``year_month`` from the raw table, or from ``raw_path``."""
        if raw_path:
            return READINGS.read_path(self.spark, raw_path)
        files.require_exists(self.spark, self.path(RAW), f"Table {RAW.name}")
        return self.scan(RAW).drop("load_id", *RAW.optional)

    def register(self, table: Table, database: str) -> None:
        """Register the table in a catalog database. Later writes keep the entry in sync."""
        files.make_folder(self.spark, self.path(table))
        entry = CatalogEntry(self.spark, database, table)
        entry.create(self.path(table))
        files.make_folder(self.spark, self.folder("_databases", database))
        if self.has(table):
            entry.rediscover()
        if table.by_load:
            entry.show(self.log(table).folds())

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the whole table."""
        if not table.by_load:
            return self._write(table, rows, "static")[0]
        initial_df = rows.withColumn("version", F.lit(0))
        row_count = self._write_fold(
            table, initial_df, self.log(table).next_fold(), "static"
        )
        self._retire(table)
        return row_count

    def replace_partitions(self, table: Table, rows: DataFrame) -> int:
        """Overwrite only the month partitions present in ``rows``.

        Spark swaps the partitions only after all tasks have finished, so ``rows`` may be derived
        from the table itself.
        """
        if list(table.partition_types) != ["year_month"]:
            raise ValueError(f"Table {table.name} is not divided by month alone")
        return self._write(table, rows, "dynamic")[0]

    def upsert(self, table: Table, rows: DataFrame) -> int:
        """Upsert by the table's key. Only the given rows are written, as a new version."""
        if not table.versioned:
            raise ValueError(f"Table {table.name} does not keep versions")
        version = self.log(table).next_fold().through.get(loads.UPSERT_SERIES, 0) + 1
        load_id = loads.format_load_id(loads.UPSERT_SERIES, version)
        return self.write_load(
            table, rows.withColumn("version", F.lit(version)), load_id
        )

    def write_load(
        self,
        table: Table,
        rows: DataFrame,
        load_id: str,
        gather: bool = True,
        merge: Merge | None = None,
    ) -> int:
        """Write rows under ``load_id``. A rerun overwrites that load in the months it writes to.

        With ``gather=False`` the rows are not repartitioned, which avoids a shuffle for loads that
        will be compacted anyway. ``merge`` is passed to :meth:`fold` when compaction is due.
        """
        _require_load_partitioning(table)
        row_count, _ = self._write(table, rows, "dynamic", load_id, gather)
        self.log(table).note_completed(load_id, row_count)
        position = loads.place_in_series(load_id)
        if (
            position
            and self.loads_per_fold
            and (position[1] + 1) % self.loads_per_fold == 0
        ):
            try:
                self.fold(table, merge)
            except FileExistsError:
                logging.getLogger(__name__).info(
                    "Another fold of %s came first", table.name
                )
        return row_count

    def fold(self, table: Table, merge: Merge | None = None) -> int:
        """Compact completed numbered loads into large sorted files that supersede them.

        Months without such loads are untouched. All rows are kept, except that ``merge`` may
        aggregate them and versioned tables keep only the latest version. An interruption at any
        point leaves the table's contents unchanged. Superseded partitions are deleted if this run
        wrote them; those from other runs stay on disk and are listed by :meth:`superseded`.
        """
        _require_load_partitioning(table)
        before = self.log(table).folds()
        after = self.log(table).next_fold()
        row_count = 0
        if after.through != before.through:
            to_compact, retained = self._choose_parts(table, before, after)
            df = self._read_parts(table, to_compact)
            df = _newest(table, df) if table.versioned else merge(df) if merge else df
            row_count = self._write_fold(
                table, df, replace(after, folders=retained), "dynamic"
            )
        self._retire(table)
        return row_count

    def superseded(self, table: Table) -> list[str]:
        """Return the relative paths of partitions superseded by compaction."""
        return list(filter(self.log(table).folds().outdates, self._parts(table)))

    def _choose_parts(
        self, table: Table, before: CompactionState, after: CompactionState
    ) -> tuple[list, list]:
        """Return the partition paths to compact and the already compacted ones to retain."""
        active_paths = list(filter(before.counts, self._parts(table)))
        pending_paths = [
            path for path in active_paths if after.covers(loads.parse_load_id(path))
        ]
        counts = self.log(table).completed()
        expected = sum(
            counts[load]
            for load in counts
            if after.covers(load) and not before.covers(load)
        )
        if self._read_parts(table, pending_paths).count() < expected:
            raise OSError(f"Rows of complete loads are missing from {self.path(table)}")
        months = {path.rpartition("/")[0] for path in pending_paths}
        to_compact, retained = pending_paths, []
        for path in filter(loads.is_fold, active_paths):
            has_new_loads = path.rpartition("/")[0] in months
            rewrite = has_new_loads and (
                table.versioned or self._size(table, path) < SETTLED_BYTES
            )
            (to_compact if rewrite else retained).append(path)
        return to_compact, retained

    def _write_fold(
        self, table: Table, rows: DataFrame, state: CompactionState, overwrite_mode: str
    ) -> int:
        row_count, paths = self._write(table, rows, overwrite_mode, state.new_load_id())
        self.log(table).commit(replace(state, folders=sorted(state.folders + paths)))
        return row_count

    def _retire(self, table: Table) -> None:
        """Point the catalog at the latest compaction before dropping superseded partitions."""
        paths = self.superseded(table)
        for entry in self._entries(table):
            entry.show(self.log(table).folds())
            entry.forget(
                dict(segment.split("=") for segment in path.split("/"))
                for path in paths
            )
        for path in paths:
            files.remove_if_own(self.spark, self.folder(table.name, path))

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        overwrite_mode: str,
        load_id: str | None = None,
        gather: bool = True,
    ) -> tuple[int, list[str]]:
        """Write the rows and return the row count and the partition paths written."""
        self._claim(table)
        rows = table.conform(rows.withColumn("load_id", F.lit(load_id)))
        observation = Observation()
        months_json = F.to_json(
            F.collect_set("year_month" if table.month_of else F.lit(0))
        )
        (
            (_repartition_for_write(table, rows) if gather else rows)
            .observe(
                observation, F.count("*").alias("rows"), months_json.alias("months")
            )
            .sortWithinPartitions(*table.partition_types, *table.key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(*table.partition_types)
            .parquet(self.path(table))
        )
        row_count = observation.get["rows"]
        months = json.loads(observation.get["months"])
        partitions = [
            {
                name: month if name == "year_month" else load_id
                for name in table.partition_types
            }
            for month in months
        ]
        paths = [
            "/".join(f"{k}={v}" for k, v in partition.items())
            for partition in partitions
        ]
        for path in paths if table.by_load else ():
            files.track_created_path(self.folder(table.name, path))
        for entry in self._entries(table):
            if overwrite_mode == "static":
                entry.rediscover()
            else:
                entry.add(partitions)
        return row_count, paths

    def _claim(self, table: Table) -> None:
        """Mark an empty directory as owned by the table; raise if it holds unmanaged files."""
        has_data = self.has(table)
        log_dir = self.log(table).folder
        if has_data and not files.exists(self.spark, log_dir):
            raise FileExistsError(
                f"{self.path(table)} holds files that are not this warehouse's"
            )
        files.make_folder(self.spark, log_dir)

    def _entries(self, table: Table) -> Iterator[CatalogEntry]:
        databases = files.list_names(self.spark, self.folder("_databases"))
        entries = (CatalogEntry(self.spark, database, table) for database in databases)
        return filter(CatalogEntry.exists, entries)

    def _parts(self, table: Table) -> list[str]:
        """List the leaf partition directories, relative to the table's path."""
        partitions = [[]]
        for column in table.partition_types:
            partitions = [
                [*segments, name]
                for segments in partitions
                for name in files.list_names(
                    self.spark, self.folder(table.name, *segments)
                )
                if name.startswith(f"{column}=")
            ]
        return ["/".join(segments) for segments in partitions]

    def _read_parts(self, table: Table, partition_paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self.path(table)
        )
        return reader.parquet(
            *(self.folder(table.name, path) for path in partition_paths)
        )

    def _size(self, table: Table, partition_path: str) -> int:
        return files.size_bytes(self.spark, self.folder(table.name, partition_path))


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Repartition by the table's partition columns to produce reasonably sized files.

    A large partition is hashed by household into one bucket per core. This lets all cores write and
    co-locates each household's rows, so later aggregations can combine them map-side. Each ID is
    salted across a few buckets; rebalancing then coalesces small buckets and splits oversized ones.
    """
    if table.grouped:
        return rows
    if table.calendar_sized:
        return rows.repartition("year_month") if table.month_of else rows.repartition(1)
    salt = (F.spark_partition_id() % _STRIPES_PER_ID).cast("bigint")
    bucket = F.pmod(
        F.hash(table.key[0]) + salt, F.lit(get_core_count(rows.sparkSession))
    )
    bucketed_df = rows.withColumn("_stripe", bucket)
    return bucketed_df.hint("rebalance", *table.partition_types, "_stripe").drop(
        "_stripe"
    )


def _newest(table: Table, rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("_newest", F.expr(table.is_newest))
        .filter("_newest")
        .drop("_newest")
    )


def _require_load_partitioning(table: Table) -> None:
    if not table.by_load:
        raise ValueError(f"Table {table.name} is not divided into loads")
