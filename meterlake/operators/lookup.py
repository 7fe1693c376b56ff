"""Skew-aware joins of per-group aggregates back to their fact rows."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.session import get_shuffle_partitions
from meterlake.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.meterlake.lookup.maxBroadcastBytes"
ROWS_PER_SHARD_SETTING = "spark.meterlake.lookup.rowsPerShard"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_ROWS_PER_SHARD = 500_000
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, for joining to a much larger DataFrame.

    Small lookups are broadcast. Larger ones use a shuffle join, with each hot key salted into
    shards of roughly equal size. AQE skew join handling is not sufficient: it is disabled in
    stateful streams and skipped when a downstream operator reuses the join's partitioning.

    Attributes:
        rows: the lookup rows, replicated once per ``_shard`` of their key for a shuffle join.
        keys: the join key columns.
        hot_keys: the keys with multiple ``_shards``, or None if the lookup is broadcast.
    """

    rows: DataFrame
    keys: list[str]
    hot_keys: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: list[str], weight: str, *, may_broadcast: bool = True
    ) -> "Lookup":
        """Build a lookup. ``weight`` names the column holding each key's fact row count.

        Streaming callers should disable ``may_broadcast``, as Spark rebroadcasts every micro-batch.
        """
        conf = df.sparkSession.conf
        max_bytes = int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
        materialized, metrics = materialize_with_metrics(
            df, size=F.sum(_estimate_row_bytes(df, keys)), weight=F.sum(weight)
        )
        if may_broadcast and (metrics["size"] or 0) <= max_bytes:
            return cls(materialized, keys)

        # A hot key must exceed 1/MAX_HOT_KEYS of the total weight, bounding the hot key broadcast.
        rows_per_shard = max(
            int(conf.get(ROWS_PER_SHARD_SETTING, str(DEFAULT_ROWS_PER_SHARD))),
            (metrics["weight"] or 0) / MAX_HOT_KEYS,
        )
        num_shards = F.greatest(F.ceil(F.col(weight) / rows_per_shard), F.lit(1))
        hot_keys = materialize(
            materialized.filter(num_shards > 1).select(
                *keys, num_shards.alias("_shards")
            )
        )
        replicated = materialized.withColumn(
            "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        return cls(replicated, keys, hot_keys)

    def pinned(self) -> "Lookup":
        """Cache a non-broadcast lookup so a stream does not shuffle it in every micro-batch.

        The cache is partitioned and sorted by the join keys and lasts for the rest of the session.
        """
        if self.hot_keys is None:
            return self
        join_keys = [*self.keys, "_shard"]
        num_partitions = get_shuffle_partitions(self.rows.sparkSession)
        cached = (
            self.rows.repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        # Spark only uses a cache's partitioning and sort order once it is materialized.
        cached.count()
        return replace(self, rows=cached.hint("merge"))

    def attach(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup's columns to ``facts`` using an ``inner`` or ``left`` join."""
        if self.hot_keys is None:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        # Use a deterministic salt so task retries send each row to the same shard. Including the
        # source partition id also spreads exact duplicates across shards.
        salt = F.xxhash64(*facts.columns, F.spark_partition_id())
        return (
            facts.join(F.broadcast(self.hot_keys), self.keys, "left")
            .withColumn("_shard", F.pmod(salt, F.coalesce("_shards", F.lit(1))))
            .join(self.rows, [*self.keys, "_shard"], how)
            .drop("_shard", "_shards")
        )


def _estimate_row_bytes(df: DataFrame, keys: list[str]) -> Column:
    """Estimate a row's size in a join hash table, which stores the key columns twice."""
    stored_columns = [*df.columns, *keys]
    dtypes = dict(df.dtypes)
    variable_width_columns = [
        name for name in stored_columns if dtypes[name] in ("string", "binary")
    ]
    # A nested value's JSON length, including field names, approximates its size in bytes.
    variable_width_columns += [
        F.to_json(name) for name in stored_columns if "<" in dtypes[name]
    ]
    lengths = [
        F.coalesce(F.octet_length(column), F.lit(0))
        for column in variable_width_columns
    ]
    return sum(lengths, start=F.lit(8 * (len(stored_columns) + 2)))
