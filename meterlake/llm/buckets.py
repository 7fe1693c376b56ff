"""Cluster similar members of hash buckets without enumerating all pairs.

Each member is first compared with its bucket's pivot, which takes linear time and resolves
near-duplicate groups. If a bucket's other members still span multiple connected components, those
outside the largest are compared with all members, in tiles of bounded size. No edge that would
merge two components is missed, and no bucket has to fit in a single task.

Each per-bucket aggregate is checkpointed before it is joined back. This leaves a plain join of two
shuffles, allowing Spark to split the skewed partition of a hot bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.components import with_component_labels
from meterlake.llm.frames import checkpoint_and_release

TILE = ["pivot", "tile_row", "tile_column"]


def with_pivots(members: DataFrame) -> DataFrame:
    """Return the non-pivot members (id, bucket) with their bucket's ``pivot`` and ``size``.

    The pivot is the member with the largest total bucket size. Among near duplicates, it is the
    most similar to the rest and is usually the same across their buckets, which keeps the number
    of distinct pairs low.
    """
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates = checkpoint_and_release(
        members.join(
            checkpoint_and_release(bucket_sizes).hint("shuffle_hash"), "bucket"
        ).withColumn("reach", F.sum("size").over(Window.partitionBy("id")))
    )
    pivots = candidates.groupBy("bucket").agg(
        F.max(F.struct("reach", "id"))["id"].alias("pivot")
    )
    return checkpoint_and_release(
        candidates.join(checkpoint_and_release(pivots), "bucket")
        .filter(F.col("id") != F.col("pivot"))
        .drop("reach")
    )


def build_pivot_pairs(members: DataFrame) -> DataFrame:
    """Return distinct member-pivot pairs as (``id``, ``other``)."""
    return members.select("id", F.col("pivot").alias("other")).distinct()


def join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join attributes to each pair as structs ``a`` (for ``id``) and ``b`` (for ``other``)."""
    for join_key, struct_name in (("id", "a"), ("other", "b")):
        attribute_struct = F.struct(*attributes.drop("id").columns).alias(struct_name)
        pairs = pairs.join(
            attributes.select(F.col("id").alias(join_key), attribute_struct), join_key
        )
    return pairs


def find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Find members that still share a bucket with another component.

    Returns (pivot, id, component, buckets). Buckets with the same pivot are grouped so that their
    members are compared once rather than once per bucket.
    """
    labelled_members = checkpoint_and_release(
        with_component_labels(members.filter(F.col("size") > 2).drop("size"), labels)
    )
    has_multiple_components = (F.min("component") != F.max("component")).alias("mixed")
    unresolved_buckets = (
        labelled_members.groupBy("bucket").agg(has_multiple_components).filter("mixed")
    )
    return checkpoint_and_release(
        labelled_members.join(
            checkpoint_and_release(unresolved_buckets), "bucket", "semi"
        )
        .groupBy("pivot", "id", "component")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def assign_tiles(
    members: DataFrame, weight: Column, tile_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Partition unresolved members into join tiles of about ``tile_weight`` per side.

    The left side contains members ``outside`` their pivot's largest component, and the right side
    contains all members. Each left-right pair appears in exactly one tile.
    """
    component_weights = members.groupBy("pivot", "component").agg(
        F.sum(weight).alias("weight")
    )
    grids = component_weights.groupBy("pivot").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("tile_rows"),
        F.ceil(F.sum("weight") / tile_weight).alias("tile_columns"),
    )
    members_with_grid = members.join(
        checkpoint_and_release(grids.filter(F.col("tile_rows") > 0)), "pivot"
    ).withColumn("outside", F.col("component") != F.col("largest"))

    def build_join_side(
        df: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        # Alias each side's columns to avoid ambiguous references in the self-join.
        return df.select(
            *(F.col(name).alias(name) for name in [*members.columns, "outside"]),
            F.pmod(F.xxhash64("id"), F.col(f"{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replication_axis}s") - 1)).alias(
                replication_axis
            ),
        )

    return (
        build_join_side(members_with_grid.filter("outside"), "tile_row", "tile_column"),
        build_join_side(members_with_grid, "tile_column", "tile_row"),
    )
