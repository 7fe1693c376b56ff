"""Distributed connected components using iterative graph contraction."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import store

# Parent pointer hops per iteration. Hops are cheap because there are fewer nodes than edges.
_HOPS = 4


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``id`` with its ``component``, given edges between integer ``id`` and ``other``.

    A component's label is one of its ids; an id missing from the result is its own label. Each
    iteration merges every node into one reachable along its edges, then reorients the remaining
    edges by a pseudo-random node ranking. Chains therefore shrink geometrically, and stars whose
    edges point at the centre collapse in one iteration. Adjacency lists are never collected.
    """
    edges = store(
        input_edges.select("id", "other").filter(F.col("id") != F.col("other"))
    )
    labels = edges.select("id", F.col("other").alias("component")).limit(0)
    merges = []
    for iteration in count():
        if edges.isEmpty():
            break
        # Two iterations with the same ranking collapse a star regardless of edge direction.
        ranks = [
            _node_rank(endpoint, seed=iteration // 2) for endpoint in ("id", "other")
        ]
        parents = store(
            edges.groupBy("id").agg(F.min(ranks[1])["node"].alias("component"))
        )
        merges.append(store(reduce(_propagate_labels, [parents] * _HOPS)))
        edges = store(
            contract_edges(edges, merges[-1])
            .select(
                F.greatest(*ranks)["node"].alias("id"),
                F.least(*ranks)["node"].alias("other"),
            )
            .distinct()
        )
    for iteration, merge in enumerate(reversed(merges)):
        labels = store(compose_labels(merge, labels)) if iteration else merge
    return labels


def with_component_labels(
    df: DataFrame, labels: DataFrame, node_col: str = "id"
) -> DataFrame:
    """Add the ``component`` label for ``node_col``, defaulting to the node's own id."""
    joined = df.join(labels.withColumnRenamed("id", node_col), node_col, "left")
    return joined.withColumn("component", F.coalesce("component", node_col))


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their component labels and drop self-loops."""
    for endpoint in ("id", "other"):
        edges = (
            with_component_labels(edges, labels, endpoint)
            .withColumn(endpoint, F.col("component"))
            .drop("component")
        )
    return edges.filter(F.col("id") != F.col("other"))


def compose_labels(first: DataFrame, then: DataFrame) -> DataFrame:
    """Compose two label mappings, applying ``first`` followed by ``then``."""
    return _propagate_labels(first, then).unionByName(then.join(first, "id", "anti"))


def _propagate_labels(first: DataFrame, then: DataFrame) -> DataFrame:
    hops = first.select(F.col("id").alias("start"), F.col("component").alias("id"))
    return with_component_labels(hops, then).select(
        F.col("start").alias("id"), "component"
    )


def _node_rank(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(node_col, F.lit(seed)).alias("rank"), F.col(node_col).alias("node")
    )
