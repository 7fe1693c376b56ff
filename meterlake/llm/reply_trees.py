"""Select the highest-scoring conversation paths from reply trees.

Paths are computed by pointer doubling: each self-join doubles the distance a message's ancestor
pointer covers, so a tree of depth d takes about log2(d) joins. The joins carry only ids and running
sums, and no tree is ever collected in one place, however wide it is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.expressions import or_empty
from meterlake.llm.frames import store

_PATH_COLUMNS = ("branch", "leaf_id", "path_score", "depth")


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top ``branches`` root-to-leaf paths of each tree.

    ``messages`` has tree_id, message_id, parent_id, score, role and text; other columns are
    ignored. Paths rank by mean score, then by length, then by the smaller leaf id. The result has
    tree_id, branch (1-based), leaf_id, path_score, depth (0 at the root), message_id, role and text.

    A message whose parent is null or missing is a root. Messages in or descended from a cycle have
    no root and are excluded. A null or NaN score is treated as 0, a null role or text as empty, and
    null is a valid id. Rows with the same ids are deduplicated, keeping the highest score.
    """
    normalized = messages.select(
        _node_key("message_id").alias("node"),
        F.coalesce(
            F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
        _parent_key(),
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )

    def deduplicate(*fields: str) -> DataFrame:
        best = F.max(F.struct("score", "parent", *fields)).alias("best")
        return normalized.groupBy("node").agg(best).select("node", "best.*")

    path_messages = _find_best_path_nodes(deduplicate(), branches).join(
        deduplicate("role", "text"), "node"
    )
    return path_messages.select(
        "node.tree_id", *_PATH_COLUMNS, "node.message_id", "role", "text"
    )


def build_conversation_paths(turns: DataFrame) -> DataFrame:
    """Convert linear turns (conv_id, turn, role, text) to the :func:`select_best_paths` schema.

    All rows are kept, including duplicates. Null turns sort last, and rows with the same turn are
    ordered by role and text. Since each conversation is a single path, its text is shuffled only
    once, to the task that then formats it.
    """
    message_key = ["tree_id", "message_id"]
    messages = turns.select("conv_id", "turn", or_empty("role"), or_empty("text"))
    messages = messages.toDF(*message_key, "role", "text")
    turn_window = Window.partitionBy("tree_id").orderBy(F.asc_nulls_last("message_id"))
    edges = (
        messages.select(message_key)
        .distinct()
        .withColumn("parent_id", F.lag("message_id").over(turn_window))
        .select(
            _node_key("message_id").alias("node"),
            F.lit(0.0).alias("score"),
            _parent_key(),
        )
    )
    positions = _find_best_path_nodes(edges, 1).select(
        "node.*", F.struct(*_PATH_COLUMNS).alias("place")
    )
    path_window = Window.partitionBy("tree_id", "branch").orderBy(
        "depth", "role", "text"
    )
    # Use a union: a join would shuffle the text by message, forcing a second shuffle to format it.
    return (
        messages.unionByName(positions, allowMissingColumns=True)
        .repartition("tree_id")
        .withColumn("place", F.max("place").over(Window.partitionBy(*message_key)))
        .dropna(subset="text")
        .select("tree_id", "place.*", "message_id", "role", "text")
        .withColumn("depth", F.row_number().over(path_window).cast("bigint") - 1)
    )


def _find_best_path_nodes(edges: DataFrame, branches: int) -> DataFrame:
    """Return each ``node`` and its position on each top path, given edges (node, parent, score)."""
    edges = store(edges)
    root_paths, jump_tables = _compute_root_paths(edges)
    return _expand_leaf_paths(
        _select_best_leaves(root_paths, edges, branches), jump_tables
    )


def _compute_root_paths(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and total ``score`` of each root-to-message path, and the jump tables.

    Jump table k maps a ``node`` to its 2^k-th ancestor (``above``). Each iteration materializes
    only the messages that had not yet reached their root.
    """
    parents = edges.select(F.col("node").alias("parent"), F.col("node").alias("above"))
    replies = edges.dropna(subset="parent").join(parents, "parent", "left")
    initial = replies.unionByName(
        edges.filter(F.isnull("parent")), allowMissingColumns=True
    )
    current = store(
        initial.select(
            "node", "above", F.lit(1).cast("bigint").alias("length"), "score"
        )
    )
    root_paths = current.filter(F.isnull("above"))
    jump_tables = []
    prev_count = None
    # In a forest, each iteration resolves at least one message. No progress means only cycles remain.
    while (count := (unresolved := current.dropna(subset="above")).count()) not in (
        0,
        prev_count,
    ):
        jump_tables.append(unresolved.select("node", "above"))
        descendants = unresolved.alias("low")
        ancestors = unresolved.unionByName(root_paths).alias("high")
        current = store(
            descendants.join(
                ancestors, F.col("low.above") == F.col("high.node")
            ).select(
                "low.node",
                "high.above",
                (F.col("low.length") + F.col("high.length")).alias("length"),
                (F.col("low.score") + F.col("high.score")).alias("score"),
            )
        )
        root_paths = root_paths.unionByName(current.filter(F.isnull("above")))
        prev_count = count
    return root_paths, jump_tables


def _select_best_leaves(
    root_paths: DataFrame, edges: DataFrame, branches: int
) -> DataFrame:
    """Return the leaves of the top paths. Each task shuffles only its local top-k per tree."""
    parents = (
        edges.dropna(subset="parent").select(F.col("parent").alias("node")).distinct()
    )
    leaves = root_paths.join(parents, "node", "anti")
    paths = leaves.select(
        "node",
        F.col("node.message_id").alias("leaf_id"),
        (F.col("score") / F.col("length")).alias("path_score"),
        (F.col("length") - 1).alias("depth"),
    )
    order = F.desc("path_score"), F.desc("depth"), F.asc_nulls_last("leaf_id")
    branch = F.row_number().over(Window.partitionBy("node.tree_id").orderBy(*order))
    return paths.withColumn("branch", branch).filter(F.col("branch") <= branches)


def _expand_leaf_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into all messages on its path, applying jumps from longest to shortest."""
    path_nodes = store(leaves)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestors = path_nodes.join(jump_table, "node").withColumns(
            {"node": F.col("above"), "depth": F.col("depth") - 2**level}
        )
        path_nodes = path_nodes.unionByName(store(ancestors.drop("above")))
    return path_nodes


def _node_key(id_col: str) -> Column:
    return F.struct("tree_id", F.col(id_col).alias("message_id"))


def _parent_key() -> Column:
    return F.when(F.isnotnull("parent_id"), _node_key("parent_id")).alias("parent")
