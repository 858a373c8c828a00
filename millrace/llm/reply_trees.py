"""Select conversations from reply trees, where a message may have several replies.

Messages have ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Every
root-to-leaf path is scored by pointer jumping: each self-join doubles the distance to the known
ancestor, so depth d takes log d joins. The same levels are then joined in reverse to list the
messages on the best paths. No row holds a whole path or tree, and the self-joins carry no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    inline,
    lit,
    nanvl,
    nullifzero,
    row_number,
    struct,
    when,
    zeroifnull,
)

from millrace.llm.tasks import materialize
from millrace.operators.groups import latest_per_key, top_per_group


def conversations_to_trees(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into single-branch trees.

    Each row's parent is the previous row. Null turns sort first, ties are broken by role and then
    text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    """
    row_num = row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    )
    return turns.select(
        col("conv_id").alias("tree_id"), row_num.alias("message_id"), "role", "text"
    ).withColumns({"parent_id": nullifzero(col("message_id") - 1), "score": lit(0.0)})


def select_best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Return the messages on each tree's highest-scoring root-to-leaf paths.

    The columns are ``tree_id``, ``branch`` (the path's rank, from 1), ``branch_score`` (its mean
    score), ``position`` (from 0 at the root), ``message_id``, ``role`` and ``text``. Ties go to
    the longer path, and then to the smaller leaf id.

    A null or NaN score counts as 0. A message whose parent is null or missing is a root. Messages
    in or below a cycle have no root and are dropped. Rows that share a message id within a tree
    are deduplicated, keeping the highest score.
    """
    score = zeroifnull(nanvl(col("score").cast("double"), lit(0.0))).alias("score")
    parent_id = col("parent_id").cast(messages.schema["message_id"].dataType)
    parent = when(
        parent_id.isNotNull(), struct("tree_id", parent_id.alias("message_id"))
    )
    keyed = messages.select(
        struct("tree_id", "message_id").alias("node"),
        parent.alias("up"),
        score,
        "role",
        "text",
    )
    nodes = materialize(latest_per_key(keyed, ["node"], ["score"]), "messages")
    levels = _build_ancestor_levels(nodes)
    leaves = (
        levels[-1]
        .filter(col("up").isNull())
        .join(nodes.select(col("up").alias("node")).distinct(), "node", "left_anti")
        .select(
            "node", "node.*", "length", (col("score") / col("length")).alias("mean")
        )
    )
    order = [desc("mean"), desc("length"), asc("message_id")]
    path_nodes = top_per_group(leaves, ["tree_id"], order, paths_per_tree).select(
        col("rank_no").alias("branch"),
        col("mean").alias("branch_score"),
        "node",
        (col("length") - 1).alias("position"),
    )
    for power, level in reversed(list(enumerate(levels[:-1]))):
        path_nodes = _add_ancestors(path_nodes, level, 2**power)
    return path_nodes.join(nodes, "node").select(
        "node.tree_id",
        "branch",
        "branch_score",
        "position",
        "node.message_id",
        "role",
        "text",
    )


def _build_ancestor_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build levels where level i holds each node's 2**i-th ancestor in ``up``, null past the root.

    ``score`` and ``length`` are summed from the node up to, but excluding, that ancestor.
    """
    level = nodes.select("node", "up", "score", lit(1).cast("long").alias("length"))
    levels, pending_count = [level], None
    while True:
        pending = level.filter(col("up").isNotNull())
        prev_count = pending_count
        pending_count = pending.count()
        # Each join resolves at least one node to its root, unless only cycles remain.
        if pending_count in (0, prev_count):
            return levels
        lookup = level.select(
            col("node").alias("up"), struct(*level.columns).alias("ahead")
        )
        totals = [
            (col(c) + zeroifnull(f"ahead.{c}")).alias(c) for c in ("score", "length")
        ]
        advanced = pending.join(lookup, "up", "left").select(
            "node", "ahead.up", *totals
        )
        level = materialize(
            level.filter(col("up").isNull()).union(advanced), "ancestors"
        )
        levels.append(level)


def _add_ancestors(path_nodes: DataFrame, level: DataFrame, distance: int) -> DataFrame:
    """Add a row for each path node's ancestor at ``distance``, if it has one."""
    current = struct("node", "position")
    ancestor = struct(
        col("up").alias("node"), (col("position") - distance).alias("position")
    )
    return (
        path_nodes.join(level.select("node", "up"), "node")
        .select("branch", "branch_score", inline(array(current, ancestor)))
        .filter(col("position") >= 0)
    )
