"""Selection of the top-scoring conversations from reply trees, using only DataFrame functions.

Paths are traversed by pointer doubling: each self-join doubles the distance from a message to its known ancestor. A
tree of depth d takes log d joins, and no join has more rows than there are messages, however many paths share them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    inline,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
    when,
)

from closebell.operators.joins import join_skewed
from closebell.sources.scratch import materialize


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages, each replying to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    message_id = row_number().over(turn_window).alias("message_id")
    numbered = turns.select(col("conv_id").alias("tree_id"), message_id, "role", "text")
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def select_best_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Return the messages on the top ``keep`` root-to-leaf paths of each tree.

    ``messages`` has ``tree_id``, ``message_id`` (unique within a tree), ``parent_id``, ``role``, ``text`` and
    ``score``. Paths are ranked by highest mean score, then greatest length, then lowest leaf id. The result has
    ``tree_id``, ``branch`` (the 1-based rank), ``branch_score``, ``position`` (0 at the root), ``message_id``,
    ``role`` and ``text``.

    A message whose parent is null or missing is a root. Messages in a cycle and their descendants are excluded.
    Null tree and message ids are valid keys, and null or NaN scores count as zero. Messages are deduplicated by id,
    keeping the first by parent, score, role and text. Other columns are ignored, and empty input yields no rows.
    """

    def make_node_key(id_column: str) -> Column:
        return struct(
            "tree_id",
            col(id_column)
            .cast(messages.schema["message_id"].dataType)
            .alias("message_id"),
        )

    content = struct(
        when(col("parent_id").isNotNull(), make_node_key("parent_id")).alias(
            "ancestor"
        ),
        coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("score"),
        "role",
        "text",
    )
    deduplicated = messages.groupBy(make_node_key("message_id").alias("node")).agg(
        F.min(content).alias("content")
    )
    nodes = materialize(deduplicated.select("node", "content.*"), "messages")
    ancestor_tables, complete_paths = _build_ancestor_tables(
        nodes.select("node", "ancestor", "score")
    )

    parents = nodes.select(col("ancestor").alias("node")).distinct()
    mean_score = col("score") / col("length")
    rank_window = Window.partitionBy("node.tree_id").orderBy(
        mean_score.desc(), desc("length"), "node.message_id"
    )
    leaves = complete_paths.join(parents, "node", "left_anti").select(
        row_number().over(rank_window).alias("branch"),
        mean_score.alias("branch_score"),
        "node",
        (col("length") - 1).alias("position"),
    )
    top_leaves = materialize(leaves.filter(col("branch") <= keep), "leaves")

    # Expand paths from the largest ancestor distance down: each level adds the midpoints between a path's known
    # messages. A leaf enters at the highest level whose distance does not exceed its depth.
    position = col("position")
    path_nodes = top_leaves.limit(0)
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        path_nodes = path_nodes.union(
            top_leaves.filter(position.between(2**level, 2 ** (level + 1) - 1))
        )
        ancestor = struct(
            col("ancestor").alias("node"), (position - 2**level).alias("position")
        )
        node_and_ancestor = inline(array(struct("node", "position"), ancestor))
        path_nodes = (
            path_nodes.join(ancestors, "node")
            .select("branch", "branch_score", node_and_ancestor)
            .filter(position >= 0)
        )
    path_nodes = path_nodes.union(top_leaves.filter(position == 0))
    return path_nodes.join(nodes, "node").select(
        "node.tree_id",
        "branch",
        "branch_score",
        "position",
        "node.message_id",
        "role",
        "text",
    )


def _build_ancestor_tables(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Extend each message's path towards its root to 2, 4, 8 ... messages, until no further paths reach a root.

    Returns tables of the ``ancestor`` 1, 2, 4 ... steps above each ``node``, each covering the trees at least that
    deep, and the ``score`` and ``length`` of every path that reached its root. Completed trees skip later iterations.
    """
    is_pending = col("ancestor").isNotNull()
    tree_key = struct("node.tree_id").alias("tree")
    paths = edges.withColumns({"length": lit(1).cast("long"), "is_extended": lit(True)})
    levels, prev_pending_count = [paths], None
    while (pending_count := paths.filter(is_pending).count()) not in (
        0,
        prev_pending_count,
    ):
        pending_trees = paths.filter(is_pending).select(tree_key).distinct()
        active = join_skewed(
            paths.select("*", tree_key),
            pending_trees,
            ["tree"],
            "left_semi",
            spread_by="node",
        ).drop("tree")
        ancestor_paths = active.select(
            col("node").alias("ancestor"),
            struct("ancestor", "score", "length").alias("rest"),
        )
        joined = join_skewed(
            paths.filter(is_pending),
            ancestor_paths,
            ["ancestor"],
            "left",
            spread_by="node",
        )
        totals = (
            col(name) + coalesce(f"rest.{name}", lit(0)) for name in ("score", "length")
        )
        extended = joined.select("node", "rest.ancestor", *totals, lit(True))
        unchanged = active.filter(~is_pending).withColumn("is_extended", lit(False))
        paths = materialize(unchanged.union(extended).hint("rebalance"), "paths")
        prev_pending_count = pending_count
        levels.append(paths)
    complete_paths = reduce(DataFrame.union, levels).filter(
        col("is_extended") & ~is_pending
    )
    return [
        level.select("node", "ancestor") for level in levels[:-1]
    ], complete_paths.select("node", "score", "length")
