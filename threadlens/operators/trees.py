"""Reply-tree metrics for every node by pointer doubling.

Nodes are all comment names plus every ``parent_id`` that is not a name (posts and
parents missing from the export); each comment has one edge to its parent.  Chains can be
hundreds of levels deep, so level-by-level traversal would need hundreds of jobs.  Pointer
doubling needs about log2(depth) rounds, each a constant number of joins and
aggregations over the node table:

* ``jmp``/``d``: an ancestor of the node and its distance, doubling each round but never
  passing the top node, so at the end ``d`` is the full distance to the top.
* ``c``: how many nodes of the node's subtree (itself included) lie fewer than 2^r levels
  below it.  In round r every node exactly 2^r below an ancestor adds its ``c`` to that
  ancestor; after the last round ``c`` is the whole subtree.
* ``lr``: whether the comment just below ``jmp`` on the chain is a root comment, which
  decides whether the chain ends at the post or is cut off.

Each round is checkpointed in the shared folder, so the plan stays short and a lost
executor costs one round.  A comment that names itself as its parent ends its own chain
(it reaches nothing, and its replies reach only it).  Longer cycles cannot be resolved: a
chain still jumping after log2(nodes) + 2 rounds raises.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.session import cut_lineage


def _initial_state(comments: DataFrame) -> DataFrame:
    named = comments.select("name", "parent_id", "link_id")
    self_loop = F.col("parent_id") == F.col("name")
    comment_nodes = named.select(
        F.col("name").alias("node"),
        F.when(self_loop, F.col("name")).otherwise(F.col("parent_id")).alias("jmp"),
        F.when(self_loop, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("d"),
        F.lit(1).cast("bigint").alias("c"),
        F.when(self_loop, F.lit(0))
         .otherwise((F.col("parent_id") == F.col("link_id")).cast("int")).alias("lr"),
        self_loop.alias("term"),
        # A top-level comment has arrived already, so a busy post is nobody's join key.
        (self_loop | (F.col("parent_id") == F.col("link_id"))).alias("done"),
        F.lit(True).alias("comment"),
    )
    tops = (named.select(F.col("parent_id").alias("node")).distinct()
            .join(named.select(F.col("name").alias("node")), "node", "left_anti"))
    top_nodes = tops.select(
        "node",
        F.col("node").alias("jmp"),
        F.lit(0).cast("bigint").alias("d"),
        F.lit(1).cast("bigint").alias("c"),
        F.lit(None).cast("int").alias("lr"),
        F.lit(True).alias("term"),
        F.lit(True).alias("done"),
        F.lit(False).alias("comment"),
    )
    return comment_nodes.unionByName(top_nodes)


def _round(state: DataFrame, step: int) -> DataFrame:
    look = state.select(F.col("node").alias("y_node"), F.col("jmp").alias("y_jmp"),
                        F.col("d").alias("y_d"), F.col("lr").alias("y_lr"),
                        F.col("term").alias("y_term"), F.col("done").alias("y_done"))
    active = state.where(~F.col("done"))
    hit = active.join(look, active["jmp"] == look["y_node"], "left")
    # A parent that is not a node cannot happen (every parent_id is a node); guard anyway.
    top = F.coalesce(F.col("y_term"), F.lit(True))
    jumped = hit.select(
        "node",
        F.when(top, F.col("jmp")).otherwise(F.col("y_jmp")).alias("jmp"),
        F.when(top, F.col("d")).otherwise(F.col("d") + F.col("y_d")).alias("d"),
        "c",
        F.when(top, F.col("lr")).otherwise(F.col("y_lr")).alias("lr"),
        "term",
        F.when(top, F.lit(True)).otherwise(F.col("y_done")).alias("done"),
        "comment",
    )
    settled = state.where(F.col("done"))
    gains = (state.where((F.col("d") == step) & ~F.col("term"))
             .groupBy(F.col("jmp").alias("g_node")).agg(F.sum("c").alias("gain")))
    moved = jumped.unionByName(settled)
    return (moved.join(gains, moved["node"] == gains["g_node"], "left")
            .withColumn("c", F.col("c") + F.coalesce(F.col("gain"), F.lit(0)))
            .drop("g_node", "gain"))


def tree_metrics(comments: DataFrame) -> DataFrame:
    """One row per node of the reply graph.

    Columns: ``node``; ``is_comment``; ``top`` (the post or absent parent ending the
    chain, the node itself for such nodes); ``n_descendants`` (nodes the node reaches: the
    chain above it including the top); ``n_ancestors`` (nodes reaching it: all replies
    beneath it); ``rooted`` (1 when the chain's top comment is a root, NULL for non-comments);
    ``depth`` (hops to the top comment when rooted, else 0; NULL for non-comments).
    """
    state = cut_lineage(_initial_state(comments))
    nodes = state.count()
    step = 1
    for _ in range(math.ceil(math.log2(max(nodes, 2))) + 2):
        state = cut_lineage(_round(state, step))
        step *= 2
        status = state.agg(F.count_if(~F.col("done")).alias("active"),
                           F.max("d").alias("max_d")).first()
        if status["active"] == 0 and (status["max_d"] or 0) < step:
            break
    else:
        raise ValueError("reply links form a cycle")
    comment = F.col("comment")
    return state.select(
        "node",
        comment.alias("is_comment"),
        F.col("jmp").alias("top"),
        F.col("d").alias("n_descendants"),
        (F.col("c") - 1).alias("n_ancestors"),
        F.when(comment, F.col("lr")).alias("rooted"),
        F.when(comment, F.when(F.col("lr") == 1, F.col("d") - 1).otherwise(F.lit(0)))
         .cast("bigint").alias("depth"),
    )
