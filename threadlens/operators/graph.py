"""Reply graph and author graph metrics as edge-table jobs.

Comment graph: nodes are all comment names plus every ``parent_id`` (posts and parents
missing from the export); one edge from each comment to its parent.  Author graph: one
edge from a reply's author to its parent's author, sentinel and NULL authors left out,
weighted by the number of distinct parent comments answered.  Degree centralities divide
by ``V - 1`` (1 when the graph has a single node); a self-loop counts for both degrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.joins import lookup_join
from threadlens.operators.threads import SENTINEL_AUTHORS


def comment_graph(comments: DataFrame) -> DataFrame:
    """One row per node: ``node``, ``kind`` ('comment', 'post' or 'missing'), ``in_degree``, ``out_degree``."""
    names = comments.select(F.col("name").alias("node"))
    in_deg = comments.groupBy(F.col("parent_id").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    posts = comments.select(F.col("link_id").alias("node")).distinct().withColumn("_post", F.lit(True))
    others = (in_deg.select("node").join(names, "node", "left_anti")
              .join(posts, "node", "left")
              .select("node",
                      F.when(F.col("_post"), F.lit("post")).otherwise(F.lit("missing")).alias("kind"),
                      F.lit(0).cast("bigint").alias("out_degree")))
    comment_nodes = names.select("node", F.lit("comment").alias("kind"), F.lit(1).cast("bigint").alias("out_degree"))
    nodes = comment_nodes.unionByName(others)
    return (nodes.join(in_deg, "node", "left")
            .select("node", "kind", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
                    "out_degree"))


def node_count(nodes: DataFrame) -> int:
    return nodes.count()


def degree_centralities(degrees: DataFrame, prefix: str, key: str = "node",
                        nodes: int | None = None) -> DataFrame:
    """``{prefix}_degree_centrality`` and its out- and in- variants from ``in_degree``/``out_degree``."""
    v = nodes if nodes is not None else node_count(degrees)
    scale = F.lit(1.0 / (v - 1)) if v > 1 else None

    def central(expr):
        return F.lit(1.0) if scale is None else expr.cast("double") * scale

    return degrees.select(
        key,
        central(F.col("in_degree") + F.col("out_degree")).alias(f"{prefix}_degree_centrality"),
        central(F.col("out_degree")).alias(f"{prefix}_out_degree_centrality"),
        central(F.col("in_degree")).alias(f"{prefix}_in_degree_centrality"),
    )


def real_authors(comments: DataFrame) -> DataFrame:
    """Rows written by an actual account: not NULL, '[deleted]' or 'AutoModerator'."""
    return comments.where(F.col("author").isNotNull() & ~F.col("author").isin(SENTINEL_AUTHORS))


def author_reply_graph(comments: DataFrame) -> DataFrame:
    """``author_from``, ``author_to``, ``weight``: distinct parent comments through which
    ``author_from`` answered ``author_to``; self-pairs kept."""
    kept = real_authors(comments)
    replies = kept.where(F.col("parent_id") != F.col("link_id")).select("parent_id", F.col("author").alias("author_from")).distinct()
    parents = kept.select(F.col("name").alias("_p_name"), F.col("author").alias("author_to"))
    pairs = lookup_join(replies, parents, "parent_id", "_p_name", how="inner")
    return pairs.groupBy("author_from", "author_to").agg(F.count(F.lit(1)).alias("weight"))


def author_degrees(edges: DataFrame) -> DataFrame:
    """``author``, ``in_degree``, ``out_degree`` over distinct author pairs; weights ignored."""
    pairs = edges.select("author_from", "author_to").distinct()
    out_deg = pairs.groupBy(F.col("author_from").alias("author")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = pairs.groupBy(F.col("author_to").alias("author")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (out_deg.join(in_deg, "author", "full")
            .select("author", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def author_centralities(edges: DataFrame) -> DataFrame:
    """Degree, out-degree and in-degree centrality of each author of the author graph."""
    degrees = author_degrees(edges)
    return degree_centralities(degrees, "author", key="author")


def author_activity(comments: DataFrame) -> DataFrame:
    """Per non-NULL author: ``author_implication`` (rows) and the two sentinel flags."""
    return (comments.where(F.col("author").isNotNull())
            .groupBy("author").agg(F.count(F.lit(1)).alias("author_implication"))
            .withColumn("author_is_moderator", (F.col("author") == "AutoModerator").cast("int"))
            .withColumn("author_is_deleted", (F.col("author") == "[deleted]").cast("int")))


def link_popularity(comments: DataFrame) -> DataFrame:
    """Comments per thread."""
    return comments.groupBy("link_id").agg(F.count(F.lit(1)).alias("link_popularity"))
