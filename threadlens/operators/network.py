"""Fit graph metrics on one comment set and attach them to any comment set.

``NetworkFeatures.fit`` materialises three keyed metric tables (per node, per author,
per thread); ``NetworkModel.transform`` is three lazy left joins.  Keys the fitted data
never saw keep NULL comment and thread metrics, and 0 for every author metric.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import graph as g
from threadlens.operators.joins import lookup_join
from threadlens.operators.threads import SENTINEL_AUTHORS
from threadlens.operators.trees import tree_metrics
from threadlens.operators.voterank import elected_frame, voterank
from threadlens.session import cut_lineage

COMMENT_METRICS = ["n_ancestors", "n_descendants", "com_degree_centrality",
                   "com_out_degree_centrality", "com_in_degree_centrality"]
AUTHOR_METRICS = ["author_is_moderator", "author_is_deleted", "author_implication",
                  "author_degree_centrality", "author_out_degree_centrality",
                  "author_in_degree_centrality", "author_is_influential"]
LINK_METRICS = ["link_popularity"]
NETWORK_FEATURES = COMMENT_METRICS + AUTHOR_METRICS + LINK_METRICS


def comment_metrics(comments: DataFrame, trees: DataFrame | None = None) -> DataFrame:
    """Per node of the reply graph: subtree sizes and the three degree centralities.

    ``trees`` may pass in already computed ``tree_metrics`` of ``comments``.
    """
    graph = cut_lineage(g.comment_graph(comments))
    central = g.degree_centralities(graph, "com", nodes=graph.count())
    trees = trees if trees is not None else tree_metrics(comments)
    sizes = trees.select("node", "n_ancestors", "n_descendants")
    return sizes.join(central, "node")


def author_metrics(comments: DataFrame, influential: int = 1000) -> DataFrame:
    """Per non-NULL author: activity, sentinel flags, centralities and the VoteRank flag."""
    edges = cut_lineage(g.author_reply_graph(comments))
    central = g.author_centralities(edges)
    elected = voterank(edges.select(F.col("author_from").alias("src"), F.col("author_to").alias("dst")),
                       influential)
    chosen = elected_frame(comments.sparkSession, elected).select(
        "author", F.lit(1).alias("author_is_influential"))
    return (g.author_activity(comments)
            .join(central, "author", "left")
            .join(F.broadcast(chosen), "author", "left")
            .fillna(0, subset=AUTHOR_METRICS)
            .select("author", *AUTHOR_METRICS))


@dataclass
class NetworkModel:
    comment_metrics: DataFrame
    author_metrics: DataFrame
    link_metrics: DataFrame

    def save(self, path: str) -> None:
        """Write the three metric tables below ``path`` for use on further comment sets."""
        for part in fields(self):
            getattr(self, part.name).write.mode("overwrite").parquet(f"{path}/{part.name}")

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` plus the thirteen graph columns."""
        nodes = self.comment_metrics.withColumnRenamed("node", "_m_node")
        out = lookup_join(df, nodes, "name", "_m_node").drop("_m_node")
        authors = self.author_metrics.select(F.col("author").alias("_m_author"),
                                             *[c for c in AUTHOR_METRICS if c not in ("author_is_moderator", "author_is_deleted")])
        out = lookup_join(out, authors, "author", "_m_author", hot_keys=SENTINEL_AUTHORS).drop("_m_author")
        out = (out.withColumn("author_is_moderator", F.coalesce((F.col("author") == "AutoModerator").cast("int"), F.lit(0)))
                  .withColumn("author_is_deleted", F.coalesce((F.col("author") == "[deleted]").cast("int"), F.lit(0)))
                  .fillna(0, subset=AUTHOR_METRICS))
        links = self.link_metrics.withColumnRenamed("link_id", "_m_link")
        out = lookup_join(out, links, "link_id", "_m_link").drop("_m_link")
        return out


def load_network(spark: SparkSession, path: str) -> NetworkModel:
    """The model that ``NetworkModel.save`` wrote to ``path``."""
    return NetworkModel(**{part.name: spark.read.parquet(f"{path}/{part.name}") for part in fields(NetworkModel)})


class NetworkFeatures:
    """Estimator of graph metrics; ``influential`` caps the VoteRank election."""

    def __init__(self, influential: int = 1000):
        self.influential = influential

    def fit(self, comments: DataFrame, trees: DataFrame | None = None) -> NetworkModel:
        """Fit on ``comments``; ``trees`` may pass in their already computed tree metrics."""
        comments = cut_lineage(comments)
        authors = author_metrics(comments, self.influential)
        return NetworkModel(
            comment_metrics=cut_lineage(comment_metrics(comments, trees)),
            author_metrics=cut_lineage(authors),
            link_metrics=cut_lineage(g.link_popularity(comments)),
        )
