"""Graph jobs: reply graph, subtree sizes, centralities, author graph, VoteRank, graph features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import graph as g
from threadlens.operators.alternation import author_loops
from threadlens.operators.network import NETWORK_FEATURES, NetworkFeatures, comment_metrics, load_network
from threadlens.operators.trees import tree_metrics
from threadlens.operators.voterank import elected_frame, voterank as run_voterank
from threadlens.plans.common import reduced_comments, saved_result_path
from threadlens.plans.reference_sql import REDUCED_COMMENTS_CTE, with_ctes
from threadlens.session import path_exists
from threadlens.sources.tables import COMMENT_COLUMNS


def comment_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the reply graph with kind and degrees."""
    return g.comment_graph(reduced_comments(spark, data_dir))


def subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies beneath (``n_ancestors``) and chain above (``n_descendants``) every node."""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    return tree_metrics(reduced).select("node", "n_ancestors", "n_descendants")


def comment_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree centralities of every reply-graph node."""
    return g.degree_centralities(g.comment_graph(reduced_comments(spark, data_dir)), "com")


def author_reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted author pairs: who answered whom, through how many distinct comments."""
    return g.author_reply_graph(reduced_comments(spark, data_dir))


def author_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree centralities of each author in the unweighted author graph."""
    return g.author_centralities(g.author_reply_graph(reduced_comments(spark, data_dir)))


def voterank(spark: SparkSession, data_dir: str, number: int = 1000) -> DataFrame:
    """Up to ``number`` influential authors by directed VoteRank, in election order."""
    edges = g.author_reply_graph(reduced_comments(spark, data_dir)).select(
        F.col("author_from").alias("src"), F.col("author_to").alias("dst"))
    return elected_frame(spark, run_voterank(edges, number))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per author and the sentinel flags."""
    return g.author_activity(reduced_comments(spark, data_dir))


def link_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per thread."""
    return g.link_popularity(reduced_comments(spark, data_dir))


def network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment with the thirteen graph features fitted on the whole export."""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    model = NetworkFeatures().fit(reduced)
    return model.transform(reduced).select(*COMMENT_COLUMNS, *NETWORK_FEATURES)


def author_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment's author activity, centralities and influence flag."""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    model = NetworkFeatures().fit(reduced)
    return model.transform(reduced).select(
        "name", "author_is_moderator", "author_is_deleted", "author_implication",
        "author_degree_centrality", "author_out_degree_centrality", "author_in_degree_centrality",
        "author_is_influential")


def comment_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment's reply-graph metrics and thread popularity."""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    metrics = comment_metrics(reduced).withColumnRenamed("node", "name")
    links = g.link_popularity(reduced)
    return (reduced.select("name", "link_id").join(metrics, "name", "left")
            .join(links, "link_id", "left")
            .select("name", "n_ancestors", "n_descendants", "com_degree_centrality",
                    "com_out_degree_centrality", "com_in_degree_centrality", "link_popularity"))


def transfer_network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph metrics fitted on labelled comments and saved, attached to the comments to predict.

    Comments and threads unknown to the labelled ones have no metrics, unknown authors zeros.
    """
    reduced = reduced_comments(spark, data_dir, materialise=True)
    path = saved_result_path(spark, "network", data_dir, ("comments",))
    if not path_exists(spark, f"{path}/link_metrics/_SUCCESS"):
        NetworkFeatures().fit(reduced.where(F.col("ups").isNotNull())).save(path)
    return load_network(spark, path).transform(reduced.where(F.col("ups").isNull())).select("name", *NETWORK_FEATURES)


def author_self_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversation loops: replies to oneself and chains that alternate between two authors."""
    return author_loops(reduced_comments(spark, data_dir, materialise=True))


# Reference SQL (DuckDB) for the jobs above.
COMMENT_GRAPH_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
nodes AS (
  SELECT name AS node, 'comment' AS kind, CAST(1 AS BIGINT) AS out_degree FROM reduced
  UNION ALL
  SELECT DISTINCT parent_id, CASE WHEN parent_id IN (SELECT link_id FROM reduced) THEN 'post' ELSE 'missing' END, 0
  FROM reduced WHERE parent_id NOT IN (SELECT name FROM reduced)
),
indeg AS (SELECT parent_id AS node, count(*) AS in_degree FROM reduced GROUP BY 1)""", body="""
SELECT n.node, n.kind, CAST(coalesce(i.in_degree, 0) AS BIGINT) AS in_degree, n.out_degree
FROM nodes n LEFT JOIN indeg i USING (node)""")

COMMENT_DEGREE_CENTRALITY_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
nodes AS (
  SELECT name AS node, 1 AS out_degree FROM reduced
  UNION ALL
  SELECT DISTINCT parent_id, 0 FROM reduced WHERE parent_id NOT IN (SELECT name FROM reduced)
),
indeg AS (SELECT parent_id AS node, count(*) AS in_degree FROM reduced GROUP BY 1),
deg AS (SELECT n.node, coalesce(i.in_degree, 0) AS in_degree, n.out_degree FROM nodes n LEFT JOIN indeg i USING (node)),
v AS (SELECT count(*) AS v FROM deg)""", body="""
SELECT node,
       CASE WHEN v = 1 THEN 1.0 ELSE (in_degree + out_degree) / (v - 1) END AS com_degree_centrality,
       CASE WHEN v = 1 THEN 1.0 ELSE out_degree / (v - 1) END AS com_out_degree_centrality,
       CASE WHEN v = 1 THEN 1.0 ELSE in_degree / (v - 1) END AS com_in_degree_centrality
FROM deg, v""")

_AUTHOR_PAIRS_CTE = """
kept AS (SELECT * FROM reduced WHERE author IS NOT NULL AND author NOT IN ('[deleted]', 'AutoModerator')),
pairs AS (
  SELECT r.author AS author_from, p.author AS author_to, count(DISTINCT p.name) AS weight
  FROM kept r JOIN kept p ON p.name = r.parent_id GROUP BY 1, 2
)"""

AUTHOR_REPLY_GRAPH_SQL = with_ctes(REDUCED_COMMENTS_CTE, _AUTHOR_PAIRS_CTE, body="SELECT * FROM pairs")

AUTHOR_DEGREE_CENTRALITY_SQL = with_ctes(REDUCED_COMMENTS_CTE, _AUTHOR_PAIRS_CTE, """
nodes AS (SELECT author_from AS author FROM pairs UNION SELECT author_to FROM pairs),
deg AS (
  SELECT n.author,
         (SELECT count(*) FROM pairs p WHERE p.author_to = n.author) AS in_degree,
         (SELECT count(*) FROM pairs p WHERE p.author_from = n.author) AS out_degree
  FROM nodes n
),
v AS (SELECT count(*) AS v FROM nodes)""", body="""
SELECT author,
       CASE WHEN v = 1 THEN 1.0 ELSE (in_degree + out_degree) / (v - 1) END AS author_degree_centrality,
       CASE WHEN v = 1 THEN 1.0 ELSE out_degree / (v - 1) END AS author_out_degree_centrality,
       CASE WHEN v = 1 THEN 1.0 ELSE in_degree / (v - 1) END AS author_in_degree_centrality
FROM deg, v""")

AUTHOR_ACTIVITY_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT author, count(*) AS author_implication,
       CAST(author = 'AutoModerator' AS INT) AS author_is_moderator,
       CAST(author = '[deleted]' AS INT) AS author_is_deleted
FROM reduced WHERE author IS NOT NULL GROUP BY author""")

LINK_POPULARITY_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT link_id, count(*) AS link_popularity FROM reduced GROUP BY link_id""")

# Transitive closure of the reply edges; a self-referencing comment adds nothing.
SUBTREE_SIZES_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
edges AS (SELECT name AS src, parent_id AS dst FROM reduced WHERE name <> parent_id),
reach AS (
  SELECT src, dst FROM edges
  UNION ALL
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
nodes AS (SELECT name AS node FROM reduced UNION SELECT parent_id FROM reduced)""", body="""
SELECT n.node,
       CAST((SELECT count(DISTINCT src) FROM reach WHERE dst = n.node) AS BIGINT) AS n_ancestors,
       CAST((SELECT count(DISTINCT dst) FROM reach WHERE src = n.node) AS BIGINT) AS n_descendants
FROM nodes n""")

COMMENT_GRAPH_FEATURES_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
edges AS (SELECT name AS src, parent_id AS dst FROM reduced WHERE name <> parent_id),
reach AS (
  SELECT src, dst FROM edges
  UNION ALL
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
nodes AS (
  SELECT name AS node FROM reduced
  UNION ALL
  SELECT DISTINCT parent_id FROM reduced WHERE parent_id NOT IN (SELECT name FROM reduced)
),
indeg AS (SELECT parent_id AS node, count(*) AS in_degree FROM reduced GROUP BY 1),
v AS (SELECT count(*) AS v FROM nodes),
anc AS (SELECT dst AS node, count(DISTINCT src) AS n FROM reach GROUP BY 1),
des AS (SELECT src AS node, count(DISTINCT dst) AS n FROM reach GROUP BY 1),
links AS (SELECT link_id, count(*) AS link_popularity FROM reduced GROUP BY 1)""", body="""
SELECT r.name,
       CAST(coalesce(anc.n, 0) AS BIGINT) AS n_ancestors,
       CAST(coalesce(des.n, 0) AS BIGINT) AS n_descendants,
       CASE WHEN v = 1 THEN 1.0 ELSE (coalesce(i.in_degree, 0) + 1) / (v - 1) END AS com_degree_centrality,
       CASE WHEN v = 1 THEN 1.0 ELSE 1 / (v - 1) END AS com_out_degree_centrality,
       CASE WHEN v = 1 THEN 1.0 ELSE coalesce(i.in_degree, 0) / (v - 1) END AS com_in_degree_centrality,
       l.link_popularity
FROM reduced r
LEFT JOIN anc ON anc.node = r.name
LEFT JOIN des ON des.node = r.name
LEFT JOIN indeg i ON i.node = r.name
JOIN links l USING (link_id), v""")
