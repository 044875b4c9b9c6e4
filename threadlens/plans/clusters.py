"""Embedding and clustering jobs: vector intake, resumable encoding, k-means, cluster reports.

Fitted centres are saved as a small table in the shared results folder, keyed by a
fingerprint of the input files, the k-means settings and the code; later jobs over the same
input (assignment, profiles, feature table) load them instead of refitting.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import clean_text, lexicon_words
from threadlens.operators import kmeans as km
from threadlens.operators import vectors as vx
from threadlens.operators.reports import top_per_group
from threadlens.plans.common import reduced_comments, saved_result_path
from threadlens.plans.reference_sql import REDUCED_COMMENTS_CTE, with_ctes
from threadlens.session import cut_lineage, glob_exists, path_exists, scratch_path
from threadlens.sources.tables import read_comment_embeddings, read_comments, read_stop_words

K = 10
RESTARTS = 20
MAX_ITER = 300


def comment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_comments(spark, data_dir).select("name").distinct()


def valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid vector per comment name."""
    return vx.clean_vectors(read_comment_embeddings(spark, data_dir), comment_names(spark, data_dir))


def ingest_embeddings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean vectors (one per comment) and a quarantine of the rest; return the clean table."""
    out_dir = out_dir or scratch_path(spark, "ingest_embeddings")
    classified = vx.classify_vectors(read_comment_embeddings(spark, data_dir), comment_names(spark, data_dir))
    (classified.where(F.col("problem").isNotNull())
     .select("name", "embedding", F.col("problem").alias("reason"))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    (classified.where(F.col("problem").isNull()).groupBy("name").agg(F.min("embedding").alias("embedding"))
     .write.mode("overwrite").parquet(f"{out_dir}/vectors"))
    return spark.read.parquet(f"{out_dir}/vectors")


def pending_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments that still need a vector, with the text to encode and why."""
    return vx.pending_texts(reduced_comments(spark, data_dir), read_comment_embeddings(spark, data_dir))


def embed_comments(spark: SparkSession, data_dir: str, vector_dir: str | None = None,
                   make_encoder=None) -> DataFrame:
    """Encode every comment still lacking a valid vector and append the vectors to ``vector_dir``.

    Vectors already in ``vector_dir`` count as saved, so a rerun encodes only what is
    still pending.  Returns the batch written by this run.
    """
    vector_dir = vector_dir or scratch_path(spark, "vectors")
    saved = read_comment_embeddings(spark, data_dir)
    if glob_exists(spark, f"{vector_dir.rstrip('/')}/batch=*/_SUCCESS"):
        saved = saved.unionByName(spark.read.parquet(vector_dir).select("name", "embedding"))
    pending = vx.pending_texts(reduced_comments(spark, data_dir), saved)
    batch = vx.append_vectors(vx.encode_texts(pending, make_encoder), vector_dir)
    return spark.read.parquet(batch)


def fitted_centres(spark: SparkSession, data_dir: str, k: int = K, restarts: int = RESTARTS,
                   max_iter: int = MAX_ITER, seed: int = 0) -> np.ndarray:
    """Centres of the best k-means restart over the valid vectors, loaded when already saved."""
    store = saved_result_path(spark, "kmeans", data_dir, ("comments", "comment_embeddings"), k, restarts, max_iter, seed)
    if path_exists(spark, f"{store}/_SUCCESS"):
        return km.read_centres(spark.read.parquet(store))
    result = km.fit_kmeans(valid_vectors(spark, data_dir), k, restarts, max_iter, seed)
    km.centres_frame(spark, result.centres).write.mode("overwrite").parquet(store)
    return result.centres


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = K, restarts: int = RESTARTS,
               max_iter: int = MAX_ITER) -> DataFrame:
    """Centres (numbered in lexicographic order), member counts and costs of the best restart."""
    centres = fitted_centres(spark, data_dir, k, restarts, max_iter)
    members = km.assign_nearest(valid_vectors(spark, data_dir), centres)
    stats = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                           F.sum(F.col("distance") * F.col("distance")).alias("cost"))
    return km.centres_frame(spark, centres).join(stats, "cluster", "left").fillna({"size": 0, "cost": 0.0})


def kmeans_assign(spark: SparkSession, data_dir: str, centres: np.ndarray | None = None) -> DataFrame:
    """Nearest of the given centres (the fitted ones by default) for each valid comment vector."""
    centres = centres if centres is not None else fitted_centres(spark, data_dir)
    return km.assign_nearest(valid_vectors(spark, data_dir), centres)


def cluster_profile(spark: SparkSession, data_dir: str, centres: np.ndarray | None = None) -> DataFrame:
    """Per centre: comments, labelled share, mean score and leading forum of its nearest comments."""
    assigned = kmeans_assign(spark, data_dir, centres)
    rows = reduced_comments(spark, data_dir).select("name", "ups", "subreddit").join(assigned, "name")
    per_forum = rows.groupBy("cluster", "subreddit").agg(F.count(F.lit(1)).alias("_n"))
    top = per_forum.groupBy("cluster").agg(F.max("_n").alias("_top_n"))
    leaders = (per_forum.join(top.select("cluster", "_top_n"), "cluster")
               .where(F.col("_n") == F.col("_top_n"))
               .groupBy("cluster").agg(F.min("subreddit").alias("top_subreddit"), F.max("_n").alias("_top_n")))
    summary = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("comments"),
                                          F.count("ups").alias("labelled"), F.avg("ups").alias("mean_ups"))
    return (summary.join(leaders, "cluster")
            .withColumn("top_share", F.col("_top_n") / F.col("comments"))
            .select(F.col("cluster").cast("int"), "comments", "labelled", "mean_ups", "top_subreddit", "top_share"))


def cluster_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every comment's topic cluster and distance to its centre (NULL without a valid vector).

    Writes the clean vectors, the quarantine, the comments still lacking a vector and the
    centres under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "cluster_comments")
    ingest_embeddings(spark, data_dir, out_dir)
    pending_embeddings(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/pending")
    centres = fitted_centres(spark, data_dir)
    km.centres_frame(spark, centres).write.mode("overwrite").parquet(f"{out_dir}/centres")
    assigned = km.assign_nearest(spark.read.parquet(f"{out_dir}/vectors"), centres)
    return comment_names(spark, data_dir).join(assigned, "name", "left")


def leading_words(texts: DataFrame, stop_words: DataFrame, most: int = 10) -> DataFrame:
    """The words of each ``cluster`` that lead most over the other clusters, from ``text``.

    A text counts once per word.  ``lead`` is the share of the cluster's texts with the word
    less the share of all other texts with it.
    """
    texts = cut_lineage(texts.select("cluster", F.array_distinct(lexicon_words("text")).alias("words")))
    sizes = texts.groupBy("cluster").agg(F.count("*").alias("size"))
    inside = texts.select("cluster", F.explode("words").alias("word")).groupBy("cluster", "word").agg(
        F.count("*").alias("inside")).join(stop_words.select("word"), "word", "left_anti")
    inside = cut_lineage(inside)
    counted = (inside.join(inside.groupBy("word").agg(F.sum("inside").alias("total")), "word")
               .withColumn("outside", F.col("total") - F.col("inside"))
               .join(sizes, "cluster"))
    others = F.coalesce(F.try_divide(F.col("outside"), F.lit(texts.count()) - F.col("size")), F.lit(0.0))
    return top_per_group(counted.withColumn("lead", F.col("inside") / F.col("size") - others), "cluster",
                         [F.desc("lead"), F.asc("word")], most).select("cluster", "rank", "word", "inside", "outside", "lead")


def topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten words per topic cluster that tell a reader what it is about."""
    clusters = km.assign_nearest(valid_vectors(spark, data_dir), fitted_centres(spark, data_dir))
    texts = reduced_comments(spark, data_dir).select("name", clean_text("body").alias("text")).join(clusters, "name")
    return leading_words(texts, read_stop_words(spark, data_dir))


# Reference SQL (DuckDB) for the vector jobs.
_VALID_VECTOR = ("embedding IS NOT NULL AND len(embedding) = 24 AND "
                 "list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))")

INGEST_EMBEDDINGS_SQL = f"""
SELECT name, min(embedding) AS embedding FROM comment_embeddings
WHERE {_VALID_VECTOR} AND name IN (SELECT name FROM comments)
GROUP BY name"""

PENDING_EMBEDDINGS_SQL = with_ctes(REDUCED_COMMENTS_CTE, f"""
status AS (SELECT name, max(CAST({_VALID_VECTOR} AS INT)) AS valid FROM comment_embeddings GROUP BY name)""", body="""
SELECT r.name, CASE WHEN r.body IS NULL OR r.body = '[deleted]' THEN '' ELSE r.body END AS text,
       CASE WHEN s.valid IS NULL THEN 'absent' ELSE 'invalid' END AS reason
FROM reduced r LEFT JOIN status s USING (name)
WHERE coalesce(s.valid, 0) = 0""")
