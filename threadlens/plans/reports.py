"""Reports on the comment export: deletion, scores, forum and thread activity, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions import time as tfn
from threadlens.operators import graph as g
from threadlens.operators import reports as rp
from threadlens.operators import threads as th
from threadlens.operators.trees import tree_metrics
from threadlens.operators.voterank import voterank
from threadlens.plans.common import reduced_comments
from threadlens.plans.reference_sql import DEPTH_CTE, PARENTS_CTE, REDUCED_COMMENTS_CTE, with_ctes
from threadlens.sources.tables import read_comments


def deleted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forum and UTC day: comments whose text or author was deleted or removed."""
    df = reduced_comments(spark, data_dir)
    body, author = F.col("body"), F.col("author")
    return (df.groupBy("subreddit", tfn.utc_day("created_utc").alias("day"))
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_if(body == "[deleted]").alias("deleted_bodies"),
                 F.count_if(body == "[removed]").alias("removed_bodies"),
                 F.count_if(body.isNull()).alias("missing_bodies"),
                 F.count_if(author == "[deleted]").alias("deleted_authors"))
            .withColumn("share", (F.col("deleted_bodies") + F.col("removed_bodies")) / F.col("comments")))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forum: labelled rows, negative and zero scores, min, nearest-rank quartiles, max."""
    hist = rp.value_histogram(reduced_comments(spark, data_dir), ["subreddit"], "ups")
    ups, n = F.col("ups"), F.col("_n")
    return hist.groupBy("subreddit").agg(
        F.sum(n).alias("labelled"),
        F.coalesce(F.sum(F.when(ups < 0, n)), F.lit(0)).alias("negative"),
        F.coalesce(F.sum(F.when(ups == 0, n)), F.lit(0)).alias("zero"),
        F.min(ups).alias("min_ups"),
        rp.nearest_rank("ups", 0.25).alias("q1"),
        rp.nearest_rank("ups", 0.5).alias("median"),
        rp.nearest_rank("ups", 0.75).alias("q3"),
        F.max(ups).alias("max_ups"))


def thread_reply_latency_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of reply delay per forum and depth: do deeper replies come slower?"""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    replies = th.with_depth(th.parent_lookup(reduced).where("parent_found = 1"), tree_metrics(reduced))
    hist = rp.value_histogram(replies, ["subreddit", "depth"], "time_since_parent")
    return hist.groupBy("subreddit", "depth").agg(F.sum("_n").alias("replies"), *(
        rp.nearest_rank("time_since_parent", p).alias(c) for c, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))))


def forum_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per forum: volume, threads, people, labels, mean score, URL bodies, raw rows."""
    raw = read_comments(spark, data_dir).groupBy("subreddit_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    df = reduced_comments(spark, data_dir)
    url = F.col("body").contains("http://") | F.col("body").contains("https://")
    overview = df.groupBy("subreddit_id").agg(
        F.max("subreddit").alias("subreddit"),
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("link_id").alias("threads"),
        F.count_distinct("author").alias("authors"),
        F.count("ups").alias("labelled"),
        F.avg("ups").alias("mean_ups"),
        F.count_if(F.coalesce(url, F.lit(False))).alias("with_url"))
    return overview.join(raw, "subreddit_id", "left")


def thread_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative comments of each thread by whole hours since its first comment."""
    df = rp.attach_group_min(reduced_comments(spark, data_dir), "link_id", "created_utc", "_t0")
    hours = (df.withColumn("age_hour", F.floor((F.col("created_utc") - F.col("_t0")) / 3600).cast("bigint"))
             .groupBy("link_id", "age_hour").agg(F.count(F.lit(1)).alias("new_comments")))
    running = Window.partitionBy("link_id").orderBy("age_hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("cumulative", F.sum("new_comments").over(running))


def thread_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread: forum, size, participants, top-level comments, deepest reply, mean score, span."""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    depths = tree_metrics(reduced).where("is_comment").select(F.col("node").alias("name"), "depth")
    return (reduced.join(depths, "name", "left").groupBy("link_id")
            .agg(F.max("subreddit").alias("subreddit"),
                 F.count(F.lit(1)).alias("comments"),
                 F.count_distinct("author").alias("authors"),
                 F.count_if(F.col("parent_id") == F.col("link_id")).alias("roots"),
                 F.max("depth").alias("max_depth"),
                 F.avg("ups").alias("mean_ups"),
                 F.min("created_utc").alias("first_utc"),
                 F.max("created_utc").alias("last_utc")))


def author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: comments, threads, forums, mean score and replies received."""
    df = reduced_comments(spark, data_dir)
    replies = df.groupBy(F.col("parent_id").alias("name")).agg(F.count(F.lit(1)).alias("_replies"))
    authored = df.where(F.col("author").isNotNull()).join(replies, "name", "left")
    return authored.groupBy("author").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("link_id").alias("threads"),
        F.count_distinct("subreddit").alias("forums"),
        F.avg("ups").alias("mean_ups"),
        F.coalesce(F.sum("_replies"), F.lit(0)).alias("replies_received"))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and mean score per forum, UTC weekday and hour."""
    df = th.time_parts(reduced_comments(spark, data_dir))
    return df.groupBy("subreddit", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("comments"), F.avg("ups").alias("mean_ups"))


def orphan_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies whose parent comment is absent, with the number of orphans sharing that parent."""
    df = reduced_comments(spark, data_dir)
    names = df.select(F.col("name").alias("parent_id"))
    orphans = (df.where(F.col("parent_id") != F.col("link_id"))
               .join(names, "parent_id", "left_anti")
               .select("name", "parent_id", "link_id", "subreddit"))
    return th.attach_key_count(orphans, "parent_id", "siblings")


def late_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies timestamped before their parent, and by how many seconds."""
    df = th.parent_lookup(reduced_comments(spark, data_dir))
    return (df.where(F.col("created_utc") < F.col("parent_created_utc"))
            .select("name", "parent_id", "subreddit",
                    (F.col("parent_created_utc") - F.col("created_utc")).alias("seconds_early")))


def chain_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forum: how closely a comment's score follows its parent's (Pearson)."""
    df = th.parent_lookup(reduced_comments(spark, data_dir))
    pairs = df.where(F.col("ups").isNotNull() & F.col("parent_ups").isNotNull())
    return pairs.groupBy("subreddit").agg(F.count(F.lit(1)).alias("pairs"),
                                          rp.pearson("parent_ups", "ups").alias("correlation"))


def top_comments_per_thread(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-scoring comments of every thread (ties by name)."""
    df = reduced_comments(spark, data_dir).where(F.col("ups").isNotNull())
    return (rp.top_per_group(df, "link_id", [F.col("ups").desc(), F.col("name")], k)
            .select("link_id", F.col("rank").cast("int"), "name", "ups", "author"))


def influential_share(spark: SparkSession, data_dir: str, number: int = 1000) -> DataFrame:
    """Per forum: share of comments written by VoteRank-elected authors and both groups' mean score."""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    edges = g.author_reply_graph(reduced).select(F.col("author_from").alias("src"), F.col("author_to").alias("dst"))
    elected = voterank(edges, number)
    flagged = reduced.withColumn("_inf", F.coalesce(F.col("author").isin(elected), F.lit(False)))
    inf = F.col("_inf")
    return (flagged.groupBy("subreddit")
            .agg(F.count(F.lit(1)).alias("comments"), F.count_if(inf).alias("influential"),
                 F.avg(F.when(inf, F.col("ups"))).alias("mean_ups_influential"),
                 F.avg(F.when(~inf, F.col("ups"))).alias("mean_ups_other"))
            .withColumn("share", F.col("influential") / F.col("comments"))
            .select("subreddit", "comments", "influential", "share", "mean_ups_influential", "mean_ups_other"))


def approx_forum_activity(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per forum and UTC day of the raw rows: exact row count, sketched distinct authors and threads."""
    df = read_comments(spark, data_dir)
    return df.groupBy("subreddit", tfn.utc_day("created_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("author", rsd).alias("approx_authors"),
        F.approx_count_distinct("link_id", rsd).alias("approx_threads"))


def reply_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per forum: reply count and sketched 50th, 90th and 99th percentile of reply delay."""
    df = th.parent_lookup(reduced_comments(spark, data_dir)).where(F.col("time_since_parent").isNotNull())
    q = F.percentile_approx("time_since_parent", [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy("subreddit").agg(F.count(F.lit(1)).alias("replies"), q.alias("_q"))
            .select("subreddit", "replies", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# Reference SQL (DuckDB) for the jobs above.
DELETED_SHARE_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT subreddit, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS comments,
       count(*) FILTER (WHERE body = '[deleted]') AS deleted_bodies,
       count(*) FILTER (WHERE body = '[removed]') AS removed_bodies,
       count(*) FILTER (WHERE body IS NULL) AS missing_bodies,
       count(*) FILTER (WHERE author = '[deleted]') AS deleted_authors,
       (count(*) FILTER (WHERE body = '[deleted]') + count(*) FILTER (WHERE body = '[removed]')) / count(*) AS share
FROM reduced GROUP BY 1, 2""")

SCORE_DISTRIBUTION_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
lab AS (SELECT subreddit, ups, row_number() OVER (PARTITION BY subreddit ORDER BY ups) AS pos,
               count(*) OVER (PARTITION BY subreddit) AS n FROM reduced WHERE ups IS NOT NULL)""", body="""
SELECT subreddit, count(*) AS labelled, count(*) FILTER (WHERE ups < 0) AS negative,
       count(*) FILTER (WHERE ups = 0) AS zero, min(ups) AS min_ups,
       min(ups) FILTER (WHERE pos = ceil(0.25 * n)) AS q1,
       min(ups) FILTER (WHERE pos = ceil(0.5 * n)) AS median,
       min(ups) FILTER (WHERE pos = ceil(0.75 * n)) AS q3, max(ups) AS max_ups
FROM lab GROUP BY 1""")

FORUM_OVERVIEW_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
raw AS (SELECT subreddit_id, count(*) AS raw_rows FROM comments GROUP BY 1)""", body="""
SELECT r.subreddit_id, max(subreddit) AS subreddit, count(*) AS comments, count(DISTINCT link_id) AS threads,
       count(DISTINCT author) AS authors, count(ups) AS labelled, avg(ups) AS mean_ups,
       count(*) FILTER (WHERE contains(body, 'http://') OR contains(body, 'https://')) AS with_url,
       max(raw.raw_rows) AS raw_rows
FROM reduced r JOIN raw USING (subreddit_id) GROUP BY 1""")

THREAD_GROWTH_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
aged AS (SELECT link_id, CAST(floor((created_utc - min(created_utc) OVER (PARTITION BY link_id)) / 3600) AS BIGINT) AS age_hour
         FROM reduced),
hours AS (SELECT link_id, age_hour, count(*) AS new_comments FROM aged GROUP BY 1, 2)""", body="""
SELECT link_id, age_hour, new_comments,
       sum(new_comments) OVER (PARTITION BY link_id ORDER BY age_hour) AS cumulative FROM hours""")

THREAD_PROFILE_SQL = with_ctes(REDUCED_COMMENTS_CTE, DEPTH_CTE, body="""
SELECT link_id, max(subreddit) AS subreddit, count(*) AS comments, count(DISTINCT author) AS authors,
       count(*) FILTER (WHERE parent_id = link_id) AS roots, max(depth) AS max_depth, avg(ups) AS mean_ups,
       min(created_utc) AS first_utc, max(created_utc) AS last_utc
FROM reduced JOIN depths USING (name) GROUP BY 1""")

AUTHOR_PROFILE_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
replies AS (SELECT parent_id AS name, count(*) AS n FROM reduced GROUP BY 1)""", body="""
SELECT author, count(*) AS comments, count(DISTINCT link_id) AS threads, count(DISTINCT subreddit) AS forums,
       avg(ups) AS mean_ups, CAST(coalesce(sum(n), 0) AS BIGINT) AS replies_received
FROM reduced LEFT JOIN replies USING (name) WHERE author IS NOT NULL GROUP BY 1""")

HOURLY_ACTIVITY_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT subreddit, CAST(isodow(to_timestamp(created_utc) AT TIME ZONE 'UTC') - 1 AS INT) AS weekday,
       CAST(hour(to_timestamp(created_utc) AT TIME ZONE 'UTC') AS INT) AS hour,
       count(*) AS comments, avg(ups) AS mean_ups
FROM reduced GROUP BY 1, 2, 3""")

ORPHAN_REPLIES_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
orphans AS (SELECT name, parent_id, link_id, subreddit FROM reduced
            WHERE parent_id <> link_id AND parent_id NOT IN (SELECT name FROM reduced))""", body="""
SELECT *, count(*) OVER (PARTITION BY parent_id) AS siblings FROM orphans""")

LATE_REPLIES_SQL = with_ctes(REDUCED_COMMENTS_CTE, PARENTS_CTE, body="""
SELECT name, parent_id, subreddit, -time_since_parent AS seconds_early FROM parents WHERE time_since_parent < 0""")

CHAIN_SCORE_CORRELATION_SQL = with_ctes(REDUCED_COMMENTS_CTE, PARENTS_CTE, body="""
SELECT subreddit, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(parent_ups) > 0 AND var_pop(ups) > 0 THEN corr(parent_ups, ups) END AS correlation
FROM parents WHERE ups IS NOT NULL AND parent_ups IS NOT NULL GROUP BY 1""")

TOP_COMMENTS_PER_THREAD_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT link_id, rank, name, ups, author FROM (
  SELECT link_id, CAST(row_number() OVER (PARTITION BY link_id ORDER BY ups DESC, name) AS INT) AS rank,
         name, ups, author FROM reduced WHERE ups IS NOT NULL) t WHERE rank <= 3""")

THREAD_REPLY_LATENCY_SQL = with_ctes(REDUCED_COMMENTS_CTE, DEPTH_CTE, """
delays AS (
  SELECT r.subreddit, d.depth, r.created_utc - p.created_utc AS delay
  FROM reduced r JOIN reduced p ON p.name = r.parent_id JOIN depths d ON d.name = r.name
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subreddit, depth ORDER BY delay) AS place,
         count(*) OVER (PARTITION BY subreddit, depth) AS n
  FROM delays)""", body="""
SELECT subreddit, depth, count(*) AS replies,
       min(delay) FILTER (WHERE place >= n * 0.25) AS q1,
       min(delay) FILTER (WHERE place >= n * 0.5) AS median,
       min(delay) FILTER (WHERE place >= n * 0.75) AS q3
FROM ranked GROUP BY subreddit, depth""")
