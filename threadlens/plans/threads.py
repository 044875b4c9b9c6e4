"""Thread-structure jobs over a comment export folder.

Each job takes a SparkSession and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import chains
from threadlens.operators import threads as th
from threadlens.operators.threads import THREAD_FEATURES, add_thread_features, with_depth
from threadlens.operators.dedup import duplicate_report
from threadlens.operators.trees import tree_metrics
from threadlens.plans.common import reduced_comments
from threadlens.plans.reference_sql import DEPTH_CTE, PARENTS_CTE, REDUCED_COMMENTS_CTE, with_ctes
from threadlens.sources.tables import COMMENT_COLUMNS, read_comments

def dedup_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export reduced to one current row per comment name, all ten columns."""
    return reduced_comments(spark, data_dir).select(*COMMENT_COLUMNS)


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many exact repeats were dropped and how many names had competing versions."""
    return duplicate_report(read_comments(spark, data_dir))


def thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply depth of each comment, 0 for roots and for chains cut off from any root."""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    return (tree_metrics(reduced).where("is_comment")
            .select(F.col("node").alias("name"), "depth", F.col("rooted").cast("int")))


def parent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent's score and seconds since the parent was posted."""
    return (th.parent_lookup(reduced_comments(spark, data_dir))
            .select("name", "parent_found", "parent_ups", "time_since_parent"))


def impute_parent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent score and delay with roots zeroed and the rest filled with the column mode."""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    filled = th.impute_parent_features(th.is_root(th.parent_lookup(reduced)))
    return filled.select("name", "is_root", "time_since_parent", "parent_ups")


def comment_time_parts(spark: SparkSession, data_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Weekday (Monday 0) and hour of each comment in ``time_zone``."""
    return th.time_parts(reduced_comments(spark, data_dir), time_zone).select("name", "weekday", "hour")


def num_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running comment number of each author in time order."""
    return th.num_comments(reduced_comments(spark, data_dir)).select("name", "author", "num_comments")


def flag_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blanked body and the deletion flag."""
    return th.flag_deleted(reduced_comments(spark, data_dir)).select("name", "body_clean", "deleted")


def author_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total comments of each row's author."""
    return th.author_count(reduced_comments(spark, data_dir)).select("name", "author_count")


def parent_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments sharing each row's parent, itself included."""
    return th.parent_id_count(reduced_comments(spark, data_dir)).select("name", "parent_id_count")


def preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The earliest comments (ties by name) as a quick look at loaded data."""
    return (reduced_comments(spark, data_dir).orderBy("created_utc", "name").limit(rows)
            .select(*COMMENT_COLUMNS))


def split_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment tagged 'train' when it has a score, else 'predict'."""
    return reduced_comments(spark, data_dir).select(
        "name", "ups",
        F.when(F.col("ups").isNotNull(), F.lit("train")).otherwise(F.lit("predict")).alias("split"))


def thread_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment with its ten thread features."""
    return add_thread_features(reduced_comments(spark, data_dir, materialise=True))


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forum and reply depth: comments, labelled comments, mean score, mean reply delay."""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    rows = with_depth(th.parent_lookup(reduced))
    return (rows.groupBy("subreddit", "depth")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count("ups").alias("labelled"),
                 F.avg("ups").alias("mean_ups"),
                 F.avg("time_since_parent").alias("mean_delay")))


def chain_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the comments above each comment scored, all the way up its reply chain."""
    return chains.chain_scores(reduced_comments(spark, data_dir, materialise=True))


def thread_reading_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment with its place in its thread, replies below what they answer, best-scored first."""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    return (reduced.select("name", "link_id", "author", "body").join(chains.reading_order(reduced), "name")
            .select("name", "link_id", "position", "level", "author", "body"))


def features_at_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every comment that rest on earlier comments only, fit for forecasting its score."""
    return chains.features_at_posting(reduced_comments(spark, data_dir, materialise=True))


# Reference SQL (DuckDB) for the jobs above.

DEDUP_COMMENTS_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="SELECT * FROM reduced")

THREAD_DEPTH_SQL = with_ctes(REDUCED_COMMENTS_CTE, DEPTH_CTE, body="SELECT * FROM depths")

PARENT_LOOKUP_SQL = with_ctes(REDUCED_COMMENTS_CTE, PARENTS_CTE, body="""
SELECT name, parent_found, parent_ups, time_since_parent FROM parents""")

IMPUTE_PARENT_FEATURES_SQL = with_ctes(REDUCED_COMMENTS_CTE, PARENTS_CTE, """
zeroed AS (
  SELECT name, CAST(parent_id = link_id AS INT) AS is_root,
         CASE WHEN parent_id = link_id THEN 0 ELSE time_since_parent END AS time_since_parent,
         CASE WHEN parent_id = link_id AND ups IS NOT NULL THEN 0 ELSE parent_ups END AS parent_ups
  FROM parents
),
mode_delay AS (
  SELECT time_since_parent AS v FROM zeroed WHERE time_since_parent IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
mode_ups AS (
  SELECT parent_ups AS v FROM zeroed WHERE parent_ups IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)""", body="""
SELECT name, is_root,
       CAST(coalesce(time_since_parent, (SELECT v FROM mode_delay)) AS BIGINT) AS time_since_parent,
       CAST(coalesce(parent_ups, (SELECT v FROM mode_ups)) AS BIGINT) AS parent_ups
FROM zeroed""")

COMMENT_TIME_PARTS_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT name, CAST(isodow(to_timestamp(created_utc) AT TIME ZONE 'UTC') - 1 AS INT) AS weekday,
       CAST(hour(to_timestamp(created_utc) AT TIME ZONE 'UTC') AS INT) AS hour
FROM reduced""")

NUM_COMMENTS_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT name, author,
       CASE WHEN author IS NULL THEN NULL ELSE
         row_number() OVER (PARTITION BY author ORDER BY created_utc, name) END AS num_comments
FROM reduced""")

FLAG_DELETED_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT name, body_clean,
       CAST(coalesce(lower(author) LIKE '%deleted%', false) OR lower(body_clean) LIKE '%deleted%' AS INT) AS deleted
FROM (SELECT *, CASE WHEN body IS NULL OR body = '[deleted]' THEN '' ELSE body END AS body_clean FROM reduced) t""")

AUTHOR_COUNT_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT name, CASE WHEN author IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY author) END AS author_count
FROM reduced""")

PARENT_ID_COUNT_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT name, count(*) OVER (PARTITION BY parent_id) AS parent_id_count FROM reduced""")

PREVIEW_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT * FROM reduced ORDER BY created_utc, name LIMIT 5""")

SPLIT_LABELLED_SQL = with_ctes(REDUCED_COMMENTS_CTE, body="""
SELECT name, ups, CASE WHEN ups IS NOT NULL THEN 'train' ELSE 'predict' END AS split FROM reduced""")

THREAD_SUMMARY_SQL = with_ctes(REDUCED_COMMENTS_CTE, DEPTH_CTE, PARENTS_CTE, body="""
SELECT p.subreddit, d.depth, count(*) AS comments, count(p.ups) AS labelled,
       avg(p.ups) AS mean_ups, avg(p.time_since_parent) AS mean_delay
FROM parents p JOIN depths d USING (name)
GROUP BY 1, 2""")

CHAIN_SCORE_FEATURES_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
above AS (
  SELECT c.name, p.name AS other, p.ups, p.parent_id, p.link_id, 1 AS hops
  FROM reduced c JOIN reduced p ON p.name = c.parent_id AND c.parent_id <> c.name
  UNION ALL
  SELECT a.name, p.name, p.ups, p.parent_id, p.link_id, a.hops + 1
  FROM above a JOIN reduced p ON p.name = a.parent_id AND a.parent_id <> a.other
)""", body="""
SELECT r.name, count(a.hops) AS above, count(a.ups) AS scored_above, max(a.ups) AS max_ups_above,
       avg(a.ups) AS mean_ups_above, first(a.ups ORDER BY a.hops DESC) AS top_ups
FROM reduced r LEFT JOIN above a USING (name)
GROUP BY r.name""")

THREAD_READING_ORDER_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
sorted AS (
  SELECT *, {'s': coalesce(-ups, 9223372036854775807), 't': created_utc, 'n': name} AS place FROM reduced
),
walk AS (
  SELECT c.name, c.link_id, c.author, c.body, 0 AS level, [c.place] AS path
  FROM sorted c LEFT JOIN sorted p ON p.name = c.parent_id AND p.link_id = c.link_id AND p.name <> c.name
  WHERE p.name IS NULL
  UNION ALL
  SELECT c.name, c.link_id, c.author, c.body, w.level + 1, list_append(w.path, c.place)
  FROM walk w JOIN sorted c ON c.parent_id = w.name AND c.link_id = w.link_id AND c.name <> w.name
)""", body="""
SELECT name, link_id, row_number() OVER (PARTITION BY link_id ORDER BY path) AS position, level, author, body
FROM walk""")

FEATURES_AT_POSTING_SQL = with_ctes(REDUCED_COMMENTS_CTE, """
joined AS (SELECT link_id, author, min(created_utc) AS t FROM reduced WHERE author IS NOT NULL GROUP BY ALL)
""", body="""
SELECT name, CASE WHEN author IS NOT NULL THEN count(*) OVER a END AS author_comments,
       CASE WHEN author IS NOT NULL THEN avg(ups) OVER a END AS author_mean_ups,
       CASE WHEN author IS NOT NULL THEN created_utc - max(created_utc) OVER a END AS author_pause,
       count(*) OVER t AS thread_comments,
       (SELECT count(*) FROM joined j WHERE j.link_id = r.link_id AND j.t < r.created_utc) AS thread_authors,
       created_utc - max(created_utc) OVER t AS thread_pause, count(*) OVER p AS siblings
FROM reduced r
WINDOW a AS (PARTITION BY author ORDER BY created_utc RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       t AS (PARTITION BY link_id ORDER BY created_utc RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       p AS (PARTITION BY parent_id ORDER BY created_utc RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")
