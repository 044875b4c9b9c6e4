"""Thread features of each comment: parent score and delay, root flag, time parts,
running author count, deletion flag, author and sibling totals.

All functions take the reduced comment table (one row per ``name``) and add columns.
Per-key totals are computed with map-side-combined ``groupBy`` and attached with
``lookup_join`` so that the hot ``[deleted]`` author and huge threads do not funnel
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions import time as tfn
from threadlens.functions.text import blank_deleted
from threadlens.operators.joins import lookup_join
from threadlens.operators.trees import tree_metrics
from threadlens.sources.tables import COMMENT_COLUMNS

SENTINEL_AUTHORS = ["[deleted]", "AutoModerator"]
THREAD_FEATURES = ["parent_ups", "time_since_parent", "is_root", "depth", "weekday", "hour",
                   "num_comments", "deleted", "author_count", "parent_id_count"]
_JOINED_COLUMNS = ["name", "id", "link_id", "parent_id", "author", "created_utc", "ups"]


def is_root(df: DataFrame) -> DataFrame:
    """``is_root`` = 1 when the comment answers the post itself (``parent_id = link_id``)."""
    return df.withColumn("is_root", (F.col("parent_id") == F.col("link_id")).cast("int"))


def parent_lookup(df: DataFrame, detect_hot: bool = False) -> DataFrame:
    """Add ``parent_found``, ``parent_ups``, ``parent_created_utc`` and ``time_since_parent``.

    The parent is the row whose ``name`` equals ``parent_id``; top-level comments have
    none.  Their join key is their own name, so the many roots of a big thread (which
    share one ``parent_id``) spread over tasks and still never match.
    """
    parents = df.select(F.col("name").alias("_p_name"), F.col("ups").alias("parent_ups"),
                        F.col("created_utc").alias("parent_created_utc"))
    reply = F.col("parent_id") != F.col("link_id")
    keyed = df.withColumn("_p_key", F.when(reply, F.col("parent_id")).otherwise(F.col("name")))
    joined = lookup_join(keyed, parents, "_p_key", "_p_name", detect_hot=detect_hot,
                         extra_condition=F.col("parent_id") != F.col("link_id"))
    return (joined
            .withColumn("parent_found", F.col("_p_name").isNotNull().cast("int"))
            .withColumn("time_since_parent", F.col("created_utc") - F.col("parent_created_utc"))
            .drop("_p_key", "_p_name"))


def column_mode(df: DataFrame, column: str):
    """Most frequent non-NULL value of ``column``, the smallest on a tie; None when all NULL.

    Distinct values are counted in a distributed aggregation; one value reaches the driver.
    """
    top = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc()).limit(1).collect())
    return top[0][column] if top else None


def impute_parent_features(df: DataFrame) -> DataFrame:
    """Zero ``time_since_parent`` for roots and ``parent_ups`` for labelled roots, then fill
    what is still missing in each column with that column's mode."""
    root = F.col("is_root") == 1
    zeroed = (df.withColumn("time_since_parent",
                            F.when(root, F.lit(0).cast("bigint")).otherwise(F.col("time_since_parent")))
                .withColumn("parent_ups",
                            F.when(root & F.col("ups").isNotNull(), F.lit(0).cast("bigint"))
                            .otherwise(F.col("parent_ups"))))
    fills = {c: column_mode(zeroed, c) for c in ("time_since_parent", "parent_ups")}
    return zeroed.fillna({c: v for c, v in fills.items() if v is not None})


def time_parts(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """``weekday`` (Monday 0) and ``hour`` of ``created_utc`` in ``time_zone``."""
    return (df.withColumn("weekday", tfn.weekday("created_utc", time_zone))
              .withColumn("hour", tfn.hour("created_utc", time_zone)))


def num_comments(df: DataFrame) -> DataFrame:
    """``num_comments``: the author's running comment number in (created_utc, name) order.

    One author may own a large share of all rows, so no window spans an author.  The
    number is an offset plus a local rank: the rank orders a single author-second, the
    offset sums that author's earlier seconds (a window over at most one day of seconds)
    and earlier days (a window over one row per active day).
    """
    base = df.withColumn("_day", F.floor(F.col("created_utc") / 86400))
    authored = base.where(F.col("author").isNotNull())
    per_second = authored.groupBy("author", "_day", "created_utc").agg(F.count(F.lit(1)).alias("_n_sec"))
    per_day = per_second.groupBy("author", "_day").agg(F.sum("_n_sec").alias("_n_day"))
    earlier = Window.unboundedPreceding, -1
    day_offset = per_day.withColumn(
        "_off_day", F.coalesce(F.sum("_n_day").over(
            Window.partitionBy("author").orderBy("_day").rowsBetween(*earlier)), F.lit(0)))
    second_offset = per_second.withColumn(
        "_off_sec", F.coalesce(F.sum("_n_sec").over(
            Window.partitionBy("author", "_day").orderBy("created_utc").rowsBetween(*earlier)), F.lit(0)))
    offsets = (second_offset.join(day_offset, ["author", "_day"])
               .select("author", "created_utc", (F.col("_off_day") + F.col("_off_sec")).alias("_offset")))
    local_rank = F.row_number().over(Window.partitionBy("author", "created_utc").orderBy("name"))
    numbered = (authored.withColumn("_rank", local_rank)
                .join(offsets, ["author", "created_utc"])
                .withColumn("num_comments", (F.col("_offset") + F.col("_rank")).cast("bigint"))
                .drop("_offset", "_rank", "_day"))
    anonymous = (base.where(F.col("author").isNull()).drop("_day")
                 .withColumn("num_comments", F.lit(None).cast("bigint")))
    return numbered.unionByName(anonymous)


def flag_deleted(df: DataFrame) -> DataFrame:
    """``body_clean`` ('' for NULL or '[deleted]' bodies) and ``deleted``: author or cleaned
    body mentions 'deleted' in any letter case."""
    cleaned = df.withColumn("body_clean", blank_deleted("body"))
    mention = (F.coalesce(F.lower(F.col("author")).contains("deleted"), F.lit(False))
               | F.lower(F.col("body_clean")).contains("deleted"))
    return cleaned.withColumn("deleted", mention.cast("int"))


def attach_key_count(df: DataFrame, key: str, out: str, hot_keys: list | None = None,
                     detect_hot: bool = False) -> DataFrame:
    """Add ``out``: the number of rows sharing this row's ``key`` (NULL for a NULL key)."""
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(out))
              .withColumnRenamed(key, f"_{out}_key"))
    joined = lookup_join(df, counts, key, f"_{out}_key", hot_keys=hot_keys, detect_hot=detect_hot)
    return joined.drop(f"_{out}_key")


def author_count(df: DataFrame) -> DataFrame:
    return attach_key_count(df, "author", "author_count", hot_keys=SENTINEL_AUTHORS)


def parent_id_count(df: DataFrame) -> DataFrame:
    return attach_key_count(df, "parent_id", "parent_id_count")


def with_depth(df: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """Attach ``depth`` and ``rooted`` from the reply-tree metrics (keyed by name)."""
    metrics = metrics if metrics is not None else tree_metrics(df)
    depths = metrics.where("is_comment").select(F.col("node").alias("name"), "depth", "rooted")
    return df.join(depths, "name", "left")


def add_thread_features(reduced: DataFrame, time_zone: str = "UTC",
                        metrics: DataFrame | None = None) -> DataFrame:
    """The reduced comments plus the ten thread columns.

    The body is blanked ('' for NULL or '[deleted]') as a side effect, as the deletion
    flag requires; missing depths become 0.
    """
    # Texts and forums are not needed for the joins and follow at the end, so they are shuffled once.
    df = parent_lookup(reduced.select(*_JOINED_COLUMNS)).drop("parent_created_utc", "parent_found")
    df = is_root(df)
    df = with_depth(df, metrics).drop("rooted").fillna({"depth": 0})
    df = impute_parent_features(df)
    df = time_parts(df, time_zone)
    df = num_comments(df)
    df = author_count(df)
    df = parent_id_count(df)
    features = df.select(F.col("name").alias("_name"), F.col("id").alias("_id"),
                         *(c for c in THREAD_FEATURES if c != "deleted"))
    texts = flag_deleted(reduced).withColumn("body", F.col("body_clean"))
    same = F.col("name").eqNullSafe(F.col("_name")) & F.col("id").eqNullSafe(F.col("_id"))
    return texts.join(features, same).select(*COMMENT_COLUMNS, *THREAD_FEATURES)
