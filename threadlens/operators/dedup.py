"""Reduce the raw export to one current row per comment name.

The export repeats some rows verbatim and re-scrapes others with a new score or an
edited body.  The kept row is the greatest by: ``ups`` (NULL lowest), body length in
code points (NULL shortest), body in code-point order, then the remaining columns in
table order (NULL lowest).  Identical rows tie on every key, so exact repeats collapse.

Name groups are tiny (a handful of versions at most), so this is one shuffle on
``name`` followed by a per-partition sort; the result stays hash-partitioned by
``name``, which later joins on ``name`` reuse without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.sources.tables import COMMENT_COLUMNS

_TIE_COLUMNS = ["id", "link_id", "parent_id", "subreddit", "subreddit_id", "author", "created_utc"]


def version_order() -> list:
    """Sort keys that put the preferred version of a comment first."""
    return ([F.col("ups").desc_nulls_last(),
             F.length("body").desc_nulls_last(),
             F.col("body").desc_nulls_last()]
            + [F.col(c).desc_nulls_last() for c in _TIE_COLUMNS])


def reduce_per_name(comments: DataFrame) -> DataFrame:
    """One row per distinct ``name``, all ten columns unchanged."""
    by_name = Window.partitionBy("name").orderBy(*version_order())
    return (comments
            .select(*COMMENT_COLUMNS)
            .withColumn("_version", F.row_number().over(by_name))
            .where(F.col("_version") == 1)
            .drop("_version"))


def duplicate_report(comments: DataFrame) -> DataFrame:
    """One row: raw rows, distinct names, exact repeats dropped and names resolved.

    ``exact_repeats`` counts surplus copies of identical rows; ``resolved_names``
    counts names that had more than one distinct version.
    """
    by_name = Window.partitionBy("name").orderBy(*version_order())
    ranked = (comments.select(*COMMENT_COLUMNS)
              .withColumn("_version", F.dense_rank().over(by_name)))
    per_name = ranked.groupBy("name").agg(F.count(F.lit(1)).alias("rows"),
                                          F.max("_version").alias("versions"))
    return per_name.agg(
        F.sum("rows").alias("raw_rows"),
        F.count(F.lit(1)).alias("names"),
        F.sum(F.col("rows") - F.col("versions")).alias("exact_repeats"),
        F.count_if(F.col("versions") > 1).alias("resolved_names"),
        F.sum(F.col("versions") - 1).alias("superseded_versions"),
    )


def reduce_per_key(comments: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key`` value, preferring versions as ``reduce_per_name`` does."""
    by_key = Window.partitionBy(key).orderBy(*version_order(), F.col("name").desc_nulls_last())
    return (comments.withColumn("_version", F.row_number().over(by_key))
            .where(F.col("_version") == 1).drop("_version"))
