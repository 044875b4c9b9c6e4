"""Comments that arrive in batches or as files, appended as they are and reduced when read.

Streams write through Spark's Parquet sink, which keeps its progress in a checkpoint folder
and lists every micro-batch once, so a restart loses no row and applies none twice.  Batches
are appended the same way by hand; since reading keeps one version of each comment under a
total order, neither the order of the rows nor their repetition matters.  No watermark is set:
rows of any age count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators.dedup import reduce_per_name
from threadlens.sources.tables import COMMENT_COLUMNS, COMMENTS_SCHEMA


def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 columns: list[str] = COMMENT_COLUMNS, available_now: bool = True,
                 files_per_trigger: int | None = None) -> StreamingQuery:
    """Append ``columns`` of the comment files that arrive in ``source_dir`` to ``table_dir``.

    With ``available_now`` the job ends when it has read what is there; else it waits for more.
    """
    reader = spark.readStream.schema(COMMENTS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (reader.parquet(source_dir).select(*columns).writeStream.format("parquet")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def append_comments(batch: DataFrame, table_dir: str) -> None:
    """Add a batch of comments to a table; adding it again changes no result."""
    reduce_per_name(batch.select(*COMMENT_COLUMNS)).write.mode("append").parquet(table_dir)


def current_comments(spark: SparkSession, table_dir: str) -> DataFrame:
    """The highest-ranking version of every comment in a table."""
    return reduce_per_name(spark.read.schema(COMMENTS_SCHEMA).parquet(table_dir))


def exact_repeats(spark: SparkSession, table_dir: str) -> int:
    """Rows of a table that repeat an earlier one exactly, whatever batch either came in."""
    rows = spark.read.schema(COMMENTS_SCHEMA).parquet(table_dir)
    return rows.count() - rows.distinct().count()


def author_counts(comments: DataFrame) -> DataFrame:
    """Per author: comments, and the first and last time among all their versions."""
    each = comments.where(F.col("author").isNotNull()).groupBy("author", "name").agg(
        F.min("created_utc").alias("first"), F.max("created_utc").alias("last"))
    return each.groupBy("author").agg(F.count("*").alias("comments"), F.min("first").alias("first_utc"),
                                      F.max("last").alias("last_utc"))


def thread_activity(comments: DataFrame) -> DataFrame:
    """Per thread and hour of creation: comments and distinct authors."""
    hour = F.col("created_utc") - F.pmod(F.col("created_utc"), F.lit(3600))
    each = comments.groupBy("link_id", hour.alias("window_start"), "name", "author").agg(F.count("*"))
    return each.groupBy("link_id", "window_start").agg(
        F.countDistinct("name").alias("comments"), F.countDistinct("author").alias("distinct_authors"))
