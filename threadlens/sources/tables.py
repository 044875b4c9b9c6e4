"""Table readers with declared schemas.

A dataset folder holds one Parquet file (or folder) per table:
``comments``, ``comment_embeddings``, ``sentiment_lexicon``, ``pos_lexicon`` and
``stop_words``.  Readers select only declared columns so that Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order of the comment export.
COMMENT_COLUMNS = ["name", "id", "link_id", "parent_id", "subreddit", "subreddit_id",
                   "author", "created_utc", "ups", "body"]

COMMENTS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("ups", T.LongType()),
    T.StructField("body", T.StringType()),
])

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw comment export, columns in declared order."""
    return spark.read.schema(COMMENTS_SCHEMA).parquet(table_path(data_dir, "comments"))


def read_comment_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS_SCHEMA).parquet(table_path(data_dir, "comment_embeddings"))


def read_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon").select("word", "polarity", "subjectivity")


def read_pos_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_lexicon").select("word", "tag", "freq")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words").select("word")
