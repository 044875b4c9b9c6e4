"""A document table prepared for training: each stage works on what the one before kept.

1. ``language``: documents without a recognisable language go; if no document has a language
   label to learn from, only those without letters.
2. ``near duplicates``: one document of each group of near copies stays.
3. ``benchmarks``: documents that hold passages of the evaluation benchmarks go.
4. ``secrets``: credentials and other random-looking strings give way to a mark.
5. ``packing``: the documents become training sequences of 2048 tokens.

A stage takes the session, its documents and the folder of the other tables.  All but the
last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.decontaminate import remove_leaks
from threadlens.llm.language import keep_identified
from threadlens.llm.near_duplicates import keep_one_of_each_group
from threadlens.llm.packing import pack_documents
from threadlens.llm.secret_scan import remove_secrets
from threadlens.session import scratch_path
from threadlens.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_identified(docs, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    masked = remove_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
