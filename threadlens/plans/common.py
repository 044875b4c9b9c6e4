"""Inputs shared by the jobs: the reduced comment table and its reuse."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators.dedup import reduce_per_name
from threadlens.session import cut_lineage, results_root
from threadlens.sources.tables import read_comments, table_path


def reduced_comments(spark: SparkSession, data_dir: str, materialise: bool = False) -> DataFrame:
    """One row per comment name.  ``materialise`` checkpoints it for jobs that read it many times."""
    reduced = reduce_per_name(read_comments(spark, data_dir))
    return cut_lineage(reduced) if materialise else reduced


def input_fingerprint(spark: SparkSession, data_dir: str, tables: tuple[str, ...], *params) -> str:
    """A short hash of every input file's path, length and modification time plus ``params``.

    Saved models and tables are stored under it, so a changed input or setting is never
    answered from an old result.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [repr(params)]
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                f = files.next()
                parts.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
        else:
            parts.append(str(path))
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def code_fingerprint() -> str:
    """A hash of this package's source, so results saved by other code are never reused."""
    global _CODE_KEY
    if _CODE_KEY is None:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        digest = hashlib.sha1()
        for folder, _, files in sorted(os.walk(root)):
            for f in sorted(files):
                if f.endswith(".py"):
                    with open(os.path.join(folder, f), "rb") as fh:
                        digest.update(f.encode() + fh.read())
        _CODE_KEY = digest.hexdigest()[:16]
    return _CODE_KEY


_CODE_KEY: str | None = None


def saved_result_path(spark: SparkSession, kind: str, data_dir: str, tables: tuple[str, ...], *params) -> str:
    """Where a saved model or table of ``kind`` for this input and these settings lives."""
    key = input_fingerprint(spark, data_dir, tables, code_fingerprint(), *params)
    return f"{results_root(spark)}/{kind}-{key}"
