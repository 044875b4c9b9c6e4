"""Saved sentence vectors: validation, quarantine, resumable encoding.

A vector is valid when it is not NULL, has exactly ``dim`` elements and every element is
finite.  Invalid rows and rows naming no comment go to a quarantine with the first reason
that applies.  Encoding appends new vectors in a fresh batch folder of the vector table,
so an interrupted run resumes with only what is still pending and nothing is encoded twice.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions.text import blank_deleted
from threadlens.session import ship_package

DIM = 24
ENCODE_BATCH = 80
QUARANTINE_REASONS = ["null", "length", "non_finite", "unknown_name"]


def finite_elements(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    ok = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(ok, F.lit(False))


def vector_problem(col: str = "embedding", dim: int = DIM) -> Column:
    """The first defect of a vector ('null', 'length', 'non_finite'), NULL when valid."""
    c = F.col(col)
    return (F.when(c.isNull(), F.lit("null"))
             .when(F.size(c) != dim, F.lit("length"))
             .when(~finite_elements(c), F.lit("non_finite")))


def is_valid_vector(col: str = "embedding", dim: int = DIM) -> Column:
    return vector_problem(col, dim).isNull()


def classify_vectors(vectors: DataFrame, names: DataFrame, dim: int = DIM) -> DataFrame:
    """Distinct vector rows with ``problem``: a defect, 'unknown_name', or NULL for a clean row.

    ``names`` has one column ``name`` of distinct comment names.
    """
    known = names.select(F.col("name").alias("_known")).distinct()
    rows = vectors.select("name", "embedding").distinct()
    joined = rows.join(known, rows["name"] == known["_known"], "left")
    problem = F.coalesce(vector_problem("embedding", dim),
                         F.when(F.col("_known").isNull(), F.lit("unknown_name")))
    return joined.withColumn("problem", problem).drop("_known")


def clean_vectors(vectors: DataFrame, names: DataFrame, dim: int = DIM) -> DataFrame:
    """One valid vector per comment name (rows of one name are copies; the smallest wins otherwise)."""
    ok = classify_vectors(vectors, names, dim).where(F.col("problem").isNull())
    return (ok.groupBy("name").agg(F.min("embedding").alias("embedding")))


def pending_texts(comments: DataFrame, vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """``name``, ``text`` (blanked body), ``reason`` ('absent' or 'invalid') of comments lacking a valid vector."""
    status = (vectors.groupBy("name")
              .agg(F.max(is_valid_vector("embedding", dim).cast("int")).alias("_valid")))
    joined = comments.select("name", blank_deleted("body").alias("text")).join(status, "name", "left")
    return (joined.where(F.coalesce(F.col("_valid"), F.lit(0)) == 0)
            .select("name", "text",
                    F.when(F.col("_valid").isNull(), F.lit("absent")).otherwise(F.lit("invalid")).alias("reason")))


def hashing_encoder(dim: int = DIM) -> Callable[[np.ndarray], np.ndarray]:
    """A deterministic offline encoder: signed feature hashing of lower-cased words, L2-normalised.

    Stands in for a sentence-transformer where no model is available; any callable that
    maps an array of texts to an (n, dim) array can replace it.
    """
    def encode(texts: np.ndarray) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float64)
        for i, t in enumerate(texts):
            for w in str(t).lower().split():
                h = zlib.crc32(w.encode("utf-8"))
                out[i, h % dim] += 1.0 if (h >> 16) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return (out / np.where(norms > 0, norms, 1.0)).astype(np.float32)
    return encode


def encode_texts(pending: DataFrame, make_encoder: Callable[[], Callable] | None = None,
                 dim: int = DIM, batch_size: int = ENCODE_BATCH) -> DataFrame:
    """``name``, ``embedding`` for each pending text, encoded on executors in Arrow batches."""
    ship_package(pending.sparkSession)
    factory = make_encoder or (lambda: hashing_encoder(dim))

    def encode_batches(batches):
        encoder = factory()
        for pdf in batches:
            texts = pdf["text"].fillna("").to_numpy()
            parts = [encoder(texts[i:i + batch_size]) for i in range(0, len(texts), batch_size)]
            matrix = np.vstack(parts) if parts else np.zeros((0, dim), dtype=np.float32)
            yield pd.DataFrame({"name": pdf["name"].to_numpy(),
                                "embedding": [row.astype(np.float32) for row in matrix]})

    schema = T.StructType([T.StructField("name", T.StringType()),
                           T.StructField("embedding", T.ArrayType(T.FloatType()))])
    return pending.select("name", "text").mapInPandas(encode_batches, schema)


def append_vectors(new_vectors: DataFrame, vector_dir: str) -> str:
    """Write ``new_vectors`` as a new batch folder of the vector table; returns that folder."""
    path = f"{vector_dir.rstrip('/')}/batch={uuid.uuid4().hex}"
    new_vectors.write.mode("errorifexists").parquet(path)
    return path
