"""Approximate nearest neighbours by learned partitions.

A bounded sample of vectors is linked into a neighbour graph, and the graph is cut into
partitions of equal size that keep neighbours together.  A small softmax classifier learns
which partition a vector belongs to and then places every vector of the table.  A query is
compared, exactly and in double precision, with all vectors of the few partitions that the
classifier finds most probable for it.

Equal vectors are one point of the index with the smallest of their ids, as many as a query
can ever return.  Vectors that are NULL, zero, of another length than most, or hold a NULL or
non-finite component take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.session import cut_lineage, ship_package
from threadlens.sources.tables import read_table

# Most vectors that partitions are learnt from, and links of each in the neighbour graph.
SAMPLE, LINKS = 8_000, 10
# Vectors per partition aimed at, the most partitions, and the share of them a query visits.
SIZE, MOST, PROBES = 3_000, 64, 0.75
GROUP = 50_000


def neighbour_graph(x: np.ndarray, links: int = LINKS, block: int = 1024) -> np.ndarray:
    """The nearest rows of every row by cosine, itself left out; ``x`` has unit rows."""
    near = np.zeros((len(x), min(links, len(x) - 1)), np.int64)
    for a in range(0, len(x), block):
        likeness = x[a:a + block] @ x.T
        likeness[np.arange(len(likeness)), np.arange(a, a + len(likeness))] = -np.inf
        near[a:a + block] = np.argpartition(-likeness, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
    return near


def balanced_partitions(x: np.ndarray, near: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """A partition number per row: equal halves, again and again, then moves that cut fewer links.

    A row prefers the partition of most of its neighbours; it may move while that partition
    has room for it (5 % above the mean).
    """
    label = np.zeros(len(x), np.int64)
    parts = [np.arange(len(x))]
    while len(parts) < count:
        rows = parts.pop(int(np.argmax([len(p) for p in parts])))
        centred = x[rows] - x[rows].mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ axis, kind="stable")]
        parts += [order[:len(order) // 2], order[len(order) // 2:]]
    for k, rows in enumerate(parts):
        label[rows] = k
    room = int(np.ceil(1.05 * len(x) / count))
    sizes = np.bincount(label, minlength=count)
    for _ in range(rounds):
        votes = np.zeros((len(x), count), np.int16)
        np.add.at(votes, (np.repeat(np.arange(len(x)), near.shape[1]), label[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(label, near.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), label]
        moved = 0
        for row in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[best[row]] < room:
                sizes[label[row]] -= 1
                sizes[best[row]] += 1
                label[row] = best[row]
                moved += 1
        if not moved:
            break
    return label


def fit_router(x: np.ndarray, label: np.ndarray, count: int, steps: int = 300) -> np.ndarray:
    """Weights (features and a constant by partitions) of a softmax classifier, by Adam steps."""
    x1 = np.c_[x, np.ones(len(x))]
    w = np.zeros((x1.shape[1], count))
    first, second = np.zeros_like(w), np.zeros_like(w)
    rows = np.arange(len(x))
    for t in range(1, steps + 1):
        z = x1 @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[rows, label] -= 1
        g = x1.T @ p / len(x) + 1e-5 * w
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        w -= 0.3 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-9)
    return w


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 5, probes: float = PROBES) -> DataFrame:
    """The ``k`` nearest other rows of each row of ``vectors`` for which ``queries`` holds.

    ``vectors`` has an integer ``vec_id`` and ``embedding``; ``queries`` is a condition on
    ``vec_id``.  Returns ``query_id``, ``rank``, ``vec_id`` and the cosine as ``score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    valid = vectors.where("vec_id is not null and embedding is not null and exists(embedding, v -> v != 0) and "
                          "forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))")
    width = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return spark.createDataFrame([], schema)
    valid = valid.where(F.size("embedding") == width["n"]).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    # The k + 1 smallest ids of every distinct vector; each task sends no more than that.
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = cut_lineage(valid.withColumn("order", order).where(F.col("order") <= k + 1)
                         .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    total = points.count()
    share = min(1.0, SAMPLE / total)
    sample = points.where(F.pmod(F.xxhash64(F.col("ids")[0], F.lit(5)), F.lit(1_000_003)) <= share * 1_000_003)
    x = _unit(_matrix(sample.select("embedding").toArrow()["embedding"].combine_chunks())) if total else None
    count = int(max(1, min(MOST, total // SIZE, len(x) // 20)))
    router = (fit_router(x, balanced_partitions(x, neighbour_graph(x), count), count)
              if count > 1 else np.zeros((width["n"] + 1, 1)))

    def place(most: int):
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                x = _unit(_matrix(batch["embedding"]))
                best = np.argsort(-(np.c_[x, np.ones(len(x))] @ router), axis=1, kind="stable")[:, :most]
                rows = pa.array(np.repeat(np.arange(len(x)), best.shape[1]))
                yield pa.RecordBatch.from_arrays([c.take(rows) for c in batch.columns] + [pa.array(best.ravel().astype(np.int32))],
                                                 names=[*batch.schema.names, "partition"])
        return route

    asked = valid.where(queries).groupBy("embedding").agg(F.min("vec_id").alias("point"))
    # A task compares at most about GROUP vectors with as many queries.
    visited = int(np.ceil(probes * count))
    shards, lots = total // (count * GROUP) + 1, total // (64 * GROUP) + 1
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = (points.mapInArrow(place(1), "embedding array<double>, ids array<long>, partition int")
             .withColumn("shard", deal(F.col("ids")[0], shards)).withColumn("lot", every(lots)))
    visits = (asked.mapInArrow(place(visited), "embedding array<double>, point long, partition int")
              .withColumn("lot", deal("point", lots)).withColumn("shard", every(shards)))

    def compare(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            q, c = np.stack(left["embedding"]), np.stack(right["embedding"])
            most = min(k + 1, len(c))
            for a in range(0, len(q), 256):
                likeness = _unit(q[a:a + 256]) @ _unit(c).T
                # All that may tie with the last place, to be ordered exactly afterwards.
                last = -np.partition(-likeness, most - 1, axis=1)[:, most - 1:most]
                row, col = np.nonzero(likeness >= last - 1e-12)
                u, v = q[a + row], c[col]
                exact = (u * v).sum(axis=1) / (np.sqrt((u * u).sum(axis=1)) * np.sqrt((v * v).sum(axis=1)))
                found.append(pd.DataFrame({"point": left["point"].to_numpy()[a + row], "score": exact,
                                           "ids": right["ids"].to_numpy()[col]}))
        return pd.concat(found) if found else pd.DataFrame({"point": [], "score": [], "ids": []})

    near = visits.groupBy("partition", "shard", "lot").cogroup(index.groupBy("partition", "shard", "lot")).applyInPandas(
        compare, "point long, score double, ids array<long>")
    best = near.select("point", F.explode("ids").alias("vec_id"), "score")
    by_score = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    best = best.groupBy("point").agg(F.slice(by_score, 1, k + 1).alias("near"))
    rows = valid.where(queries).join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "point")
    own = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (rows.join(best, "point").select("query_id", F.posexplode(own).alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", (-F.col("n.far")).alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, against all others."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "vec_id % 50 = 0")
