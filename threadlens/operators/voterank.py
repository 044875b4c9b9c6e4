"""Directed VoteRank (Zhang et al., 2016) over an edge table, exact and batched.

Every node starts with voting ability 1.  In each round a node's score is the summed
ability of the nodes it points to; the best unelected node (ties to the smaller name) is
elected, its ability drops to 0 and each node it points to loses V/E (the inverse mean
out-degree), not below 0.  Scaling abilities by E keeps all arithmetic in integers:
ability = max(E - V * k, 0) where k counts elected nodes pointing at the node.

One Spark job per election would be slow, so each Spark round scores every node, takes
the best ``candidates`` nodes and the edges among what they touch, and elects on the driver
for as long as the leader provably beats every node outside the batch: scores only fall,
so an outside node never exceeds its score at the start of the round.  What reaches the
driver is bounded: its size is counted on Spark first, and the batch halves while it would
exceed ``max_entries`` (down to one candidate, which is always exact).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.session import cut_lineage

ELECTED_SCHEMA = T.StructType([T.StructField("author", T.StringType()),
                               T.StructField("elected", T.IntegerType())])


def _abilities(edges: DataFrame, elected: list[str], v: int, e: int) -> DataFrame:
    """``node``, ``ability`` (scaled by E) for every edge target."""
    targets = edges.select(F.col("dst").alias("node")).distinct()
    if not elected:
        return targets.withColumn("ability", F.lit(e).cast("bigint"))
    hits = (edges.where(F.col("src").isin(elected)).groupBy(F.col("dst").alias("node"))
            .agg(F.count(F.lit(1)).alias("k")))
    return (targets.join(hits, "node", "left")
            .select("node", F.when(F.col("node").isin(elected), F.lit(0))
                    .otherwise(F.greatest(F.lit(e) - F.lit(v) * F.coalesce("k", F.lit(0)), F.lit(0)))
                    .cast("bigint").alias("ability")))


def voterank(edges: DataFrame, number: int = 1000, candidates: int = 512,
             max_entries: int = 2_000_000) -> list[str]:
    """Elected node names in election order, at most ``number``.

    ``edges`` has columns ``src`` and ``dst``; repeated pairs count once.
    """
    edges = cut_lineage(edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL").distinct())
    e = edges.count()
    if e == 0:
        return []
    v = edges.select(F.col("src").alias("n")).union(edges.select("dst")).distinct().count()
    limit = min(number, v)
    elected: list[str] = []
    batch = candidates
    while len(elected) < limit:
        ability = _abilities(edges, elected, v, e)
        scores = (edges.join(ability, edges["dst"] == ability["node"])
                  .groupBy("src").agg(F.sum("ability").alias("score")))
        if elected:
            scores = scores.where(~F.col("src").isin(elected))
        top = (scores.where(F.col("score") > 0).orderBy(F.col("score").desc(), F.col("src"))
               .limit(batch + 1).collect())
        if not top:
            break
        cands = [r["src"] for r in top[:batch]]
        outside = (top[batch]["score"], top[batch]["src"]) if len(top) > batch else (0, None)
        shared = (edges.where(F.col("src").isin(cands))
                  .groupBy(F.col("dst").alias("node"))
                  .agg(F.collect_list("src").alias("srcs"))
                  .where((F.size("srcs") >= 2) | F.col("node").isin(cands))
                  .join(ability, "node"))
        size = shared.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("srcs")).alias("entries")).first()
        if (size["rows"] + (size["entries"] or 0)) > max_entries and batch > 1:
            batch = max(1, batch // 2)
            continue
        rows = shared.collect()
        new, finished = _elect_batch(top[:batch], rows, outside, v, limit - len(elected))
        elected.extend(new)
        if finished:
            break
    return elected


def _elect_batch(top, rows, outside, v: int, room: int):
    """Elect on the driver while the leader beats the best score outside the batch."""
    score = {r["src"]: r["score"] for r in top}
    ability = {r["node"]: r["ability"] for r in rows}
    pointers = {r["node"]: list(r["srcs"]) for r in rows}
    out_edges: dict[str, list[str]] = {}
    for node, srcs in pointers.items():
        for s in srcs:
            out_edges.setdefault(s, []).append(node)
    out_score, out_name = outside
    new: list[str] = []
    while len(new) < room and score:
        best = min(score, key=lambda c: (-score[c], c))
        best_score = score[best]
        if best_score <= 0 and out_score <= 0:
            return new, True
        beats = best_score > out_score or (best_score == out_score and out_name is not None and best < out_name)
        if not beats:
            return new, False
        new.append(best)
        del score[best]
        if best in ability:
            lost = ability[best]
            ability[best] = 0
            for c in pointers[best]:
                if c in score:
                    score[c] -= lost
        for n in out_edges.get(best, []):
            old = ability[n]
            ability[n] = max(old - v, 0)
            for c in pointers[n]:
                if c in score:
                    score[c] -= old - ability[n]
    return new, False


def elected_frame(spark: SparkSession, elected: list[str]) -> DataFrame:
    """The elected nodes with their 1-based election round."""
    return spark.createDataFrame([(a, i + 1) for i, a in enumerate(elected)], ELECTED_SCHEMA)
