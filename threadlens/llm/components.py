"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows.  Both are a combinable minimum and a join, so a node with very many
    links is no burden, and the number of rounds grows with the logarithm of the longest path.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u != v").distinct())
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            low.where("m < u").select("u", F.col("m").alias("v"))).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = cut_lineage(edges.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .union(low.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
