"""Replies to oneself and reply chains that alternate between two authors.

A comment that answers another author is an exchange.  It continues the exchange of its
parent when it answers someone who had answered its own author.  These links form trees whose
paths from a leaf to the top are the alternating chains, so the tree metrics give the length
of every chain in a number of rounds that grows with the logarithm of the longest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.graph import real_authors
from threadlens.operators.joins import lookup_join
from threadlens.operators.trees import tree_metrics
from threadlens.session import cut_lineage


def author_loops(comments: DataFrame) -> DataFrame:
    """``author``, ``self_replies``, ``chains`` and ``longest_chain`` of every real author.

    A chain has three comments or more, written in turn by two authors, and cannot be extended
    at either end.  Chains that branch off a common beginning count each for itself.
    """
    kept = real_authors(comments).select("name", "parent_id", "link_id", "author")
    replies = kept.where(F.col("parent_id") != F.col("link_id")).drop("link_id")
    answered = lookup_join(replies, kept.select(F.col("name").alias("_name"), F.col("author").alias("partner")),
                           "parent_id", "_name").where(F.col("_name").isNotNull()).drop("_name")
    answered = cut_lineage(answered)
    exchanges = answered.where(F.col("author") != F.col("partner"))
    above = exchanges.select(F.col("name").alias("_name"), F.col("partner").alias("_before"))
    linked = lookup_join(exchanges, above, "parent_id", "_name")
    linked = cut_lineage(linked.select("name", "author", "partner", F.when(
        F.col("_before") == F.col("author"), F.col("parent_id")).otherwise(F.col("name")).alias("parent_id")))
    ends = tree_metrics(linked.withColumn("link_id", F.lit(""))).where("n_ancestors = 0 AND n_descendants > 0")
    chains = linked.join(ends.select(F.col("node").alias("name"), (F.col("n_descendants") + 2).alias("length")), "name")

    none = F.lit(None).cast("bigint")
    parts = (kept.select("author", F.lit(0).cast("bigint").alias("own"), none.alias("length"))
             .unionAll(answered.where(F.col("author") == F.col("partner")).select("author", F.lit(1), none))
             .unionAll(chains.select(F.explode(F.array("author", "partner")), F.lit(0), "length")))
    return parts.groupBy("author").agg(F.sum("own").alias("self_replies"), F.count("length").alias("chains"),
                                       F.coalesce(F.max("length"), F.lit(0)).alias("longest_chain"))
