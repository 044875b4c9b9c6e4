"""Values gathered along reply chains, and running totals that no single task computes alone."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.trees import tree_metrics
from threadlens.session import cut_lineage


def plus(own: Column, farther: Column) -> Column:
    return own + farther


def farthest(own: Column, farther: Column) -> Column:
    return farther


def values_above(rows: DataFrame, combine: dict[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """Combines the values of all rows that stand above each row.

    ``rows`` has ``name``, ``above`` (the name of the row above or NULL) and the columns of
    ``combine``, whose functions join a nearer part of the chain with a farther one.  The result
    has these columns for every ``name``, NULL where nothing stands above.  An ``above`` that is
    no row counts as nothing.

    Only rows with others beneath them take part in the pointer doubling: in each round a row
    takes over what the row at the end of its part has gathered, so chains of hundreds need
    about ten rounds.  Longer cycles than a row above itself raise.
    """
    values = list(combine)
    holders = rows.select(F.col("above").alias("name")).where("name is not null").distinct()
    state = cut_lineage(rows.join(holders, "name", "left_semi")
                        .select("name", F.when(F.col("above") != F.col("name"), F.col("above")).alias("above"), *values))
    far = [F.col(c).alias(f"far_{c}") for c in ("name", "above", *values)]
    rounds = math.ceil(math.log2(max(2, state.count()))) + 2
    while state.where("above is not null").limit(1).count():
        if not rounds:
            raise ValueError("reply links form a cycle")
        rounds -= 1
        moving = state.where("above is not null").join(state.select(far), F.col("above") == F.col("far_name"), "left")
        met = F.col("far_name").isNotNull()
        moved = moving.select("name", F.col("far_above").alias("above"), *(
            F.when(met, how(F.col(c), F.col(f"far_{c}"))).otherwise(F.col(c)).alias(c) for c, how in combine.items()))
        state = cut_lineage(moved.unionByName(state.where("above is null")))
    # Rows without one above are spread by their own name and match nothing.
    linked = F.col("above").isNotNull() & (F.col("above") != F.col("name"))
    return (rows.select("name", "above")
            .join(state.select(far), (F.coalesce("above", "name") == F.col("far_name")) & linked, "left")
            .select("name", *(F.col(f"far_{c}").alias(c) for c in values)))


def totals_before(rows: DataFrame, group: str, steps: list[str], **measures: Callable[[str], Column]) -> DataFrame:
    """Per ``group`` and ``steps``: sums and maxima over the group's rows that come before.

    ``steps`` are two or more columns that order a group, from coarse to fine, without NULLs;
    ``measures`` names columns with ``F.sum`` or ``F.max``.  A group may hold most of the rows:
    each window orders only the distinct values of one step within the coarser ones.
    """
    finest = rows.where(F.col(group).isNotNull()).groupBy(group, *steps).agg(
        *(how(c).alias(c) for c, how in measures.items()))
    out = finest.select(group, *steps)
    for depth, step in enumerate(steps, 1):
        keys = [group, *steps[:depth]]
        level = finest if depth == len(steps) else finest.groupBy(keys).agg(
            *(how(c).alias(c) for c, how in measures.items()))
        earlier = Window.partitionBy(keys[:-1]).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
        out = out.join(level.select(*keys, *(how(c).over(earlier).alias(f"{c}_{depth}") for c, how in measures.items())),
                       keys)
    parts = {c: [F.col(f"{c}_{depth}") for depth in range(1, len(steps) + 1)] for c in measures}
    return out.select(group, *steps, *(
        (F.greatest(*parts[c]) if how is F.max else sum(F.coalesce(p, F.lit(0)) for p in parts[c])).alias(c)
        for c, how in measures.items()))


def chain_scores(comments: DataFrame) -> DataFrame:
    """How the comments above each comment scored: count, scored ones, best, mean and topmost score."""
    ups = F.col("ups")
    reply = F.col("parent_id") != F.col("link_id")
    rows = comments.select("name", F.when(reply, F.col("parent_id")).alias("above"), F.lit(1).cast("long").alias("n"),
                           ups.isNotNull().cast("long").alias("scored"), ups.alias("best"),
                           F.coalesce(ups, F.lit(0)).alias("total"), ups.alias("top"))
    found = values_above(rows, {"n": plus, "scored": plus, "best": F.greatest, "total": plus, "top": farthest})
    return found.select(
        "name", F.coalesce("n", F.lit(0)).alias("above"), F.coalesce("scored", F.lit(0)).alias("scored_above"),
        F.col("best").alias("max_ups_above"),
        F.when(F.col("scored") > 0, F.col("total") / F.col("scored")).alias("mean_ups_above"),
        F.col("top").alias("top_ups"))


def reading_order(comments: DataFrame) -> DataFrame:
    """Position and level of every comment when its thread is read from top to bottom.

    Replies follow the comment they answer, the best-scored first, then the oldest.  A comment
    stands one place behind the comment it answers, plus the places that better siblings and
    everything under them take.
    """
    parents = comments.select(F.col("name").alias("above"), F.col("link_id").alias("above_link"))
    reply = (F.col("parent_id") != F.col("link_id")) & (F.col("parent_id") != F.col("name"))
    linked = comments.join(parents, (F.when(reply, F.col("parent_id")).otherwise(F.col("name")) == F.col("above"))
                           & (F.col("link_id") == F.col("above_link")) & reply, "left").drop("above_link")
    linked = cut_lineage(linked.select("name", "link_id", "above", F.coalesce("above", "link_id").alias("parent_id"),
                                       F.coalesce(-F.col("ups"), F.lit(2**63 - 1)).alias("by_score"),
                                       F.floor(F.col("created_utc") / 86400).alias("by_day"), "created_utc"))
    places = tree_metrics(linked).where("is_comment").select(F.col("node").alias("name"),
                                                             (F.col("n_ancestors") + 1).alias("places"))
    sized = linked.join(places, "name")
    before = totals_before(sized, "parent_id", ["by_score", "by_day", "created_utc", "name"], places=F.sum)
    own = linked.select("name", "above").join(before.select("name", (F.col("places") + 1).alias("position")), "name")
    own = cut_lineage(own.withColumn("level", F.lit(1).cast("long")))
    above = values_above(own, {"position": plus, "level": plus})
    return own.select("name", F.col("position").alias("own")).join(above, "name").select(
        "name", (F.col("own") + F.coalesce("position", F.lit(0))).alias("position"),
        F.coalesce("level", F.lit(0)).alias("level"))


def features_at_posting(comments: DataFrame) -> DataFrame:
    """What author, thread and siblings had done before the second in which each comment was posted."""
    time = ["day", "created_utc"]
    one = F.lit(1).cast("long")
    rows = comments.select("name", "author", "link_id", "parent_id", "created_utc", "ups", one.alias("n"),
                           F.floor(F.col("created_utc") / 86400).alias("day"), F.col("created_utc").alias("latest"))
    by_author = totals_before(rows.withColumn("scored", F.col("ups").isNotNull().cast("long")), "author", time,
                              n=F.sum, ups=F.sum, scored=F.sum, latest=F.max)
    # The first comment of each author in a thread counts the author.
    first = (rows.where("author is not null").groupBy("link_id", "author").agg(F.min("created_utc").alias("created_utc"))
             .select("link_id", F.floor(F.col("created_utc") / 86400).alias("day"), "created_utc",
                     F.lit(0).cast("long").alias("n"), one.alias("authors"), F.lit(None).cast("long").alias("latest")))
    in_thread = rows.select("link_id", *time, "n", F.lit(0).cast("long").alias("authors"), "latest").unionByName(first)
    by_thread = totals_before(in_thread, "link_id", time, n=F.sum, authors=F.sum, latest=F.max)
    by_parent = totals_before(rows, "parent_id", time, n=F.sum)
    pause = lambda latest: F.col("created_utc") - F.col(latest)
    return (rows.select("name", "author", "link_id", "parent_id", "created_utc")
            .join(by_author.select("author", "created_utc", F.col("n").alias("author_comments"), F.when(
                F.col("scored") > 0, F.col("ups") / F.col("scored")).alias("author_mean_ups"),
                F.col("latest").alias("author_latest")), ["author", "created_utc"], "left")
            .join(by_thread.select("link_id", "created_utc", F.col("n").alias("thread_comments"),
                                   F.col("authors").alias("thread_authors"), F.col("latest").alias("thread_latest")),
                  ["link_id", "created_utc"])
            .join(by_parent.select("parent_id", "created_utc", F.col("n").alias("siblings")), ["parent_id", "created_utc"])
            .select("name", "author_comments", "author_mean_ups", pause("author_latest").alias("author_pause"),
                    "thread_comments", "thread_authors", pause("thread_latest").alias("thread_pause"), "siblings"))
