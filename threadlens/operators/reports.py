"""Monitoring and analysis reports over the reduced comments.

Per-group statistics avoid collecting whole groups: exact quantiles come from a
per-(group, value) histogram, whose size is bounded by the number of distinct values
rather than rows; top-k uses a row-number filter, which Spark runs as a partial
per-partition limit before the shuffle; approximate distinct counts and quantiles use
fixed-size sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.joins import lookup_join


def value_histogram(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows per (group, non-NULL value) as ``_n``, with the running count ``_cum`` in value
    order and the group total ``_total``.  Its size is the number of distinct values per
    group, not the number of rows."""
    hist = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*group).orderBy(value)
    return (hist.withColumn("_cum", F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_total", F.sum("_n").over(Window.partitionBy(*group))))


def nearest_rank(value: str, p: float) -> F.Column:
    """Aggregate over a ``value_histogram``: the value at 1-based position ceil(p * n)."""
    return F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(p)), F.col(value)))


def nearest_rank_quantiles(df: DataFrame, group: list[str], value: str,
                           probabilities: dict[str, float]) -> DataFrame:
    """Exact nearest-rank quantiles per group, computed over the value histogram."""
    picks = [nearest_rank(value, p).alias(name) for name, p in probabilities.items()]
    return value_histogram(df, group, value).groupBy(*group).agg(*picks)


def top_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def pearson(x: str, y: str) -> F.Column:
    """Pearson correlation, NULL for fewer than two pairs or a constant side."""
    n = F.count(F.lit(1))
    vx, vy = F.var_pop(x), F.var_pop(y)
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(vx * vy))
    return F.when((n >= 2) & (vx > 0) & (vy > 0), r)


def attach_group_min(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the smallest ``value`` of the row's group, by aggregate and lookup join."""
    mins = df.groupBy(F.col(group).alias(f"_{out}_key")).agg(F.min(value).alias(out))
    return lookup_join(df, mins, group, f"_{out}_key").drop(f"_{out}_key")
