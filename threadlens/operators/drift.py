"""How far the distributions of many columns differ between two sets of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.session import cut_lineage


def distribution_gaps(df: DataFrame, columns: list[str], first: Column) -> DataFrame:
    """Per column: missing values, means and the largest gap between the shares of values up to any point.

    ``first`` tells the rows of the first set from those of the second.  All columns are
    counted by value in one pass.  The counts are then sorted by ranges, summed within each
    range and shifted by the ranges before it, so no task holds all values of a column.  A set
    without values has no mean and no gap.
    """
    stacked = df.select(first.alias("_first"), F.inline(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns))))
    n = {"n1": F.count_if(F.col("_first")), "n2": F.count_if(~F.col("_first"))}
    counts = cut_lineage(stacked.groupBy("feature", "value").agg(*(c.alias(k) for k, c in n.items()))
                         .repartitionByRange("feature", "value"))
    counts = counts.withColumn("_part", F.spark_partition_id())

    valued = counts.where(F.col("value").isNotNull())
    before = Window.partitionBy("feature").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    parts = valued.groupBy("feature", "_part").agg(F.sum("n1").alias("s1"), F.sum("n2").alias("s2"))
    parts = parts.select("feature", "_part", *(f(F.sum(f"s{k}").over(w)).alias(f"{name}{k}") for k in (1, 2)
                                               for f, w, name in ((lambda c: F.coalesce(c, F.lit(0)), before, "b"),
                                                                  (lambda c: c, whole, "t"))))
    inside = Window.partitionBy("feature", "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = valued.withColumns({f"c{k}": F.sum(f"n{k}").over(inside) for k in (1, 2)}).join(parts, ["feature", "_part"])
    share = [F.try_divide(F.col(f"b{k}") + F.col(f"c{k}"), F.col(f"t{k}")) for k in (1, 2)]
    gaps = running.groupBy("feature").agg(F.max(F.abs(share[0] - share[1])).alias("gap"))
    sums = counts.groupBy("feature").agg(
        *(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(f"n{k}"))), F.lit(0)).alias(f"missing{k}") for k in (1, 2)),
        *(F.try_divide(F.sum(F.col("value") * F.col(f"n{k}")), F.sum(F.when(F.col("value").isNotNull(), F.col(f"n{k}"))))
          .alias(f"mean{k}") for k in (1, 2)))
    return sums.join(gaps, "feature", "left")
