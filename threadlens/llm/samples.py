"""Bounded samples of labelled rows for fitting small models, and results beside extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def remainder(column: str, divisor: int) -> Column:
    """crc32 of the value as text modulo ``divisor``; NULL counts as an empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def bounded_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``label`` at most, chosen by a hash of ``key``.

    Rows without a label are left out.  Only the label column is read to count.
    """
    rows = rows.where(F.col(label).isNotNull())
    shares = {r[label]: most / r["count"] for r in rows.groupBy(label).count().collect()}
    if all(share >= 1 for share in shares.values()):
        return rows
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(label)]
    return rows.where(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(7)), F.lit(1_000_003)) < share * 1_000_003)


def with_results(docs: DataFrame, results: str) -> tuple[list[str], T.StructType]:
    """The columns of ``docs`` to keep and the schema with ``results`` behind them.

    A column of ``docs`` that has the name of a result gives way to it.
    """
    added = T._parse_datatype_string(results)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    return [f.name for f in kept], T.StructType(kept + list(added))
