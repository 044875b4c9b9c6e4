"""Joins that stay balanced when one key holds a large share of the rows.

Comment data has hot keys: the ``[deleted]`` author, a few huge threads, a post with
thousands of top-level replies.  A plain shuffle join sends every row of a hot key to
one task.  ``lookup_join`` attaches to each row the single matching row of a table that
holds at most one row per key.  Keys known (or, on request, detected) to be hot are
salted: their rows get one of ``salts`` random salts and their table rows are replicated
once per salt, so a hot key spreads over ``salts`` tasks while the input is read once.
Other keys keep salt 0.  Skew on keys nobody named is left to adaptive execution, which
splits oversized join partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per key above which a detected key counts as hot, the most hot keys salted, and the
# number of salts per hot key.  ``threadlens.skew.hotKeyRows`` overrides the first.
DEFAULT_HOT_KEY_ROWS = 2_000_000
MAX_HOT_KEYS = 10_000
DEFAULT_SALTS = 32


def hot_key_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("threadlens.skew.hotKeyRows", str(DEFAULT_HOT_KEY_ROWS)))


def detect_hot_keys(rows: DataFrame, key: str | Column, threshold: int | None = None,
                    max_keys: int = MAX_HOT_KEYS) -> list:
    """Keys holding at least ``threshold`` rows, largest first, at most ``max_keys``.

    The count is a map-side-combined aggregation of one column, and at most
    ``max_keys`` values reach the driver.
    """
    threshold = threshold if threshold is not None else hot_key_rows(rows)
    key_col = F.col(key) if isinstance(key, str) else key
    found = (rows.select(key_col.alias("_k")).where(F.col("_k").isNotNull())
             .groupBy("_k").count()
             .where(F.col("count") >= threshold)
             .orderBy(F.col("count").desc(), F.col("_k"))
             .limit(max_keys)
             .collect())
    return [r["_k"] for r in found]


def lookup_join(rows: DataFrame, table: DataFrame, rows_key: str | Column, table_key: str,
                how: str = "left", hot_keys: list | None = None, detect_hot: bool = False,
                extra_condition: Column | None = None, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``rows`` to ``table`` (unique on ``table_key``) on ``rows_key == table_key``.

    ``how`` is ``left`` or ``inner``.  ``table``'s columns must not clash with ``rows``'.
    ``hot_keys`` lists keys to salt; ``detect_hot`` adds keys whose row count passes the
    session threshold (one extra aggregation over the key column).  ``extra_condition``
    further restricts matches.
    """
    key_col = F.col(rows_key) if isinstance(rows_key, str) else rows_key
    keys = list(hot_keys or [])
    if detect_hot:
        keys += [k for k in detect_hot_keys(rows, key_col) if k not in keys]
    if not keys:
        cond = key_col == table[table_key]
        return rows.join(table, cond if extra_condition is None else cond & extra_condition, how)
    salted_rows = rows.withColumn(
        "_salt", F.when(key_col.isin(keys), F.floor(F.rand(17) * salts)).otherwise(F.lit(0)).cast("int"))
    spread = F.when(F.col(table_key).isin(keys), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_table = table.withColumn("_t_salt", F.explode(spread))
    cond = (key_col == salted_table[table_key]) & (salted_rows["_salt"] == salted_table["_t_salt"])
    if extra_condition is not None:
        cond = cond & extra_condition
    return salted_rows.join(salted_table, cond, how).drop("_salt", "_t_salt")


# Largest word list or lookup table that is shipped to every task.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(table)`` when it has at most ``max_rows`` rows, else ``table`` (shuffle join)."""
    rows = table.limit(max_rows + 1).count()
    return F.broadcast(table) if rows <= max_rows else table
