"""Comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise_rows(rows, columns):
    """Rows as sorted tuples with doubles rounded, for order-free comparison."""
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def duckdb_rows(data_dir, sql, tables=("comments",)):
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def assert_matches_sql(df, data_dir, sql, tables=("comments",)):
    expected, cols = duckdb_rows(data_dir, sql, tables)
    assert set(cols) == set(df.columns), (cols, df.columns)
    got = [r.asDict() for r in df.collect()]
    assert len(got) == len(expected)
    assert normalise_rows(got, cols) == normalise_rows(expected, cols)
