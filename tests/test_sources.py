"""CSV export loading: exact round trip, and lines that fail the schema go to quarantine."""

from __future__ import annotations

import os
import tempfile

from threadlens.sources.csv_comments import load_comments, write_comments_csv
from threadlens.sources.tables import read_comments

HEADER = "name,id,link_id,parent_id,subreddit,subreddit_id,author,created_utc,ups,body\n"


def test_round_trip_keeps_every_field(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="csv-")
    source = read_comments(spark, odd_dir)
    write_comments_csv(source, f"{work}/export")
    loaded = load_comments(spark, f"{work}/export", f"{work}/out")
    assert loaded.exceptAll(source).count() == 0 and source.exceptAll(loaded).count() == 0
    assert spark.read.parquet(f"{work}/out/quarantine").count() == 0


def test_bad_lines_are_quarantined(spark):
    work = tempfile.mkdtemp(prefix="csv-bad-")
    os.makedirs(f"{work}/export")
    # Made-up export lines: a good row, a row whose time is not a number, a quoted body with a
    # newline, an empty body ('') and a missing body (NULL).
    lines = [
        't1_a,a,t3_x,t3_x,f,t5_f,u1,1551398400,3,"hello, ""world"""\n',
        't1_b,b,t3_x,t1_a,f,t5_f,u2,not-a-time,1,broken\n',
        't1_c,c,t3_x,t1_a,f,t5_f,u3,1551398500,,"two\nlines"\n',
        't1_d,d,t3_x,t1_a,f,t5_f,u4,1551398600,0,""\n',
        't1_e,e,t3_x,t1_a,f,t5_f,,1551398700,-2,\n',
    ]
    with open(f"{work}/export/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(lines))
    rows = {r["name"]: r for r in load_comments(spark, f"{work}/export", f"{work}/out").collect()}
    assert set(rows) == {"t1_a", "t1_c", "t1_d", "t1_e"}
    assert rows["t1_a"]["body"] == 'hello, "world"'
    assert rows["t1_c"]["body"] == "two\nlines" and rows["t1_c"]["ups"] is None
    assert rows["t1_d"]["body"] == "" and rows["t1_e"]["body"] is None and rows["t1_e"]["author"] is None
    bad = [r["raw_line"] for r in spark.read.parquet(f"{work}/out/quarantine").collect()]
    assert len(bad) == 1 and "not-a-time" in bad[0]
