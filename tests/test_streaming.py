"""Appended tables: neither the order nor the repetition of batches matters, and restarts lose nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from threadlens.plans.threads import dedup_comments
from threadlens.sources.tables import read_comments
from threadlens.streaming import jobs


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_batches_in_any_order(spark, odd_dir, order):
    comments = read_comments(spark, odd_dir).withColumn("_half", F.pmod(F.xxhash64("name", "ups"), F.lit(2)))
    table = tempfile.mkdtemp(prefix="table-") + "/comments"
    for h in order:
        jobs.append_comments(comments.where(F.col("_half") == h).drop("_half"), table)
    assert rows_of(jobs.current_comments(spark, table)) == rows_of(dedup_comments(spark, odd_dir))


def test_restarted_stream_equals_the_whole_table(spark, odd_dir):
    comments = read_comments(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="stream-")
    for part in comments.repartition(6).randomSplit([0.3, 0.5, 0.2], 5):
        part.write.mode("append").parquet(f"{work}/incoming")
        jobs.start_ingest(spark, f"{work}/incoming", f"{work}/table", f"{work}/checkpoint", files_per_trigger=5).awaitTermination()
    jobs.start_ingest(spark, f"{work}/incoming", f"{work}/table", f"{work}/checkpoint").awaitTermination()    # nothing new
    assert rows_of(jobs.current_comments(spark, f"{work}/table")) == rows_of(dedup_comments(spark, odd_dir))
    assert jobs.exact_repeats(spark, f"{work}/table") == comments.count() - comments.distinct().count() > 0


def test_counts_by_author_and_hour(spark, odd_dir):
    import duckdb
    comments = read_comments(spark, odd_dir)
    source = os.path.join(odd_dir, "comments.parquet")
    by_author = duckdb.sql(f"""SELECT author, count(DISTINCT name), min(created_utc), max(created_utc)
                               FROM '{source}' WHERE author IS NOT NULL GROUP BY author""").fetchall()
    assert rows_of(jobs.author_counts(comments)) == sorted(by_author, key=repr)
    by_hour = duckdb.sql(f"""SELECT link_id, created_utc - created_utc % 3600, count(DISTINCT name), count(DISTINCT author)
                             FROM '{source}' GROUP BY 1, 2""").fetchall()
    assert rows_of(jobs.thread_activity(comments)) == sorted(by_hour, key=repr)
