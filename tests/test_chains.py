"""Values along reply chains, reading order and features at posting, against plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql
from threadlens.operators.chains import chain_scores, reading_order, totals_before
from threadlens.plans import threads as P

CASES = [
    (P.chain_score_features, P.CHAIN_SCORE_FEATURES_SQL),
    (P.thread_reading_order, P.THREAD_READING_ORDER_SQL),
    (P.features_at_posting, P.FEATURES_AT_POSTING_SQL),
]
COMMENT = "name string, link_id string, parent_id string, created_utc long, ups long"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_long_chains_and_ties(spark):
    # Made-up thread: one chain of 600 replies beside equal-scored openers and a comment that answers itself.
    chain = [(f"c{k:03d}", "post", f"c{k - 1:03d}" if k else "post", 100 + k, k if k % 3 else None) for k in range(600)]
    rows = chain + [("b", "post", "post", 50, None), ("a", "post", "post", 50, None), ("self", "post", "self", 60, 9)]
    df = spark.createDataFrame(rows, COMMENT)
    order = {r["name"]: (r["position"], r["level"]) for r in reading_order(df).collect()}
    assert order == {"self": (1, 0), "a": (2, 0), "b": (3, 0), **{f"c{k:03d}": (4 + k, k) for k in range(600)}}
    scores = {r["name"]: r for r in chain_scores(df).collect()}
    known = [k for k in range(599) if k % 3]
    assert tuple(scores["c599"])[1:] == (599, len(known), 598, pytest.approx(sum(known) / len(known)), None)
    assert scores["self"]["above"] == 0 and scores["c000"]["max_ups_above"] is None


def test_cycles_raise(spark):
    df = spark.createDataFrame([("a", "post", "b", 1, 1), ("b", "post", "a", 2, 1)], COMMENT)
    with pytest.raises(ValueError, match="cycle"):
        chain_scores(df).collect()


def test_totals_before_any_order(spark):
    df = spark.createDataFrame([("g", k // 5, k, k) for k in range(23)] + [(None, 0, 0, 7)], "g string, a long, b long, v long")
    found = totals_before(df.withColumn("top", F.col("v")), "g", ["a", "b"], v=F.sum, top=F.max).collect()
    assert {r["b"]: (r["v"], r["top"]) for r in found} == {k: (sum(range(k)), k - 1 if k else None) for k in range(23)}
