"""Reports against SQL definitions; sketched reports against exact values within their bounds."""

from __future__ import annotations

import math

import pytest

from sqlcheck import assert_matches_sql, duckdb_rows
from threadlens.plans import reports as P
from threadlens.plans.reference_sql import PARENTS_CTE, REDUCED_COMMENTS_CTE, with_ctes

CASES = [
    (P.deleted_share, P.DELETED_SHARE_SQL),
    (P.score_distribution, P.SCORE_DISTRIBUTION_SQL),
    (P.forum_overview, P.FORUM_OVERVIEW_SQL),
    (P.thread_growth, P.THREAD_GROWTH_SQL),
    (P.thread_profile, P.THREAD_PROFILE_SQL),
    (P.author_profile, P.AUTHOR_PROFILE_SQL),
    (P.hourly_activity, P.HOURLY_ACTIVITY_SQL),
    (P.orphan_replies, P.ORPHAN_REPLIES_SQL),
    (P.late_replies, P.LATE_REPLIES_SQL),
    (P.chain_score_correlation, P.CHAIN_SCORE_CORRELATION_SQL),
    (P.top_comments_per_thread, P.TOP_COMMENTS_PER_THREAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_reports_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_approx_forum_activity_within_bounds(spark, sf_dir):
    exact, _ = duckdb_rows(sf_dir, """
        SELECT subreddit, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
               count(DISTINCT author) AS a, count(DISTINCT link_id) AS t FROM comments GROUP BY 1, 2""")
    want = {(r["subreddit"], r["day"]): r for r in exact}
    got = P.approx_forum_activity(spark, sf_dir).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r["subreddit"], r["day"])]
        assert r["rows"] == w["n"]
        for est, true in ((r["approx_authors"], w["a"]), (r["approx_threads"], w["t"])):
            assert abs(est - true) <= max(0.05 * true, 1 if true < 20 else 0)


def test_reply_delay_quantiles_within_rank_error(spark, sf_dir):
    delays, _ = duckdb_rows(sf_dir, with_ctes(REDUCED_COMMENTS_CTE, PARENTS_CTE, body="""
        SELECT subreddit, time_since_parent AS d FROM parents WHERE time_since_parent IS NOT NULL"""))
    by_forum = {}
    for r in delays:
        by_forum.setdefault(r["subreddit"], []).append(r["d"])
    got = P.reply_delay_quantiles(spark, sf_dir).collect()
    assert len(got) == len(by_forum)
    for r in got:
        values = sorted(by_forum[r["subreddit"]])
        n = len(values)
        assert r["replies"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[col]
            assert v in values
            target = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_influential_share_counts(spark, small_dir):
    from threadlens.plans.graph import voterank
    elected = {r["author"] for r in voterank(spark, small_dir).collect()}
    rows, _ = duckdb_rows(small_dir, with_ctes(REDUCED_COMMENTS_CTE, body="SELECT subreddit, author, ups FROM reduced"))
    got = {r["subreddit"]: r for r in P.influential_share(spark, small_dir).collect()}
    forums = {r["subreddit"] for r in rows}
    assert set(got) == forums
    for f in forums:
        mine = [r for r in rows if r["subreddit"] == f]
        inf = [r for r in mine if r["author"] in elected]
        assert got[f]["comments"] == len(mine)
        assert got[f]["influential"] == len(inf)
        assert got[f]["share"] == pytest.approx(len(inf) / len(mine))
        scored = [r["ups"] for r in inf if r["ups"] is not None]
        assert got[f]["mean_ups_influential"] == (pytest.approx(sum(scored) / len(scored)) if scored else None)
