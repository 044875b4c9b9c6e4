"""Graph jobs against SQL definitions, and batched VoteRank against one-at-a-time elections."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from sqlcheck import assert_matches_sql
from threadlens.operators.voterank import voterank
from threadlens.plans import graph as P

CASES = [
    (P.comment_graph, P.COMMENT_GRAPH_SQL),
    (P.comment_degree_centrality, P.COMMENT_DEGREE_CENTRALITY_SQL),
    (P.author_reply_graph, P.AUTHOR_REPLY_GRAPH_SQL),
    (P.author_degree_centrality, P.AUTHOR_DEGREE_CENTRALITY_SQL),
    (P.author_activity, P.AUTHOR_ACTIVITY_SQL),
    (P.link_popularity, P.LINK_POPULARITY_SQL),
    (P.subtree_sizes, P.SUBTREE_SIZES_SQL),
    (P.comment_graph_features, P.COMMENT_GRAPH_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_graph_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def brute_voterank(edges, number):
    """One election per round with exact fractions, as the algorithm is defined."""
    edges = sorted(set(edges))
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    if not edges:
        return []
    step = Fraction(len(nodes), len(edges))
    ability = {n: Fraction(1) for n in nodes}
    out = {n: [b for a, b in edges if a == n] for n in nodes}
    elected = []
    for _ in range(min(number, len(nodes))):
        score = {n: sum(ability[b] for b in out[n]) for n in nodes if n not in elected}
        best = min(score, key=lambda n: (-score[n], n))
        if score[best] == 0:
            break
        elected.append(best)
        ability[best] = Fraction(0)
        for b in out[best]:
            ability[b] = max(ability[b] - step, Fraction(0))
    return elected


def _edge_frame(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


@pytest.mark.parametrize("seed", range(4))
def test_batched_voterank_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(5, 60)
    names = [f"a{i:02d}" for i in range(n)]
    hubs = names[: max(1, n // 6)]
    edges = set()
    for _ in range(rng.randint(n, 4 * n)):
        src = rng.choice(names)
        dst = rng.choice(hubs) if rng.random() < 0.5 else rng.choice(names)
        edges.add((src, dst))
    edges = sorted(edges)
    want = brute_voterank(edges, 40)
    for batch in (2, 128):
        got = voterank(_edge_frame(spark, edges), number=40, candidates=batch)
        assert got == want, (seed, batch)
    if seed == 0:
        # A tiny cap on what may reach the driver forces the batch to shrink.
        assert voterank(_edge_frame(spark, edges), number=40, candidates=64, max_entries=6) == want


def test_voterank_on_author_graph(spark, small_dir):
    pairs = P.author_reply_graph(spark, small_dir).collect()
    edges = [(r["author_from"], r["author_to"]) for r in pairs]
    got = [r["author"] for r in P.voterank(spark, small_dir).orderBy("elected").collect()]
    assert got == brute_voterank(edges, 1000)
    assert got


def test_voterank_without_edges(spark):
    assert voterank(_edge_frame(spark, []), number=10) == []
