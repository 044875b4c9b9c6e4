"""Features carried to other comments, their drift, conversation loops and topic words, by brute force."""

from __future__ import annotations

import statistics
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql
from threadlens.operators.alternation import author_loops
from threadlens.operators.network import NETWORK_FEATURES
from threadlens.plans import clusters, graph, models, reports, text, threads

# The jobs that give one or a few features each.
SINGLE = [threads.impute_parent_features, threads.thread_depth, threads.comment_time_parts, threads.num_comments,
          threads.flag_deleted, threads.author_count, threads.parent_id_count, text.text_length_stats,
          text.text_punctuation_stats, text.text_case_stats, text.text_markers, text.stopword_count,
          graph.comment_graph_features, graph.author_features]


def test_transferred_metrics_come_from_labelled_comments_alone(spark, odd_dir, tmp_path):
    comments = threads.dedup_comments(spark, odd_dir)
    comments.where("ups IS NOT NULL").write.parquet(f"{tmp_path}/comments.parquet")
    fitted = str(tmp_path)
    nodes = {r["node"]: r.asDict() for r in graph.subtree_sizes(spark, fitted).join(
        graph.comment_degree_centrality(spark, fitted), "node").collect()}
    links = {r["link_id"]: r["link_popularity"] for r in graph.link_popularity(spark, fitted).collect()}
    by_name = {r["name"]: r["author"] for r in comments.collect()}
    authors = {by_name[r["name"]]: r.asDict() for r in graph.author_features(spark, fitted).collect()}
    wanted = {r["name"]: r for r in comments.where("ups IS NULL").collect()}
    for _ in range(2):      # fitted first, then loaded
        found = {r["name"]: r for r in graph.transfer_network_features(spark, odd_dir).collect()}
        assert set(found) == set(wanted)
    for name, r in found.items():
        own, author, by = wanted[name], authors.get(wanted[name]["author"], {}), wanted[name]["author"]
        expected = {c: nodes.get(name, {}).get(c) for c in NETWORK_FEATURES[:5]}
        expected |= {c: author.get(c, 0) if by is not None else 0 for c in NETWORK_FEATURES[5:12]}
        expected |= {"author_is_moderator": int(by == "AutoModerator"), "author_is_deleted": int(by == "[deleted]"),
                     "link_popularity": links.get(own["link_id"])}
        assert {c: r[c] for c in NETWORK_FEATURES} == expected


def loops(rows: list[tuple]) -> dict[str, tuple[int, int, int]]:
    """Walk up from every comment that no alternating reply continues."""
    kept = {r[0]: r for r in rows if r[3] not in (None, "[deleted]", "AutoModerator")}
    parent = {k: kept.get(r[1]) for k, r in kept.items()}
    chains, longest, own = Counter(), Counter(), Counter()
    replies = defaultdict(list)
    for k, p in parent.items():
        own[kept[k][3]] += p is not None and p[3] == kept[k][3]
        if p and p[0] != k:
            replies[p[0]].append(k)
    for k, r in kept.items():
        p = parent[k]
        if not p or p[3] == r[3] or any(kept[c][3] == p[3] for c in replies[k]):
            continue
        length, at, turn = 2, p, (r[3], p[3])
        while parent[at[0]] and parent[at[0]][3] == turn[length % 2]:
            at, length = parent[at[0]], length + 1
        if length > 2:
            for author in turn:
                chains[author] += 1
                longest[author] = max(longest[author], length)
    return {r[3]: (own[r[3]], chains[r[3]], longest[r[3]]) for r in kept.values()}


def test_author_loops_on_the_odd_export(spark, odd_dir):
    rows = threads.dedup_comments(spark, odd_dir).select("name", "parent_id", "link_id", "author").collect()
    found = {r["author"]: tuple(r)[1:] for r in graph.author_self_replies(spark, odd_dir).collect()}
    assert found == loops([tuple(r) for r in rows])
    assert max(v[2] for v in found.values()) > 5


def test_author_loops_on_a_long_branching_chain(spark):
    rows = [(f"c{k}", f"c{k - 1}" if k else "post", "post", "AB"[k % 2]) for k in range(600)]
    rows += [("x1", "c300", "post", "B"), ("x2", "x1", "post", "A"), ("y", "c10", "post", "C"), ("s", "s", "post", "C"),
             ("z", "s", "post", "D"), ("n", "c5", "post", None), ("d", "c5", "post", "[deleted]")]
    df = spark.createDataFrame(rows, "name string, parent_id string, link_id string, author string")
    found = {r["author"]: tuple(r)[1:] for r in author_loops(df).collect()}
    assert found == loops(rows) and found["A"] == (0, 2, 600) and found["C"] == (1, 0, 0)
    assert author_loops(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reply_latency_by_depth_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(reports.thread_reply_latency_by_depth(spark, data_dir), data_dir, reports.THREAD_REPLY_LATENCY_SQL)


def test_leading_words(spark, odd_dir):
    texts = (threads.dedup_comments(spark, odd_dir).select("name").join(text.strip_urls(spark, odd_dir), "name")
             .withColumn("cluster", F.pmod(F.hash("name"), F.lit(3))))
    stops = spark.createDataFrame([("the",), ("and",)], "word string")
    words = [(r["cluster"], {w.lower().strip(string.punctuation) for w in r["text"].split()} - {"", "the", "and"})
             for r in texts.collect()]
    sizes, inside = Counter(c for c, _ in words), Counter((c, w) for c, ws in words for w in ws)
    total = Counter(w for _, ws in words for w in ws)
    expected = []
    for c in sizes:
        scored = sorted((-(n / sizes[c] - (total[w] - n) / (len(words) - sizes[c])), w) for (k, w), n in inside.items() if k == c)
        expected += [(c, k + 1, w, inside[c, w], total[w] - inside[c, w]) for k, (_, w) in enumerate(scored[:10])]
    found = clusters.leading_words(texts, stops).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
