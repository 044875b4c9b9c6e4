"""Vector intake, resumable encoding and k-means checked by their laws and by brute force."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from threadlens.plans import clusters as P
from threadlens.sources.tables import read_comment_embeddings, read_comments


def _valid(e):
    return e is not None and len(e) == 24 and all(x is not None and math.isfinite(x) for x in e)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_ingest_embeddings_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    names = {r["name"] for r in read_comments(spark, data_dir).select("name").collect()}
    raw = read_comment_embeddings(spark, data_dir).collect()
    want = {}
    for r in raw:
        if _valid(r["embedding"]) and r["name"] in names:
            want.setdefault(r["name"], []).append(list(r["embedding"]))
    out_dir = tempfile.mkdtemp(prefix="ingest-")
    got = {r["name"]: list(r["embedding"]) for r in P.ingest_embeddings(spark, data_dir, out_dir).collect()}
    assert set(got) == set(want)
    for name, vec in got.items():
        assert vec in want[name]
    quarantine = spark.read.parquet(f"{out_dir}/quarantine").collect()
    for r in quarantine:
        e = r["embedding"]
        expected = ("null" if e is None else "length" if len(e) != 24
                    else "non_finite" if not _valid(e) else "unknown_name")
        assert r["reason"] == expected
        if expected == "unknown_name":
            assert r["name"] not in names


def test_pending_and_valid_partition_the_names(spark, sf_dir):
    names = {r["name"] for r in read_comments(spark, sf_dir).select("name").distinct().collect()}
    pending = P.pending_embeddings(spark, sf_dir).collect()
    valid = {r["name"] for r in P.valid_vectors(spark, sf_dir).collect()}
    pend = {r["name"] for r in pending}
    assert not (pend & valid) and (pend | valid) == names
    vec_names = {r["name"] for r in read_comment_embeddings(spark, sf_dir).select("name").collect()}
    for r in pending:
        assert r["reason"] == ("invalid" if r["name"] in vec_names else "absent")


def test_embedding_resumes_without_encoding_twice(spark, small_dir):
    vector_dir = tempfile.mkdtemp(prefix="vectors-")
    first = P.embed_comments(spark, small_dir, vector_dir).collect()
    assert first
    assert all(len(r["embedding"]) == 24 and all(math.isfinite(x) for x in r["embedding"]) for r in first)
    pending = {r["name"] for r in P.pending_embeddings(spark, small_dir).collect()}
    assert {r["name"] for r in first} == pending
    again = P.embed_comments(spark, small_dir, vector_dir).collect()
    assert again == []


def test_kmeans_fixed_point_laws(spark, sf_dir):
    fit = P.kmeans_fit(spark, sf_dir).orderBy("cluster").collect()
    assert [r["cluster"] for r in fit] == list(range(10))
    centres = np.array([r["centroid"] for r in fit], dtype=np.float64)
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    vecs = {r["name"]: np.array(r["embedding"], dtype=np.float64) for r in P.valid_vectors(spark, sf_dir).collect()}
    assigned = {r["name"]: r for r in P.kmeans_assign(spark, sf_dir).collect()}
    assert set(assigned) == set(vecs)
    members = {c: [] for c in range(10)}
    for name, v in vecs.items():
        d = ((centres - v) ** 2).sum(axis=1)
        assert assigned[name]["cluster"] == int(np.argmin(d))
        assert assigned[name]["distance"] == pytest.approx(math.sqrt(d.min()), rel=1e-6, abs=1e-9)
        members[int(np.argmin(d))].append(v)
    for c, vs in members.items():
        assert vs, "empty cluster"
        assert np.abs(np.mean(vs, axis=0) - centres[c]).max() <= 1e-4
        assert fit[c]["size"] == len(vs)
    assert sum(r["size"] for r in fit) == len(vecs)


def test_cluster_comments_covers_every_name(spark, sf_dir):
    rows = P.cluster_comments(spark, sf_dir, tempfile.mkdtemp(prefix="clusters-")).collect()
    names = {r["name"] for r in read_comments(spark, sf_dir).select("name").distinct().collect()}
    assert {r["name"] for r in rows} == names
    valid = {r["name"] for r in P.valid_vectors(spark, sf_dir).collect()}
    for r in rows:
        assert (r["cluster"] is None) == (r["name"] not in valid)


def test_cluster_profile_brute_force(spark, sf_dir):
    from threadlens.plans.threads import dedup_comments
    assigned = {r["name"]: r["cluster"] for r in P.kmeans_assign(spark, sf_dir).collect()}
    rows = [r for r in dedup_comments(spark, sf_dir).select("name", "ups", "subreddit").collect()
            if r["name"] in assigned]
    got = {r["cluster"]: r for r in P.cluster_profile(spark, sf_dir).collect()}
    assert set(got) == set(assigned.values())
    for c, r in got.items():
        mine = [x for x in rows if assigned[x["name"]] == c]
        scored = [x["ups"] for x in mine if x["ups"] is not None]
        counts = {}
        for x in mine:
            counts[x["subreddit"]] = counts.get(x["subreddit"], 0) + 1
        top = min(counts, key=lambda s: (-counts[s], s))
        assert r["comments"] == len(mine) and r["labelled"] == len(scored)
        assert r["mean_ups"] == (pytest.approx(sum(scored) / len(scored)) if scored else None)
        assert r["top_subreddit"] == top
        assert r["top_share"] == pytest.approx(counts[top] / len(mine))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_vector_jobs_match_sql(spark, request, folder):
    from sqlcheck import assert_matches_sql
    data_dir = request.getfixturevalue(folder)
    tables = ("comments", "comment_embeddings")
    assert_matches_sql(P.pending_embeddings(spark, data_dir), data_dir, P.PENDING_EMBEDDINGS_SQL, tables)
    out = tempfile.mkdtemp(prefix="ingest-sql-")
    assert_matches_sql(P.ingest_embeddings(spark, data_dir, out), data_dir, P.INGEST_EMBEDDINGS_SQL, tables)
