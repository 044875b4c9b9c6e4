"""Preparation, folds and boosting: SQL definitions, brute force and laws on small data."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest

from sqlcheck import assert_matches_sql
from threadlens.plans import models as P
from threadlens.plans import text, threads
from threadlens.sources.tables import read_comments


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_kfold_assign_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(P.kfold_assign(spark, data_dir), data_dir, P.KFOLD_ASSIGN_SQL)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_scale_numeric_features_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(P.scale_numeric_features(spark, data_dir), data_dir, P.SCALE_NUMERIC_FEATURES_SQL)


def test_categorical_codes_brute_force(spark, sf_dir):
    parts = {}
    for job, cols in ((threads.flag_deleted, ["deleted"]), (threads.comment_time_parts, ["weekday"]),
                      (text.text_markers, ["contains_url", "contains_html"]),
                      (threads.split_labelled, ["ups"]), (threads.dedup_comments, ["parent_id", "link_id", "author"])):
        for r in job(spark, sf_dir).collect():
            parts.setdefault(r["name"], {}).update({c: r[c] for c in cols})
    rows = list(parts.values())
    for r in rows:
        r["is_root"] = int(r["parent_id"] == r["link_id"])
        r["author_is_moderator"] = int(r["author"] == "AutoModerator")
    features = ["is_root", "weekday", "deleted", "contains_url", "contains_html", "author_is_moderator"]
    expected, offset = {}, 0
    for f in features:
        labelled = sorted({r[f] for r in rows if r["ups"] is not None})
        for v in {r[f] for r in rows}:
            code = labelled.index(v) if v in labelled else None
            expected[(f, v)] = (code, None if code is None else code + offset)
        offset += len(labelled)
    got = {(r["feature"], r["value"]): (r["code"], r["indicator"]) for r in P.categorical_codes(spark, sf_dir).collect()}
    assert got == expected


def test_scale_numeric_features_brute_force(spark, sf_dir):
    cols = {}
    for job, names in ((threads.impute_parent_features, ["time_since_parent", "parent_ups"]),
                       (threads.thread_depth, ["depth"]), (threads.comment_time_parts, ["hour"]),
                       (threads.num_comments, ["num_comments"]), (threads.author_count, ["author_count"]),
                       (threads.parent_id_count, ["parent_id_count"]), (threads.split_labelled, ["ups"])):
        for r in job(spark, sf_dir).collect():
            cols.setdefault(r["name"], {}).update({c: r[c] for c in names})
    labelled = [r for r in cols.values() if r["ups"] is not None]
    got = {r["feature"]: r for r in P.scale_numeric_features(spark, sf_dir).collect()}
    for f, r in got.items():
        xs = [float(x[f] or 0) for x in labelled]
        assert r["n"] == len(xs)
        assert r["mean"] == pytest.approx(statistics.fmean(xs))
        assert r["std"] == pytest.approx(statistics.pstdev(xs))


def test_design_matrix_width(spark, small_dir):
    rows = P.design_matrix(spark, small_dir).collect()
    widths = {len(r["features"]) for r in rows}
    assert len(widths) == 1
    feats = P.model_rows(spark, small_dir)
    assert len(rows) == feats.count()


def made_up_rows(n: int, seed: int = 0) -> list[tuple]:
    """Rows whose label follows from two numbers and a category, with gaps, made up for the test."""
    pick = random.Random(seed)
    rows = []
    for k in range(n):
        x, y, kind = pick.randrange(20), pick.choice([None, 1.5, 2.5, 40.0]), pick.choice([None, 0, 1, 5])
        rows.append((f"id{k}", float(3 * (x > 7) + (y or 0) + 2 * (kind == 5) + pick.randrange(3)), k % 3, x, y, kind))
    return rows


ROWS = "id string, label double, fold int, x long, y double, kind int"


def test_parameter_search_goes_on_where_it_stopped(spark, small_dir, monkeypatch):
    space = {"n_trees": (2, 4, True), "learning_rate": (0.05, 0.3, False), "max_depth": (2, 3, True),
             "num_leaves": (4, 8, True), "subsample": (0.7, 1.0, False), "feature_fraction": (0.7, 0.9, False),
             "min_split_gain": (0.0, 0.3, False), "min_child_weight": (0.01, 0.5, False)}
    search = lambda trials: P.tune_params(spark, small_dir, trials, random_trials=2, folds=2, space=space).collect()
    first = search(2)
    fitted = []
    monkeypatch.setattr(P, "fit_models", lambda rows, models, fit=P.fit_models: fitted.append(len(models)) or fit(rows, models))
    out = search(3)
    assert fitted == [2, 1]     # one new trial over two folds, then the refit
    assert [r["mean_mae"] for r in out[:2]] == [r["mean_mae"] for r in first]
    assert [r["trial"] for r in out] == [1, 2, 3] and sum(r["is_best"] for r in out) == 1
    assert min(out, key=lambda r: (r["mean_mae"], r["trial"]))["is_best"]
    assert all(2 <= r["n_trees"] <= 4 and 0.05 <= r["learning_rate"] <= 0.3 for r in out)


def test_every_id_has_one_model_row(spark, odd_dir):
    ids = [r["id"] for r in P.model_rows(spark, odd_dir).select("id").collect()]
    known = {r["id"] for r in read_comments(spark, odd_dir).select("id").distinct().collect()}
    assert len(ids) == len(known) and set(ids) == known
