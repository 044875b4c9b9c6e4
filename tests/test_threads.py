"""Thread jobs against their plain-SQL definitions, on regular and deliberately dirty data."""

from __future__ import annotations

import re

import pytest

from sqlcheck import assert_matches_sql
from threadlens.operators.threads import add_thread_features
from threadlens.plans import threads as P
from threadlens.plans.common import reduced_comments

CASES = [
    (P.dedup_comments, P.DEDUP_COMMENTS_SQL),
    (P.thread_depth, P.THREAD_DEPTH_SQL),
    (P.parent_lookup, P.PARENT_LOOKUP_SQL),
    (P.impute_parent_features, P.IMPUTE_PARENT_FEATURES_SQL),
    (P.comment_time_parts, P.COMMENT_TIME_PARTS_SQL),
    (P.num_comments, P.NUM_COMMENTS_SQL),
    (P.flag_deleted, P.FLAG_DELETED_SQL),
    (P.author_count, P.AUTHOR_COUNT_SQL),
    (P.parent_id_count, P.PARENT_ID_COUNT_SQL),
    (P.preview, P.PREVIEW_SQL),
    (P.split_labelled, P.SPLIT_LABELLED_SQL),
    (P.thread_summary, P.THREAD_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_thread_jobs_match_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[5:6], ids=["dedup", "depth", "parent", "impute", "num"])
def test_thread_jobs_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_texts_are_shuffled_once_for_thread_features(spark, small_dir, capsys):
    add_thread_features(reduced_comments(spark, small_dir, materialise=True)).explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    moved = [s for s in steps if re.match(r"\s*\(\d+\) (Broadcast)?Exchange", s) and "body#" in s]
    assert len(moved) <= 1
