"""Physical plans of the feature jobs: no Python evaluation, no single-partition exchange."""

from __future__ import annotations

import pytest

from threadlens.plans import graph, text, threads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [threads.thread_features, text.text_features, threads.num_comments,
                                 threads.author_count, graph.comment_graph_features])
def test_feature_plans_stay_in_the_jvm_and_partitioned(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan
