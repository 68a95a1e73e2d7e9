"""Plans of the main jobs stay in the JVM and never pair rows blindly."""

from __future__ import annotations

import pytest

from threadmood.plans import jobs, steps

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "job", [jobs.text_forms, jobs.token_bag, jobs.comment_ngrams, jobs.scoring_candidates, steps.score_sentiment,
            jobs.upsert_latest_comments, jobs.label_conflicts]
)
def test_no_python_or_cartesian_nodes(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]
