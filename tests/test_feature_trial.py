"""The comparison of feature sets on made-up labels."""

from __future__ import annotations

import pytest

from threadmood.plans import feature_trial


def _tables(spark):
    """Comments whose positive label follows from the comment's votes, not from its words."""
    comments = [(f"c{i}", 1, "good words here" if i % 2 else "other words here", f"t3_s{i % 5}", 5000 if i % 3 == 0 else 1) for i in range(300)]
    comments += [("c0", 0, "older crawl", "t3_s0", 7), ("lost", 1, "no story", "t3_none", 1), ("c1", 1, comments[1][2], "t3_s1", 1)]
    stories = [(f"s{i}", crawl, 10 * i + crawl) for i in range(5) for crawl in (1, 2)]
    labels = [(f"c{i}", "1" if i % 3 == 0 else "-1") for i in range(300)] + [("c0", "1"), ("c0", None), ("lost", "1"), (" c1", "1")]
    return (
        spark.createDataFrame(comments, "id string, retrieved_on long, body string, link_id string, score long"),
        spark.createDataFrame(stories, "id string, retrieved_on long, score long"),
        spark.createDataFrame(labels, "Input_id string, labeldjt string"),
    )


def test_scores_help_where_labels_follow_them(spark):
    rows = feature_trial.labelled_with_scores(*_tables(spark)).persist()
    assert rows.count() == 302
    assert rows.select("Input_id", "story_score").where("Input_id = 'c2'").distinct().count() == 1
    found = {(r["classifier"], r["features"]): r for r in feature_trial.compare_feature_sets(rows).collect()}
    assert len(found) == 8
    for clf in ("positive", "negative"):
        mine = [found[clf, name] for name in feature_trial.FEATURE_SETS]
        assert len({(r["train_rows"], r["heldout_rows"]) for r in mine}) == 1
        assert mine[0]["train_rows"] + mine[0]["heldout_rows"] == 302
        assert mine[0]["gain"] == 0
        assert mine[1]["heldout_auc"] == pytest.approx(1) and mine[1]["gain"] > 0.2
    rows.unpersist()
