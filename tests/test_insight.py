"""Reply trees, surging words and the jobs that judge the classifiers."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from math import log

import pytest

from threadmood.functions.text import with_text_forms
from threadmood.operators import threads
from threadmood.plans import insight, jobs


def test_trees_of_chains_stars_and_circles(spark):
    parents = {"a": "t3_s", "lost": "t1_gone", "self": "t1_self", "x": "t1_y", "y": "t1_x", "below": "t1_x"}
    parents |= {f"c{i}": f"t1_c{i - 1}" if i else "t1_a" for i in range(21)} | {f"s{i}": "t1_c3" for i in range(30)}
    found = {r["id"]: tuple(r)[1:] for r in threads.thread_trees(spark.createDataFrame(list(parents.items()), "id string, parent_id string")).collect()}
    below, want = Counter(), {}
    for node in parents:
        path = [node]
        while parents[path[-1]][:3] == "t1_" and parents[path[-1]][3:] in parents and len(path) < 100:
            path.append(parents[path[-1]][3:])
        want[node] = (path[-1], len(path) - 1) if len(path) < 100 else None
        below.update(path[1:] if want[node] else [])
    assert found == {n: (*w, below[n]) if w else (None, None, None) for n, w in want.items()}


def test_replies_follow_their_parents(spark):
    rows = [("a", "t3_s", 1.0, 0.0), ("b", "t1_a", 1.0, 1.0), ("c", "t1_a", 0.0, 1.0), ("d", "t1_b", 0.0, 0.0), ("e", "t1_e", 1.0, 1.0), ("f", "t1_gone", 1.0, 1.0)]
    scored = spark.createDataFrame(rows, "id string, parent_id string, pos double, neg double")
    assert sorted(map(tuple, threads.reply_rates(scored).collect())) == [(1.0, 0.0, 2, 0.5, 1.0), (1.0, 1.0, 1, 0.0, 0.0)]


def test_thresholds_split_the_held_out_pairs(spark, small_dir):
    rows = sorted(insight.threshold_tradeoffs(spark, small_dir).collect())
    held = {r["classifier"]: r["heldout_rows"] for r in jobs.train_sentiment_models(spark, small_dir).collect()}
    assert len(rows) == 38 and all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == held[r["classifier"]] for r in rows)
    for a, b in zip(rows, rows[1:], strict=False):
        assert a["classifier"] != b["classifier"] or (a["tp"] >= b["tp"] and a["fp"] >= b["fp"] and a["tp"] + a["fn"] == b["tp"] + b["fn"])
    # The daily correction uses the error rates at the classifiers' own thresholds.
    at = {(r["classifier"], r["threshold"]): (r["recall"], r["fp"] / (r["fp"] + r["tn"])) for r in rows}
    daily = insight.corrected_daily_rates(spark, small_dir).collect()
    assert {(r["classifier"], r["hit_rate"], r["false_rate"]) for r in daily} == {("positive", *at["positive", 0.2]), ("negative", *at["negative", 0.25])}
    for r in daily:
        if r["estimate"] is not None and 0 < r["estimate"] < 1:
            assert r["estimate"] * r["hit_rate"] + (1 - r["estimate"]) * r["false_rate"] == pytest.approx(r["rate"])


def test_comments_to_label_are_new_and_least_certain(spark, small_dir):
    rows = sorted(insight.next_comments_to_label(spark, small_dir, k=50).collect())
    labelled = {r[0] for r in spark.read.parquet(f"{small_dir}/hand_labels.parquet").select("Input_id").collect()}
    assert [r["rank"] for r in rows] == list(range(1, 51))
    assert len({r["id"] for r in rows} - labelled) == len({r["body"] for r in rows}) == 50
    assert [(r["margin"], r["id"]) for r in rows] == sorted((min(abs(r["p_pos"] - 0.2), abs(r["p_neg"] - 0.25)), r["id"]) for r in rows)
