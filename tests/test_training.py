"""Training, saving, reloading and scoring on labelled comments built here."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from threadmood.operators import corpus
from threadmood.plans import scoring, training
from threadmood.plans.features import training_pairs
from threadmood.schemas import COMMENTS, SCORED_COLUMNS

# Made-up comments and labels for the test: happy words mean '1', angry words '-1'.
HAPPY = ["great", "love", "wonderful", "nice", "happy"]
ANGRY = ["awful", "hate", "terrible", "bad", "angry"]


def _tables(spark, n=240):
    comments, labels = [], []
    for i in range(n):
        kind = i % 3
        words = HAPPY if kind == 0 else ANGRY if kind == 1 else ["the", "vote", "today"]
        body = " ".join(words[(i + j) % len(words)] for j in range(4)) + f" filler{i % 5}"
        comments.append((f"c{i}", "t3_s1", "t3_s1", "u", "forum", body, 1_500_000_000 + i, 1_600_000_000, 1, 0, 0,
                         None, None, False))
        labels.append((f"c{i}", "0", "0", "1" if kind == 0 else "-1" if kind == 1 else "0"))
    c = spark.createDataFrame(comments, COMMENTS)
    h = spark.createDataFrame(labels, "Input_id string, labeldem string, labelgop string, labeldjt string")
    return c, h


@pytest.fixture(scope="module")
def bundle(spark):
    import tempfile

    c, h = _tables(spark)
    path = tempfile.mkdtemp(prefix="threadmood-train-") + "/bundle"
    return training.train_and_save(spark, training_pairs(c, h), path, training.TrainingConfig(min_df=3))


def test_summary_and_heldout_auc(bundle):
    rows = {r["classifier"]: r for r in bundle.summary.collect()}
    assert set(rows) == {"positive", "negative"}
    assert rows["positive"]["threshold"] == 0.2 and rows["negative"]["threshold"] == 0.25
    for r in rows.values():
        assert r["train_rows"] + r["heldout_rows"] == 240
        assert r["heldout_auc"] > 0.5
    assert {r["classifier"] for r in bundle.cv_metrics.collect()} == {"positive", "negative"}


def test_reload_predicts_identically_and_scores_are_the_sigmoid(spark, bundle):
    reloaded = training.load_bundle(spark, bundle.path)
    c, _ = _tables(spark)
    cands = c.select("id", "body", "created_utc", "author_flair_text", F.col("score").alias("cscore"),
                     F.lit("s1").alias("sub_id"), F.lit("t").alias("title"), F.lit(1).cast("long").alias("sscore"))
    a = sorted(map(tuple, scoring.score(cands, bundle.pipeline).collect()))
    b = sorted(map(tuple, scoring.score(cands, reloaded.pipeline).collect()))
    assert a == b
    assert {r[-2] for r in a} == {0.0, 1.0} and {r[-1] for r in a} == {0.0, 1.0}
    vectorizer, pos_model = reloaded.pipeline.stages[0], reloaded.pipeline.stages[1]
    vocab = {t: i for i, t in enumerate(vectorizer.vocabulary)}
    weights = pos_model.coefficients.toArray()
    from threadmood.functions.text import with_token_bag

    for row in with_token_bag(cands.limit(20)).collect():
        present = {vocab[t] for t in row["tokens"] if t in vocab}
        margin = pos_model.intercept + sum(weights[i] for i in present)
        prob = 1 / (1 + math.exp(-margin))
        assert (1.0 if prob > 0.2 else 0.0) == scoring.score(cands.filter(F.col("id") == row["id"]), reloaded.pipeline).first()["pos"]


def test_scoring_plan_has_no_python_or_cartesian(spark, bundle):
    c, _ = _tables(spark, 30)
    cands = c.select("id", "body", "created_utc", "author_flair_text", F.col("score").alias("cscore"),
                     F.lit("s1").alias("sub_id"), F.lit("t").alias("title"), F.lit(1).cast("long").alias("sscore"))
    scored = scoring.score(cands, bundle.pipeline)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "Cartesian" not in plan
    assert scored.columns == SCORED_COLUMNS


def test_scores_are_joined_without_the_text(spark, data_root, bundle):
    comments = spark.read.parquet(f"{data_root}/odd/comments.parquet")
    stories = spark.read.parquet(f"{data_root}/odd/submissions.parquet")
    text_last = scoring.score(corpus.scoring_candidates(comments, stories), bundle.pipeline)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        scored = scoring.score_with_stories(comments, stories, bundle.pipeline)
        rows = sorted(map(tuple, scored.collect()), key=str)
        plan = scored._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.set(threshold, previous)
    assert rows == sorted(map(tuple, text_last.collect()), key=str)
    exchanges = [part for part in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", part.strip())]
    assert exchanges and not any("body" in part for part in exchanges)


def test_term_weights_follow_the_labels(spark, bundle):
    weights = {r["term"]: (r["pos_weight"], r["neg_weight"]) for r in training.term_weights(spark, bundle).collect()}
    assert weights["love"][0] > 0 > weights["love"][1]
    assert weights["hate"][1] > 0 > weights["hate"][0]


def test_threshold_is_strict(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql import types as T

    from threadmood.plans.steps import with_decision

    schema = T.StructType([T.StructField("p", VectorUDT())])
    df = spark.createDataFrame([(Vectors.dense([0.8, 0.2]),), (Vectors.dense([0.79, 0.21]),), (Vectors.dense([0.9, 0.1]),)], schema)
    got = [r["pos"] for r in with_decision(df, "p", 0.2, "pos").collect()]
    assert got == [0.0, 1.0, 0.0]
