"""Vocabulary, binary features and AUC against brute-force versions."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import CountVectorizer

from threadmood.operators.evaluation import auc
from threadmood.plans import features


def test_vocabulary_uses_document_frequency_and_ranks_by_count(spark):
    rows = [(f"r{i}", ["keep"] + (["heavy"] * 50 if i < 9 else [])) for i in range(10)]
    pairs = spark.createDataFrame(rows, "Input_id string, tokens array<string>")
    vocab = features.fit_vocabulary(pairs, min_df=10).collect()
    assert [(r["term"], r["term_index"], r["df"], r["tf"]) for r in vocab] == [("keep", 0, 10, 10)]


def test_vocabulary_matches_brute_force_and_countvectorizer(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(40)]
    rows = [(f"r{i}", [rng.choice(words[: rng.randint(1, 40)]) for _ in range(rng.randint(0, 30))]) for i in range(300)]
    rows += rows[:5]
    pairs = spark.createDataFrame(rows, "Input_id string, tokens array<string>")
    got = {r["term"]: (r["df"], r["tf"], r["term_index"]) for r in features.fit_vocabulary(pairs, min_df=10).collect()}
    df, tf = {}, {}
    for _, toks in rows:
        for t in set(toks):
            df[t] = df.get(t, 0) + 1
        for t in toks:
            tf[t] = tf.get(t, 0) + 1
    kept = sorted((t for t in df if df[t] >= 10), key=lambda t: (-tf[t], t))
    assert {t: (df[t], tf[t], i) for i, t in enumerate(kept)} == got
    cv = CountVectorizer(inputCol="tokens", outputCol="f", minDF=10.0, binary=True).fit(pairs)
    assert set(cv.vocabulary) == set(got)


def test_vocabulary_cap_and_empty_error(spark):
    rows = [(f"r{i}", ["a", "b", "b", "c", "c", "c"]) for i in range(10)]
    pairs = spark.createDataFrame(rows, "Input_id string, tokens array<string>")
    assert [r["term"] for r in features.fit_vocabulary(pairs, max_terms=2).orderBy("term_index").collect()] == ["c", "b"]
    empty = features.fit_vocabulary(pairs, min_df=11)
    with pytest.raises(features.EmptyVocabularyError):
        features.vocabulary_model(empty)


def test_vocabulary_model_takes_all_terms_at_once(spark, monkeypatch):
    terms = ['a "b"', "", "line\nbreak", "\\", "é\u2028😀", *(f"t{i}" for i in range(3000))]
    vocab = spark.createDataFrame([(t, i, 10, 10) for i, t in enumerate(terms)], "term string, term_index int, df long, tf long")
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k))
    model = features.vocabulary_model(vocab)
    assert len(calls) < 1000
    assert model.vocabulary == terms and model.getVocabSize() == len(terms)
    row = model.transform(spark.createDataFrame([(["t7", "t7", "\\", "unknown"],)], "tokens array<string>")).first()
    assert row["features"].indices.tolist() == [3, 12] and row["features"].values.tolist() == [1.0, 1.0]


def test_binary_features_are_presence_only(spark):
    pairs = spark.createDataFrame(
        [("x", ["a", "a", "zz"]), ("x", ["b"]), ("y", ["zz"]), ("z", [])], "Input_id string, tokens array<string>"
    )
    vocab = spark.createDataFrame([("a", 0, 10, 10), ("b", 1, 10, 10)], "term string, term_index int, df long, tf long")
    got = sorted(map(tuple, features.binary_features(pairs, vocab).collect()))
    assert got == [("x", 0), ("x", 1)]


def _brute_auc(pairs):
    pos = [s for s, t in pairs if t == 1]
    neg = [s for s, t in pairs if t != 1]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_matches_pair_count(spark, seed):
    rng = random.Random(seed)
    pairs = [(float(rng.randint(0, 20)) / 4, int(rng.random() < 0.3)) for _ in range(500)]
    df = spark.createDataFrame(pairs, "score double, target int").repartition(5)
    got = auc(df).first()
    assert got["auc"] == pytest.approx(_brute_auc(pairs), abs=1e-12)
    assert got["n_pos"] + got["n_neg"] == 500


def test_auc_is_exact_for_many_distinct_scores(spark):
    rng = random.Random(4)
    pairs = [(rng.random(), int(rng.random() < 0.5)) for _ in range(120_000)]
    ranks = {s: i for i, (s, _) in enumerate(sorted(pairs), 1)}
    n_pos = sum(t for _, t in pairs)
    above = sum(ranks[s] for s, t in pairs if t) - n_pos * (n_pos + 1) / 2
    df = spark.createDataFrame(pairs, "score double, target int")
    for parts in (2, 9):
        got = auc(df.repartition(parts)).first()["auc"]
        assert got == pytest.approx(above / (n_pos * (len(pairs) - n_pos)), abs=1e-12)


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "score double, target int")
    row = auc(df).first()
    assert row["auc"] is None and row["n_pos"] == 2 and row["n_neg"] == 0
    assert auc(df.limit(0)).first()["auc"] is None


def test_model_evaluator_is_the_exact_rank_auc(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql import types as T

    from threadmood.plans.training import POSITIVE, evaluator

    rng = random.Random(11)
    rows = [(rng.random() < 0.4, round(rng.random(), 3)) for _ in range(3000)]
    df = spark.createDataFrame(
        [(int(t), Vectors.dense([-s, s])) for t, s in rows],
        T.StructType([T.StructField("pos_label", T.IntegerType()), T.StructField("pos_raw", VectorUDT())]),
    )
    exact = _brute_auc([(s, int(t)) for t, s in rows])
    assert evaluator(POSITIVE).evaluate(df) == pytest.approx(exact, abs=1e-12)
