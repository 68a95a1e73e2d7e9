"""Keyed samples and splits: repeatable under repartitioning, disjoint, complete."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from threadmood.operators.sampling import assign_halves, sample_rows, split_rows


def _ids(df):
    return sorted((r["k"], r["v"]) for r in df.collect())


def test_sample_is_repeatable_and_bounded(spark):
    n = 20_000
    df = spark.range(n).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).alias("v"))
    a = sample_rows(df, 0.2, seed=3, key=["k", "v"])
    b = sample_rows(df.repartition(13).orderBy(F.rand(1)), 0.2, seed=3, key=["k", "v"])
    assert _ids(a) == _ids(b)
    count = a.count()
    assert abs(count - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    assert sample_rows(df, 1.0, key=["k"]).count() == n
    assert sample_rows(df, 0.0, key=["k"]).count() == 0
    assert _ids(sample_rows(df, 0.2, seed=4, key=["k", "v"])) != _ids(a)


def test_split_is_disjoint_and_complete(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    parts = split_rows(df, (0.5, 0.3, 0.2), seed=1, key=["k"])
    sets = [set(r["k"] for r in p.collect()) for p in parts]
    assert sum(len(s) for s in sets) == 5000
    assert not (sets[0] & sets[1]) and not (sets[0] & sets[2]) and not (sets[1] & sets[2])


def test_halves_are_per_classifier_and_copies_agree(spark):
    pairs = spark.createDataFrame([("a", 1, "1"), ("a", 1, "1"), ("b", 2, "0")] + [(f"x{i}", i, "-1") for i in range(2000)],
                                  "Input_id string, retrieved_on long, labeldjt string")
    halves = assign_halves(pairs)
    assert halves.count() == 2 * pairs.count()
    copies = halves.filter("Input_id = 'a'").groupBy("classifier").agg(F.countDistinct("half").alias("h")).collect()
    assert all(r["h"] == 1 for r in copies)
    pos = {r["Input_id"]: r["half"] for r in halves.filter("classifier = 'positive'").collect()}
    neg = {r["Input_id"]: r["half"] for r in halves.filter("classifier = 'negative'").collect()}
    assert sum(pos[k] != neg[k] for k in pos) > 600
    n = len(pos)
    assert abs(sum(pos.values()) - n / 2) <= 4 * math.sqrt(n) / 2


def test_split_is_unchanged_by_repartitioning(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 5).alias("v"))
    a = [sorted(r["k"] for r in p.collect()) for p in split_rows(df, (0.7, 0.3), seed=9, key=["k", "v"])]
    shuffled = df.repartition(11).orderBy(F.rand(3))
    b = [sorted(r["k"] for r in p.collect()) for p in split_rows(shuffled, (0.7, 0.3), seed=9, key=["k", "v"])]
    assert a == b
