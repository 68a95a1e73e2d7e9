"""Toxicity: model values against a plain version, and held-out accuracy."""

import re
from zlib import crc32

import pytest

from threadmood.llm import toxicity


def test_ratios_equal_a_plain_model(spark):
    # All texts are made up for the test.
    docs = [(1, "You blorft, blorft!"), (2, "you are kind"), (3, "kind words are kind"), (4, "blorft elsewhere"), (5, None), (6, "you grumpf1x")]
    toxic = {1: 1, 2: 0, 3: 0, 6: 1}
    chosen = spark.createDataFrame([(k, v, True) for k, v in toxic.items()] + [(4, 1, False)], "doc_id long, toxic int, fits boolean")
    found = toxicity.likelihood_ratios(toxicity.word_counts(spark.createDataFrame(docs, "doc_id long, text string"), chosen))
    held = {i: set(re.findall("[a-z]+", (t or "").lower())) for i, t in docs}
    total = sum(map(len, held.values()))

    def p(word, kind):
        mine = [held[i] for i, k in toxic.items() if k == kind]
        size, kinds = sum(map(len, mine)), len(set().union(*mine))
        count = sum(word in h for h in mine)
        spare = 0.75 * kinds / size
        return max(count - 0.75, 0) / size + spare * sum(word in h for h in held.values()) / total, spare

    want = {w: p(w, 1)[0] / p(w, 0)[0] * p(w, 0)[1] / p(w, 1)[1] for w in set().union(*(held[i] for i in toxic))}
    assert {r["word"]: r["ratio"] for r in found.collect()} == pytest.approx(want)


def test_held_out_labels_rank_well(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    rows = [(r["score"], labels[r["doc_id"]], r["predicted"]) for r in toxicity.scored_documents(spark, data_dir).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert len(rows) == sum(crc32(str(i).encode()) % 4 == 2 for i, t in labels.items() if t is not None)
    bad, fine = ([r for r in rows if r[1] == kind] for kind in (1, 0))
    wins = sum((b[0] > f[0]) + (b[0] == f[0]) / 2 for b in bad for f in fine)
    assert wins / len(bad) / len(fine) >= 0.95
    assert sum(b[2] for b in bad) >= 0.7 * len(bad)
    assert sum(f[2] for f in fine) <= 0.05 * len(fine)


def test_rare_toxic_labels_keep_their_weight(spark, prose):
    rows = [(i, prose(30, i) + (" you blorft" if i % 50 == 0 else ""), int(i % 50 == 0)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = docs.select("toxic", toxicity.toxicity(docs, docs.select("doc_id", "toxic"), max_labelled=400).alias("score")).collect()
    assert min(r["score"] for r in scored if r["toxic"]) > 0.3 > sum(r["score"] for r in scored) / len(scored)
