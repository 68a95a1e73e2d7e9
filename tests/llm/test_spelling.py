"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from threadmood.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [u for u in counts if one_edit(w, u)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda u: (-counts[u], u), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


@pytest.mark.parametrize("indexed", [20_000, 7])  # with 7 words an index, common halves are dealt into slices
def test_variants_equal_all_pairs(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    rng = random.Random(3)
    words = ["".join(rng.choices("abÉ", k=rng.randint(5, 9))) for _ in range(150)] + ["aaaaaa" + c for c in "abcdefghijÿ"]
    seen = [w for w in words for _ in range(int(5 ** rng.uniform(0.5, 4)))]
    df = spark.createDataFrame([(w,) for w in seen] + [(None,), ("",)], "word string").repartition(4)
    counts = {w: n for w, n in Counter(seen).items() if len(w) >= 6 and n >= 5}
    assert set(map(tuple, spelling.group_variants(df).collect())) == plain_variants(counts)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ-x1Y × a_b"), (None, None), (2, "")], "doc_id long, text string")
    assert [r["word"] for r in spelling.words_of(docs).collect()] == ["Été", "ÉtÉ", "x", "y", "×", "a", "b"]
    assert spelling.group_variants(spelling.words_of(docs)).count() == 0


def test_very_long_words(spark):
    words = ["a" * 3000, "a" * 3001, "a" * 2999 + "b", "b" * 3000]
    df = spark.createDataFrame([(w,) for w in words for _ in range(5)], "word string")
    assert {r["word"][-2:]: r["n_near"] for r in spelling.group_variants(df).where("length(word) = 3000").collect()} == {"aa": 2, "ab": 1, "bb": 0}
