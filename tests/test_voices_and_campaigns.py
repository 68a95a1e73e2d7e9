"""Influence against a dense solution, and copied posts against all pairs; all rows are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadmood.functions.text import with_text_arrays
from threadmood.operators import campaigns, voices


def test_influence_solves_its_equations(spark):
    rng = random.Random(3)
    names = [f"a{i}" for i in range(25)] + ["[deleted]", None]
    rows = [(f"c{i}", f"t1_c{rng.randrange(i)}" if i % 7 and i else "t3_s", rng.choice(names[: 3 + i // 8])) for i in range(200)]
    rows += [("x1", "t1_x2", "pair"), ("x2", "t1_x1", "other"), ("y", "t1_gone", "silent"), ("z", None, "silent")]
    author = {i: a for i, _, a in rows if a not in ("[deleted]", None)}
    people = sorted(set(author.values()))
    flow = np.zeros((len(people), len(people)))
    for i, parent, _ in rows:
        a, b = author.get(i), author.get((parent or "")[3:]) if (parent or "").startswith("t1_") else None
        if a and b and a != b:
            flow[people.index(b), people.index(a)] += 1
    received, given = flow.sum(axis=1), flow.sum(axis=0)
    flow = np.where(given > 0, flow / np.maximum(given, 1), 1 / len(people))
    want = np.linalg.solve(np.eye(len(people)) - 0.85 * flow, np.full(len(people), 0.15 / len(people)))
    found = {r["author"]: r for r in voices.leading_voices(spark.createDataFrame(rows, "id string, parent_id string, author string")).collect()}
    assert sorted(found) == people
    for i, name in enumerate(people):
        assert found[name]["influence"] == pytest.approx(want[i], rel=1e-6)
        assert found[name]["n_answers"] == received[i] and found[name]["n_comments"] == list(author.values()).count(name)
    assert voices.leading_voices(spark.createDataFrame([], "id string, parent_id string, author string")).count() == 0


@pytest.mark.parametrize("shape", ["crowd", "rings", "hubs"])
def test_influence_settles_within_few_jobs(spark, monkeypatch, shape):
    rng, size = random.Random(8), 120
    answered = {
        "crowd": lambda a, k: rng.randrange(size),
        "rings": lambda a, k: a // 3 * 3 + (a + 1) % 3,
        "hubs": lambda a, k: rng.randrange(4) if k else (a + 1) % size,
    }[shape]
    pairs = sorted({(a, b) for a in range(size) for k in range(3) if (b := answered(a, k)) != a})
    flow = np.zeros((size, size))
    for a, b in pairs:
        flow[b, a] = 0.85 / sum(src == a for src, _ in pairs)
    want = np.linalg.solve(np.eye(size) - flow, np.ones(size))
    written, store = [], voices.stored
    monkeypatch.setattr(voices, "stored", lambda df, job: written.append(job) or store(df, job))
    steps = spark.createDataFrame([(f"a{a}", f"a{b}", float(flow[b, a])) for a, b in pairs], "src string, dst string, share double")
    found = {r["author"]: r["visits"] for r in voices.visits_of_walks(steps, 0.85, 1e-8).collect()}
    assert sorted(found) == sorted({f"a{b}" for _, b in pairs})
    assert all(visits == pytest.approx(want[int(name[1:])], rel=1e-6) for name, visits in found.items())
    assert len(written) <= 6


def _posts(spark):
    """Copies, edited copies, and many different posts under one long signature."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(2000)]
    rows, signature = [], rng.choices(words, k=14)
    for _ in range(60):
        text = rng.choices(words, k=rng.randint(14, 60))
        for _ in range(rng.randint(1, 6)):
            edited = list(text)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            rows.append(" ".join(edited))
    rows += ["Buy " + " ".join(words[:30])] * 150 + [" ".join(rng.choices(words, k=12) + signature) for _ in range(150)] + [None, "", "too short", "too short"]
    posts = [(f"{i:04d}", rng.choice(["ann", "bob", "[deleted]", None]), body, i) for i, body in enumerate(rows)]
    return spark.createDataFrame(posts + posts[:20], "id string, author string, body string, created_utc long")


def test_campaigns_match_all_pairs(spark):
    posts = _posts(spark)
    found = {r["id"]: r for r in campaigns.copy_paste_campaigns(posts).collect()}
    grams = {r["id"]: frozenset(r["g"]) for r in with_text_arrays(posts).select("id", F.col("trigram_terms").alias("g")).collect() if len(set(r["g"])) >= 10}
    alike = [(a, b) for a, b in combinations(sorted(grams), 2) if len(grams[a] & grams[b]) >= 0.7 * len(grams[a] | grams[b])]
    root = {i: i for i in grams}
    for a, b in alike:
        if root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    together = [a in found and b in found and found[a]["campaign_id"] == found[b]["campaign_id"] for a, b in alike]
    edited = [t for t, (a, b) in zip(together, alike, strict=True) if grams[a] != grams[b]]
    assert len(edited) > 50 and sum(edited) >= 0.9 * len(edited)
    assert all(t for t, (a, b) in zip(together, alike, strict=True) if grams[a] == grams[b])
    author = {r["id"]: r["author"] for r in posts.collect()}
    for r in found.values():
        members = [i for i, m in found.items() if m["campaign_id"] == r["campaign_id"]]
        assert len({root[i] for i in members}) == 1 and r["campaign_id"] == min(members)
        assert r["n_posts"] == len(members) > 1 and r["n_authors"] == len({author[i] for i in members} - {None, "[deleted]"})
    assert campaigns.copy_paste_campaigns(posts.limit(0)).count() == 0
