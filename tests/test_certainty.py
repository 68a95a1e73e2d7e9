"""Error bands, steadier rates and lasting shifts on made-up counts."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from threadmood.operators import certainty


def test_thin_states_move_most(spark):
    regions = spark.createDataFrame([(s, s[:2], "state", True) for s in ("Utah", "Ohio", "Iowa", "Texas")], "state_name string, postal_code string, kind string, lower48 boolean")
    counts = {"Utah": (4, 4), "Ohio": (400, 200), "Iowa": (900, 180), "elsewhere": (50, 50)}
    rows = [(s, float(i < k), 1.0) for s, (n, k) in counts.items() for i in range(n)]
    scored = spark.createDataFrame(rows, "author_flair_text string, pos double, neg double")
    found = {r["author_flair_text"]: r for r in certainty.steadier_state_rates(scored, regions).collect()}
    counts.pop("elsewhere")
    assert found.keys() == counts.keys()
    total = sum(n for n, _ in counts.values())
    m = sum(k for _, k in counts.values()) / total
    v = m * (1 - m)
    t = max(0, (sum(n * (k / n - m) ** 2 for n, k in counts.values()) - 2 * v) / (total - sum(n * n for n, _ in counts.values()) / total))
    for state, (n, k) in counts.items():
        assert found[state]["steady_pos"] == pytest.approx(m + (k / n - m) * t / (t + v / n))
        assert found[state]["steady_neg"] == 1.0
    moved = {s: abs(r["steady_pos"] - r["avg_pos"]) for s, r in found.items()}
    assert moved["Utah"] > 10 * max(moved["Ohio"], moved["Iowa"])
    alone = certainty.steadier_state_rates(scored.where("author_flair_text = 'Ohio'"), regions).first()
    assert alone["steady_pos"] == alone["avg_pos"] == 0.5


def test_bands_match_a_long_bootstrap(spark):
    rng, day = random.Random(5), 86_400
    rows = [(s, d * day + 5, float(rng.random() < (s % 5) / 5), 1.0) for s in range(40) for d in range(3) for _ in range(1 + s % 7)]
    rows += [(1, 9 * day, float(i % 2), 0.0) for i in range(10)]
    scored = spark.createDataFrame([(f"s{r[0]}", *r[1:]) for r in rows], "sub_id string, created_utc long, pos double, neg double").repartition(3)
    found = {r["date"].toordinal() - 719163: r for r in certainty.daily_rate_bands(scored).collect()}
    assert sorted(found) == [0, 1, 2, 9]
    assert found[9]["pos_low"] == found[9]["pos_high"] == found[9]["avg_pos"] == 0.5
    draws = np.random.default_rng(1).poisson(1, (20_000, 40))
    for d in range(3):
        sums = np.array([[sum(1 for r in rows if r[0] == s and r[1] // day == d), sum(r[2] for r in rows if r[0] == s and r[1] // day == d)] for s in range(40)])
        n, k = (draws @ sums).T
        low, lower, high, higher = np.quantile(k / n, [0.005, 0.05, 0.95, 0.995])
        assert low <= found[d]["pos_low"] <= lower < high <= found[d]["pos_high"] <= higher
        assert found[d]["neg_low"] == found[d]["neg_high"] == 1.0
        assert found[d]["n_stories"] == 40


def _cost(n, k):
    return 20 - 2 * sum(x * math.log(x / n) for x in (k, n - k) if x)


def test_cuts_equal_a_search_of_all_cuts():
    rng = random.Random(2)
    for _ in range(60):
        size = rng.randint(1, 9)
        n = [rng.randint(1, 40) for _ in range(size)]
        k = [min(x, round(x * rng.choice([0, 0.1, 0.9, 1]))) for x in n]
        cuts = [(0, *c) for r in range(size) for c in combinations(range(1, size), r)]
        price = {c: sum(_cost(sum(n[a:b]), sum(k[a:b])) for a, b in zip(c, (*c[1:], size), strict=True)) for c in cuts}
        best = min(cuts, key=lambda c: (round(price[c], 7), len(c), c))
        assert tuple(certainty.best_stretches(np.array(n, float), np.array(k, float))) == best


def test_a_planted_shift_is_found_and_noise_is_not(spark):
    regions = spark.createDataFrame([("Utah", "UT", "state", True)], "state_name string, postal_code string, kind string, lower48 boolean")
    rng, day = random.Random(3), 86_400
    rows = [("Utah", d * day + i, float(rng.random() < (0.3 if d < 50 else 0.6)), float(rng.random() < 0.5)) for d in range(100) for i in range(20)]
    scored = spark.createDataFrame(rows, "author_flair_text string, created_utc long, pos double, neg double").repartition(4)
    found = sorted(certainty.state_mood_shifts(scored, regions).collect(), key=lambda r: (r["measure"], r["start_date"]))
    assert [r["measure"] for r in found] == ["neg", "pos", "pos"]
    assert abs(found[2]["start_date"].toordinal() - 719163 - 50) <= 2
    assert sum(r["n_rows"] for r in found) == 4000
