"""Text forms against a brute-force version of the rules, on random strings.

The brute force works character by character from the rule statement; the
random strings mix ASCII and accented letters, digits, the six marks, other
symbols, brackets, URL fragments and every kind of whitespace.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import types as T

from threadmood.functions import text

WHITESPACE = (
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
    + ["\x85", "\xa0", " "] + [chr(c) for c in range(0x2000, 0x200B)]
    + [" ", " ", " ", " ", "　"]
)
WS_SET = set(WHITESPACE)
MARK_SET = set(",.!?:;")
PIECES = (
    list("abcxyzQRS0129") + list("éüñç") + list(",.!?:;") + list("-'\"()$%&*#@/\\_") + WHITESPACE
    + ["[", "]", "](http://x.io/a)", "https://a.b/c", "www.q.r", "&gt;", "http", "www."]
)


def brute_tokens(body):
    t = (body or "").lower().replace("\n", " ").replace("\t", " ")
    not_ws = "[^" + "".join(re.escape(c) for c in WHITESPACE) + "]"
    t = re.sub(r"\[(.*)\]\(https?://.*\)", r"\1", t, flags=re.S)
    t = re.sub("https?://" + not_ws + "+", "", t)
    t = re.sub(r"www\." + not_ws + "+", "", t)
    t = t.replace("\\", "")
    runs, cur = [], ""
    for ch in t:
        if ch in WS_SET:
            if cur:
                runs.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        runs.append(cur)
    out = []
    for run in runs:
        idx = [i for i, ch in enumerate(run) if ch.isascii() and ch.isalnum()]
        if not idx:
            out += [ch for ch in run if ch in MARK_SET]
            continue
        out += [ch for ch in run[: idx[0]] if ch in MARK_SET]
        out.append(run[idx[0] : idx[-1] + 1])
        out += [ch for ch in run[idx[-1] + 1 :] if ch in MARK_SET]
    return out


def brute_forms(body):
    toks = brute_tokens(body)
    words = [t for t in toks if t not in MARK_SET]
    clauses, cur = [], []
    for t in toks:
        if t in MARK_SET:
            clauses.append(cur)
            cur = []
        else:
            cur.append(t)
    clauses.append(cur)
    bi = [f"{c[i]}_{c[i + 1]}" for c in clauses for i in range(len(c) - 1)]
    tri = [f"{c[i]}_{c[i + 1]}_{c[i + 2]}" for c in clauses for i in range(len(c) - 2)]
    return [" ".join(toks), " ".join(words), " ".join(bi), " ".join(tri)], clauses


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(20240)
    return [("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40)))) for _ in range(600)] + [None, ""]


def test_forms_equal_brute_force(spark, cases):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("body", T.StringType())])
    df = spark.createDataFrame(list(enumerate(cases)), schema)
    got = {r["i"]: [r[c] for c in text.TEXT_FORMS] for r in text.with_text_forms(df).collect()}
    for i, body in enumerate(cases):
        assert got[i] == brute_forms(body)[0], repr(body)


def test_ngram_counts_follow_clause_lengths(spark, cases):
    df = spark.createDataFrame([(b,) for b in cases], "body string")
    rows = text.with_text_arrays(df).collect()
    for row in rows:
        _, clauses = brute_forms(row["body"])
        assert len(row["bigram_terms"]) == sum(max(len(c) - 1, 0) for c in clauses)
        assert len(row["trigram_terms"]) == sum(max(len(c) - 2, 0) for c in clauses)
        assert not any(m in g.split("_") for g in row["bigram_terms"] for m in MARK_SET)


def test_clauses_drop_empty_runs(spark, cases):
    df = spark.createDataFrame([(b,) for b in cases], "body string")
    arrays = text.with_text_arrays(df)
    got = arrays.select("body", text.clause_array("tokens").alias("clauses")).collect()
    for row in got:
        _, clauses = brute_forms(row["body"])
        assert row["clauses"] == [" ".join(c) for c in clauses if c]


def test_links_are_unwrapped_as_the_greedy_pattern_does(spark):
    from pyspark.sql import functions as F

    from threadmood.functions.sql import register_text_functions
    from threadmood.functions.text import LINK_PATTERN, unwrap_links

    rng = random.Random(8)
    pieces = ["[", "]", "(", ")", "](http://", "](https://", "a", "é", " ", "\n"]  # made-up text
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(4000)]
    texts.append("[a](http://x " * 4000)  # takes hours with a backtracking pattern
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    register_text_functions(spark)
    rows = df.select("t", unwrap_links("t").alias("got"), F.expr("tm_unwrap(t)").alias("sql")).collect()
    for r in rows:
        want = r["t"] if len(r["t"]) > 1000 else re.sub(LINK_PATTERN, r"\1", r["t"])
        assert r["got"] == want == r["sql"]
