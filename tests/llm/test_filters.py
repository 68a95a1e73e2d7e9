"""The filter audit against a plain loop over every order and document."""

import re
from itertools import permutations

from pyspark.sql import functions as F

from threadmood.llm import filters


def plain_audit(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    rows = []
    for doc_id, text, source in docs:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            "D": bool(re.search("[#$%&*|]", t)),
            "E": first[t] < doc_id,
        }
        rows.append((source or "", "".join(k for k, v in fails.items() if v), *labels.get(doc_id, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        mine, removed = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                redundant = sum(letter in r[1] for r in mine) - len(gone)
                removed[letter] += len(gone)
                only = sum(r[1] == letter for r in mine)
                out[part, "".join(order), step] = (len(left), len(gone), redundant, only, sum(r[2] for r in gone), sum(r[3] for r in gone))
        for (p, order, step), found in list(out.items()):
            if p == part:
                out[p, order, step] = (*found, removed[order[step - 1]])
    return out


def test_audit_equals_a_plain_loop(spark, prose):
    texts = [None, "", "", prose(250, 1), prose(250, 1), prose(250, 2) + " #", "WORD " * 300, prose(220, 3).upper(), prose(5, 4), "$ " + prose(9, 5), "a " * 250]
    docs = [(i * 7 % 101, texts[i % len(texts)], [None, "", "s1", "s2"][i % 4]) for i in range(90)]
    labels = {i: (int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 101, 2)}
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("mask", F.lit("x")).withColumn("part", F.lit(1))
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] * 2 + [(None, None, None), (1, None, None)], "doc_id long, quality int, toxic int")
    found = filters.audit_filters(df.repartition(3), marks).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(docs, labels)
    assert len(found) == 3 * 600


def test_audit_of_odd_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, None, None)] * 3, "doc_id long, text string, source string")
    assert filters.audit_filters(docs.limit(0), labels).count() == 0
    last = filters.audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last["kept"], last["removed"], last["part"]) == (1, 2, "")
