"""The corpus operators against brute force, on small made-up documents."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from threadmood.llm import decontamination, hosts, imatch, language, mixing, personal, repeats, sharding, toxicity


def test_mix_meets_targets_and_keeps_columns(spark, documents):
    plan = mixing.plan_mix(documents).collect()
    total = sum(r["source_size"] for r in plan)
    assert sum(r["target"] for r in plan) == pytest.approx(1.5 * total)
    assert all(r["target"] <= 2 * r["source_size"] for r in plan)
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    first = Counter(map(tuple, mixed.collect()))
    assert first == Counter(map(tuple, mixing.mix(documents.repartition(3)).collect()))
    assert mixing.mix(documents.limit(0)).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark, documents):
    rows = sharding.shard(documents, shards=7).collect()
    assert len(rows) == documents.count()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard(documents.limit(0), shards=7).count() == 0


def test_copies_share_a_shard_where_it_has_room(spark):
    docs = spark.createDataFrame([(i, f"text {i if i % 3 else i % 60}") for i in range(600)], "doc_id long, text string")
    homes = sharding.shard(docs, shards=5).groupBy("text").agg(F.count_distinct("shard").alias("n"))
    assert homes.where("n > 1").count() <= 1


def test_pairs_stay_whole_beside_a_huge_text(spark):
    texts = ["huge"] * 1600 + [f"pair {i // 2}" for i in range(2880)] + [f"single {i}" for i in range(320)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rounds in (4, 0):
        rows = sharding.shard(docs, shards=12, rounds=rounds).select("text", "shard").collect()
        assert len({r["shard"] for r in rows if r["text"] == "huge"}) <= 5
        assert len({(r["text"], r["shard"]) for r in rows if r["text"].startswith("pair")}) == 1440
        assert set(Counter(r["shard"] for r in rows).values()) == {400}


def test_sharding_shuffles_whole_rows_once(spark, documents, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sharding.shard(documents, shards=7).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*\brow#", capsys.readouterr().out)) == 1


def test_benchmark_passages_are_found_despite_small_edits(spark, prose):
    item = prose(30, 11)
    edited = item[:40] + "X" + item[41:90] + item[92:]
    texts = [prose(200, 12), prose(50, 13) + " " + item.upper() + " " + prose(50, 14), prose(9, 15) + edited, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.leaked_passages(docs, bench).collect()}
    assert found.keys() == {1, 2} and {r["item_id"] for r in found.values()} == {5}
    assert texts[1][found[1]["start"] : found[1]["end"]].strip().lower() == item
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, bench).collect()} == {0, 3, 4}


def test_short_benchmark_texts_are_found_despite_edits():
    item = "which river runs by the old mill?!"
    edited = item[:11] + "#" + item[12:22] + "#" + item[23:]
    found = decontamination.PassageIndex([item]).search("so then: " + edited + " and so on")
    assert [(r["item"], r["edits"]) for r in found] == [(0, 2)]


def test_shortest_benchmark_texts_must_occur_unchanged():
    index = decontamination.PassageIndex(["Who wrote it?", "twelve apes", "yes", "", None])
    found = {t: [(r["item"], t[r["start"] : r["end"]]) for r in index.search(t)] for t in (
        "é: who wrote\tit? he", "who wrote at?", "twelve apes", "twelve apesx twelve apes!", "stwelve apes", " Yes", "oh yes", "", "   "
    )}
    assert [f for f in found.values()] == [
        [(0, "who wrote\tit?")], [], [(1, "twelve apes")], [(1, "twelve apes")], [], [(2, " Yes")], [], [], []
    ]


@pytest.mark.parametrize("gathered", [2_000_000, 300])
def test_repeats_match_brute_force(spark, prose, monkeypatch, gathered):
    monkeypatch.setattr(repeats, "GATHERED", gathered)
    shared, rng = prose(90, 1), random.Random(2)
    texts = [None, "", "x" * 399, "y" * 400, "y" * 400, "ab" * 600]
    texts += [prose(rng.randint(0, 60), i) + shared[rng.randint(0, 200) :] + prose(9, i + 50) for i in range(25)]
    texts += [prose(70, i) + (shared if i % 3 else "") + prose(20, i + 500) for i in range(100, 190)]  # most texts hold it
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    for r in repeats.without_repeats(docs).collect():
        b = data[r["doc_id"]]
        gone = {i + k for i in range(len(b) - 399) if seen[b[i : i + 400]] > 1 for k in range(400)}
        assert bytes(r["kept"]) == bytes(c for i, c in enumerate(b) if i not in gone)
        assert r["n_spans"] == sum(i - 1 not in gone for i in gone)


def test_toxic_texts_score_higher(spark, prose):
    rows = [(i, prose(40, i) + (" you blorft and grumpf" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 300").select("doc_id", "toxic")
    scored = docs.select("doc_id", "toxic", toxicity.toxicity(docs, labels).alias("score")).where("doc_id >= 300").collect()
    assert min(r["score"] for r in scored if r["toxic"]) > max(r["score"] for r in scored if not r["toxic"])
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 400


def test_fingerprints_survive_edits(prose):
    import numpy as np

    band = np.ones(1 << imatch.TERM_BITS, bool)
    text = prose(300, 1)
    a, b, c = (imatch.fingerprint(t, band) for t in (text, text[:-200] + prose(30, 2), prose(300, 3)))
    assert imatch.likeness(a, a) == 1 and imatch.likeness(a, b) > 0.4 > 0.2 > imatch.likeness(a, c)
    assert imatch.fingerprint(None, band) == imatch.fingerprint("", band)


def test_next_document_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(imatch, "RANGE_ROWS", 7)
    docs = spark.createDataFrame([(i * 3, f"t{i}") for i in range(50)], "doc_id long, text string").repartition(6)
    found = {r["text"]: r["next_text"] for r in imatch.with_next(docs, ["text"]).collect()}
    assert found == {f"t{i}": f"t{(i + 1) % 50}" for i in range(50)}


def test_next_document_of_large_ids(spark, monkeypatch):
    monkeypatch.setattr(imatch, "RANGE_ROWS", 7)
    ids = sorted(i * 0x9E3779B97F4A7C15 % 2**64 - 2**63 for i in range(1, 51))
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(6)
    found = {r["doc_id"]: r["next_text"] for r in imatch.with_next(docs, ["text"]).collect()}
    assert found == {a: str(b) for a, b in zip(ids, ids[1:] + ids[:1], strict=True)}


def test_rules_and_link_trust(spark):
    pages = [
        (1, "http://A.org/x", None), (2, "https://a.example.org/es/1", ""), (3, "http://b.com/de/", '<a href="http://c.net/">'),
        (4, "http://c.net/?q", '<a href="//b.com/de">'), (5, None, None), (6, "no scheme", None), (7, "http://d.org/a", '<a href="http://e.net">'), (8, "http://e.net", ""),
    ]
    rows = hosts.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert got[1] == ("a.org", "/x", "org/", "allow") and got[2][2:] == ("example.org/es/", "block")
    assert got[4] == ("c.net", "/", None, "block") and got[8] == ("e.net", "", None, "allow")
    assert got[5] == got[6] == ("", "", None, "allow")


def test_plain_personal_data_matches_the_patterns():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choice("a.@+1203-( )%é") for _ in range(rng.randint(0, 40)))
        want = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in personal.plain_spans(text) if s[2] in ("email", "ip")] == sorted(want, key=lambda s: (s[0], s[2] == "ip"))


def test_size_counts_ascii_white_space_only(spark):
    df = spark.createDataFrame([("a b\x0bc d",), (None,)], "t string")
    assert [r[0] for r in df.select(mixing.word_count(F.col("t"))).collect()] == [3, 0]


def test_page_language_follows_text_and_neighbours(spark):
    # Made-up languages with letters of their own.
    def say(letters, n, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))

    kinds = {"aa": "abcde", "bb": "vwxyz"}
    docs = [(say(letters, 80, i), lang) for lang, letters in kinds.items() for i in range(20)] + [(None, "aa"), ("abc", None)]
    pages = [
        (i, f"http://{lang}{i % 4}.org/{i}", f"<html lang='{lang}'><script>zzz</script><p>{say(kinds[lang], 30, i + 99)}</p>")
        for i, lang in enumerate(["aa", "bb"] * 20)
    ]
    pages += [(100, "http://bb1.org/empty", "<html>"), (101, None, None), (101, None, None)]
    read = spark.createDataFrame(pages, "page_id long, url string, html string")
    known = spark.createDataFrame(docs, "text string, lang string")
    found = language.identify(read, known).collect()
    assert len(found) == len(pages)
    got = {r["page_id"]: r["lang"] for r in found}
    assert all(got[i] == ("aa", "bb")[i % 2] for i in range(40))
    assert got[100] == "bb"  # only its host speaks for it
    assert {r["lang"] for r in language.identify(read, known.limit(0)).collect()} == {None}
    assert language.identify(read.limit(0), known).count() == 0


def test_random_field_adds_unusual_forms_and_keeps_plain_ones(spark):
    # All numbers and addresses are made up for the test.
    rng = random.Random(4)

    def phone():
        return f"+1 {rng.randint(200, 999)} {rng.randint(200, 999)} {rng.randint(1000, 9999)}"

    rows = [(i, f"please call {phone()} before {rng.randint(1, 12)} o'clock, room {rng.randint(1, 900)}") for i in range(300)]
    rows += [(1000, "please call 1.415.555.2671 before noon"), (1001, "mail ann@mail.example now"), (1002, None), (1003, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal.personal_data(docs).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["plain"].startswith("phone:12:") for i in range(300))
    assert all(set(filter(None, r["plain"].split(","))) <= set(r["spans"].split(",")) for r in found.values())
    assert found[1000]["plain"] == "" and found[1000]["spans"] == "phone:12:26"
    assert found[1001]["plain"] == "email:5:21" and found[1002]["spans"] == found[1003]["spans"] == ""
