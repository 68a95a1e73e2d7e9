"""Streams over comment files added in steps, with a restart between steps."""

from __future__ import annotations

import os
import random
from pyspark.sql import functions as F

from threadmood import schemas
from threadmood.operators import rates
from threadmood.streaming import aggregates, dedup, spells
from threadmood.streaming.io import read_stream


def _with_fake_scores(df):
    n = F.length("body")
    return df.withColumn("pos", F.when(n % 2 == 0, 1.0).otherwise(0.0)).withColumn(
        "neg", F.when(n % 5 == 0, 1.0).otherwise(0.0)
    )


def _stage(scratch_dir, name):
    return f"{scratch_dir}/{name}"


def _deliver(df, staging, incoming, tag):
    """Write ``df`` to ``staging`` and move its Parquet files into the watched folder."""
    df.coalesce(1).write.parquet(staging)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            os.rename(f"{staging}/{name}", f"{incoming}/{tag}-{name}")


def test_daily_rates_survive_restart_and_late_rows(spark, small_dir, scratch_dir):
    comments = spark.read.parquet(f"{small_dir}/comments.parquet").filter(F.col("body").isNotNull())
    incoming = _stage(scratch_dir, "incoming")
    os.makedirs(incoming)
    out, ck = _stage(scratch_dir, "out"), _stage(scratch_dir, "ck")
    for k in range(3):
        chunk = comments.filter(F.pmod(F.col("created_utc"), F.lit(3)) == k)
        _deliver(chunk, _stage(scratch_dir, f"staging{k}"), incoming, f"p{k}")
        stream = _with_fake_scores(read_stream(spark, incoming, schemas.COMMENTS))
        got = aggregates.stream_daily_rates(stream, out, ck)
    want = rates.rates_by_day(_with_fake_scores(comments)).collect()
    got_rows = {r["date"]: (r["avg_pos"], r["avg_neg"]) for r in got.collect()}
    assert got_rows == {r["date"]: (r["avg_pos"], r["avg_neg"]) for r in want}
    assert sum(r["n_rows"] for r in got.collect()) == comments.count()


def test_a_late_first_crawl_replaces_a_later_one(spark, scratch_dir):
    def crawl(comment, at):
        return (comment, "t3_s", "t3_s", "ann", "f", "x", 5, at, 1, 0, 0, None, None, False)

    incoming = _stage(scratch_dir, "incoming")
    os.makedirs(incoming)
    out, ck = _stage(scratch_dir, "out"), _stage(scratch_dir, "ck")
    for k, crawls in enumerate([[("a", 20), ("b", 20)], [("a", 10), ("b", 30)], [("a", 15), ("c", 40)]]):
        rows = spark.createDataFrame([crawl(*c) for c in crawls], schemas.COMMENTS)
        _deliver(rows, _stage(scratch_dir, f"staging{k}"), incoming, f"p{k}")
        got = dedup.stream_dedup_comments(read_stream(spark, incoming, schemas.COMMENTS), out, ck)
    assert {(r["id"], r["retrieved_on"]) for r in got.collect()} == {("a", 10), ("b", 20), ("c", 40)}


def test_story_activity_counts_distinct_authors(spark, scratch_dir):
    rows = [
        ("a", "t3_s1", "t3_s1", "ann", "f", "x", 3600 * 10 + 5, 1, 1, 0, 0, None, None, False),
        ("b", "t3_s1", "t3_s1", "ann", "f", "x", 3600 * 10 + 50, 1, 1, 0, 0, None, None, False),
        ("c", "t3_s1", "t3_s1", "[deleted]", "f", "x", 3600 * 10 + 60, 1, 1, 0, 0, None, None, False),
        ("d", "t3_s1", "t3_s1", "bob", "f", "x", 3600 * 11, 1, 1, 0, 0, None, None, False),
        ("d", "t3_s1", "t3_s1", "bob", "f", "x", 3600 * 11, 1, 1, 0, 0, None, None, False),
    ]
    folder = _stage(scratch_dir, "in")
    os.makedirs(folder)
    _deliver(spark.createDataFrame(rows, schemas.COMMENTS), _stage(scratch_dir, "staging"), folder, "a")
    got = aggregates.stream_story_activity(
        read_stream(spark, folder, schemas.COMMENTS), _stage(scratch_dir, "out"), _stage(scratch_dir, "ck")
    )
    hours = got.select("story_key", (F.col("hour_start").cast("long") / 3600).cast("int").alias("h"), "n_comments", "n_authors")
    result = {(r["story_key"], r["h"]): (r["n_comments"], r["n_authors"]) for r in hours.collect()}
    assert result == {("s1", 10): (3, 1), ("s1", 11): (2, 1)}


def test_continuous_daily_rates_pick_up_new_files(spark, small_dir, scratch_dir):
    comments = spark.read.parquet(f"{small_dir}/comments.parquet").filter(F.col("body").isNotNull())
    incoming = _stage(scratch_dir, "incoming")
    os.makedirs(incoming)
    _deliver(comments.filter("retrieved_on % 2 = 0"), _stage(scratch_dir, "s0"), incoming, "a")
    out, ck = _stage(scratch_dir, "out"), _stage(scratch_dir, "ck")
    stream = _with_fake_scores(read_stream(spark, incoming, schemas.COMMENTS))
    query = aggregates.start_daily_rates(stream, out, ck, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        _deliver(comments.filter("retrieved_on % 2 = 1"), _stage(scratch_dir, "s1"), incoming, "b")
        query.processAllAvailable()
    finally:
        query.stop()
    got = aggregates.daily_rates_from(spark, out)
    assert sum(r["n_rows"] for r in got.collect()) == comments.count()


def test_late_comments_join_busy_spells(spark, scratch_dir):
    # Made-up posting times: spells of steps up to an hour, with pauses just over an hour between them.
    rng = random.Random(8)
    rows = []
    for story in range(12):
        now = 1_500_000_000 + rng.randrange(9_999)
        for i in range(60):
            now += rng.choice([0, 5, 700, 3_599, 3_600, 3_600, 3_601, 9_000])
            rows += [(f"{story}-{i}", f"t3_story{story}", now)] * rng.randint(1, 2)
    want = set()
    for story in range(12):
        times = sorted({(t, i) for i, link, t in rows if link == f"t3_story{story}"})
        cuts = [0] + [k for k in range(1, len(times)) if times[k][0] - times[k - 1][0] > 3_600] + [len(times)]
        want |= {(f"story{story}", times[a][0], times[b - 1][0], b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b - a >= 5}
    rng.shuffle(rows)
    incoming, out, ck = (_stage(scratch_dir, name) for name in ("incoming", "out", "ck"))
    os.makedirs(incoming)
    for k in range(3):
        part = spark.createDataFrame(rows[k::3], "id string, link_id string, created_utc long")
        _deliver(part, _stage(scratch_dir, f"staging{k}"), incoming, f"p{k}")
        got = spells.stream_busy_spells(read_stream(spark, incoming, schemas.COMMENTS), out, ck)
    read = got.select("story_key", F.unix_timestamp("spell_start"), F.unix_timestamp("spell_end"), "n_comments")
    assert len(want) > 20 and sorted(map(tuple, read.collect())) == sorted(want)
