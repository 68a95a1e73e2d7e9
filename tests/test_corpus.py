"""Joins, filters and targets: edge cases built here, and SQL over real tables."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck_for
from threadmood.operators import corpus
from threadmood.plans import jobs


def test_story_key_drops_prefix_and_keeps_twelve(spark):
    df = spark.createDataFrame([("t3_abc",), ("t3_abcdefghijklmnop",), ("t3_",), ("t1_x",), (None,)], "link_id string")
    got = [r[0] for r in df.select(corpus.story_key()).collect()]
    assert got == ["abc", "abcdefghijkl", "", "x", None]


def test_sarcasm_and_quote_filters(spark):
    df = spark.createDataFrame(
        [("sure /s",), ("r/science",), (None,), ("sure /S",), ("&gt; x",), ("x &gt; y",), ("> x",), ("https://site",)],
        "body string",
    )
    kept = sorted(r[0] for r in corpus.accepted_for_scoring(df).collect())
    assert kept == ["> x", "sure /S", "x &gt; y"]


def test_region_filter_is_exact(spark):
    regions = spark.createDataFrame(
        [("Texas", "TX", "state", True), ("District of Columbia", "DC", "district", True),
         ("Puerto Rico", "PR", "territory", False)],
        "state_name string, postal_code string, kind string, lower48 boolean",
    )
    df = spark.createDataFrame(
        [("Texas",), ("District of Columbia",), ("texas",), ("Puerto Rico",), (None,), ("Texas ",), ("TX",)],
        "author_flair_text string",
    )
    kept = sorted(r[0] for r in corpus.keep_regions(df, regions).collect())
    assert kept == ["District of Columbia", "Texas"]
    semi = sorted(r[0] for r in corpus.keep_regions(df, regions, max_inline=1).collect())
    assert semi == kept


def test_targets_are_exact_matches(spark):
    df = spark.createDataFrame([("a", "1"), ("b", "-1"), ("c", "0"), ("d", "1.0"), ("e", None), ("f", " 1")],
                               "Input_id string, labeldjt string")
    got = {r["Input_id"]: (r["pos_label"], r["neg_label"]) for r in corpus.binary_labels(df).collect()}
    assert got == {"a": (1, 0), "b": (0, 1), "c": (0, 0), "d": (0, 0), "e": (0, 0), "f": (0, 0)}


def test_label_join_multiplies_repeats(spark):
    comments = spark.createDataFrame([("x", 1, "hi"), ("x", 1, "hi"), ("y", 2, None)],
                                     "id string, retrieved_on long, body string")
    labels = spark.createDataFrame([("x", "1"), ("x", "-1"), ("z", "1"), (" y", "1")], "Input_id string, labeldjt string")
    pairs = corpus.attach_labels(comments, labels).collect()
    assert len(pairs) == 4 and {r["Input_id"] for r in pairs} == {"x"}


def test_drop_values_keeps_nulls(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.date(2018, 12, 31),), (dt.date(2018, 12, 30),), (None,)], "date date")
    kept = corpus.drop_values(df, "date", [dt.date(2018, 12, 31)]).collect()
    assert len(kept) == 2


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.join_stories, corpus.STORY_PAIRS_SQL),
        (jobs.scoring_candidates, corpus.SCORING_CANDIDATES_SQL),
        (jobs.join_labels, corpus.TRAINING_PAIRS_SQL),
        (jobs.binary_labels, corpus.BINARY_LABELS_SQL),
        (jobs.stage_comments, jobs.STAGED_COMMENTS_SQL),
        (jobs.stage_submissions, jobs.STAGED_SUBMISSIONS_SQL),
        (jobs.stage_hand_labels, jobs.STAGED_HAND_LABELS_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)


def test_filters_reach_the_scan(spark, small_dir):
    plan = jobs.scoring_candidates(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(body)" in plan and "CartesianProduct" not in plan


def test_hot_story_split_gives_the_same_pairs(spark, data_root):
    data_dir = f"{data_root}/odd"
    comments = corpus.project_comments(spark.read.parquet(f"{data_dir}/comments.parquet"))
    stories = spark.read.parquet(f"{data_dir}/submissions.parquet")
    total, hot = corpus.hot_story_counts(comments, 0.01)
    assert hot, "the megathread should count as hot"
    assert all(2 <= n <= 8 for n in corpus.salt_counts(total, hot, 8).values())
    plain = sorted(map(tuple, corpus.with_stories(comments, stories).collect()), key=str)
    for share in (0.01, None, 1.0):
        split = corpus.with_stories_split_hot(comments, stories, share=share)
        assert sorted(map(tuple, split.collect()), key=str) == plain
    nothing = comments.limit(0)
    assert corpus.with_stories_split_hot(nothing, stories).count() == 0


def test_loose_flairs_map_to_their_state(spark):
    regions = spark.createDataFrame(
        [("Texas", "TX", "state", True), ("District of Columbia", "DC", "district", True),
         ("Puerto Rico", "PR", "territory", False)],
        "state_name string, postal_code string, kind string, lower48 boolean",
    )
    flairs = ["Texas", "texas", "TX", "tx", "Texas, USA", " Texas ", "TEXAS,usa", "dc", "Puerto Rico", "Texan", None]
    df = spark.createDataFrame([(f,) for f in flairs], "author_flair_text string")
    got = sorted((r["author_flair_text"], r["state"]) for r in corpus.canonical_regions(df, regions).collect())
    assert got == sorted([(" Texas ", "Texas"), ("TEXAS,usa", "Texas"), ("TX", "Texas"), ("Texas", "Texas"),
                          ("Texas, USA", "Texas"), ("dc", "District of Columbia"), ("texas", "Texas"), ("tx", "Texas")])


def test_a_story_with_a_third_of_all_comments_is_spread(spark):
    from pyspark.sql import functions as F

    n = 30_000
    comments = spark.range(n).select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("t3_hot")).otherwise(F.concat(F.lit("t3_s"), (F.col("id") % 500).cast("string"))).alias("link_id"),
        F.lit("some text").alias("body"),
        F.col("id").alias("created_utc"),
        F.lit(None).cast("string").alias("author_flair_text"),
        F.lit(1).cast("long").alias("score"),
    )
    stories = spark.range(500).select(
        F.concat(F.lit("s"), F.col("id").cast("string")).alias("id"), F.lit("t").alias("title"), F.lit(1).cast("long").alias("score")
    ).unionByName(spark.createDataFrame([("hot", "megathread", 9)], "id string, title string, score long"))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")
    previous = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "false")
    try:
        salted = corpus.with_stories_split_hot(corpus.project_comments(comments), stories)
        sizes = [r["count"] for r in salted.groupBy(F.spark_partition_id()).count().collect()]
        plain = corpus.attach_stories(comments, stories).count()
    finally:
        for k, v in zip(keys, previous):
            spark.conf.set(k, v)
    assert sum(sizes) == plain == n
    assert max(sizes) < n / 3
