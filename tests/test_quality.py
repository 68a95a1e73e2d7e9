"""Validation, label audits and latest-version merges."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck_for
from threadmood import schemas
from threadmood.operators import quality
from threadmood.plans import jobs, upserts
from threadmood.sources.current import CurrentTables


def test_comment_rules_in_order(spark):
    df = spark.createDataFrame(
        [("a", 1, None, "t3_x"), ("b", 2, None, "bad"), ("c", 3, "", "t3_"), ("d", 4, "[deleted]", "t1_x"),
         ("e", 5, "[removed]", "t3_abc")],
        "id string, retrieved_on long, body string, link_id string",
    )
    clean, bad = quality.validate_comments(df)
    got = {r["id"]: r["reason"] for r in bad.collect()}
    assert got == {"a": "null_body", "b": "null_body", "c": "bad_link", "d": "bad_link"}
    assert [r["id"] for r in clean.collect()] == ["e"]


def test_label_rules(spark):
    comments = spark.createDataFrame([("x", 1), ("x", 2)], "id string, retrieved_on long")
    labels = spark.createDataFrame(
        [("x", "1"), ("x", " 1"), ("x", None), ("y", "1"), ("x", "0"), ("x", "-1"), ("x", "N/A")],
        "Input_id string, labeldjt string",
    )
    clean, bad = quality.validate_hand_labels(labels, comments)
    assert sorted((r["labeldjt"] or "", r["reason"]) for r in bad.collect()) == [
        ("", "bad_label"), (" 1", "bad_label"), ("1", "unknown_comment"), ("N/A", "bad_label")]
    assert clean.count() + bad.count() == labels.count()


def test_conflicts_count_null_as_a_value(spark):
    labels = spark.createDataFrame(
        [("a", "1"), ("a", "1"), ("b", "1"), ("b", None), ("c", "-1"), ("c", "1"), ("c", "1"), ("d", None), ("d", None)],
        "Input_id string, labeldjt string",
    )
    got = {r["Input_id"]: (r["n_rows"], r["labels"], r["has_null"]) for r in quality.label_conflicts(labels).collect()}
    assert got == {"b": (2, ["1"], True), "c": (3, ["-1", "1"], False)}


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.label_balance, quality.LABEL_BALANCE_SQL),
        (jobs.label_conflicts, quality.LABEL_CONFLICTS_SQL),
        (jobs.validate_comments, quality.COMMENT_QUARANTINE_SQL),
        (jobs.validate_hand_labels, quality.LABEL_QUARANTINE_SQL),
    ],
)
def test_jobs_match_sql_on_odd_rows(spark, data_root, job, sql):
    data_dir = f"{data_root}/odd"
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)


def _comment_table(spark, path):
    return CurrentTables(spark, path, {"comments": (schemas.COMMENTS, "id")})


def test_upserts_in_any_batches_any_order_twice(spark, small_dir, scratch_dir):
    comments = spark.read.parquet(f"{small_dir}/comments.parquet")

    def upserted(path, *batches):
        for batch in batches:
            tables = _comment_table(spark, path)
            upserts.upsert_latest(tables, "comments", batch)
            tables.publish()
        return sorted(map(tuple, _comment_table(spark, path).read("comments").collect()))

    late = comments.filter("retrieved_on % 3 = 0")
    early = comments.filter("retrieved_on % 3 <> 0")
    assert upserted(f"{scratch_dir}/one", comments) == upserted(f"{scratch_dir}/many", late, early, late)
    assert len(_comment_table(spark, f"{scratch_dir}/many").versions()) == 3


def test_upsert_rewrites_only_the_buckets_it_touches(spark, small_dir, scratch_dir):
    tables = _comment_table(spark, scratch_dir)
    comments = spark.read.parquet(f"{small_dir}/comments.parquet")
    upserts.upsert_latest(tables, "comments", comments)
    tables.publish()
    before = dict(tables.places["comments"])
    upserts.upsert_latest(tables, "comments", comments.limit(1))
    assert _comment_table(spark, scratch_dir).places["comments"] == before  # not published yet
    tables.publish()
    after = _comment_table(spark, scratch_dir)
    assert sum(before[b] != place for b, place in after.places["comments"].items()) == 1
    assert len(after.outdated_files()) == 1
    upserts.upsert_latest(tables, "comments", comments.limit(0))
    tables.publish()
    assert len(tables.versions()) == 2


def test_label_agreement_counts_doubly_rated_comments(spark):
    labels = spark.createDataFrame(
        [("a", "1"), ("a", "1"), ("b", "1"), ("b", "-1"), ("c", "-1"), ("d", None), ("d", None)],
        "Input_id string, labeldjt string",
    )
    got = {r["labeldjt"]: (r["n_comments"], r["n_agree"], r["agreement"]) for r in quality.label_agreement(labels).collect()}
    assert got == {"1": (2, 1, 0.5), "-1": (1, 0, 0.0), None: (1, 1, 1.0)}


def _fake_scorer(df):
    from pyspark.sql import functions as F

    n = F.length("body")
    return df.withColumn("pos", (n % 2).cast("double")).withColumn("neg", (n % 3 == 0).cast("double"))


def test_scored_store_merges_in_any_order(spark, data_root, scratch_dir):
    comments = spark.read.parquet(f"{data_root}/odd/comments.parquet")
    stories = spark.read.parquet(f"{data_root}/odd/submissions.parquet")
    one = upserts.ScoredCommentStore(spark, f"{scratch_dir}/one", _fake_scorer)
    expected = sorted(map(tuple, one.merge(comments, stories).collect()), key=str)
    assert len({r[0] for r in expected}) == len(expected)
    many = upserts.ScoredCommentStore(spark, f"{scratch_dir}/many", _fake_scorer)
    late_c, early_c = comments.filter("retrieved_on % 2 = 0"), comments.filter("retrieved_on % 2 = 1")
    late_s, early_s = stories.filter("retrieved_on % 2 = 0"), stories.filter("retrieved_on % 2 = 1")
    many.merge(late_c, None)
    many.merge(None, late_s)
    many.merge(early_c, early_s)
    got = many.merge(late_c, late_s)
    assert sorted(map(tuple, got.collect()), key=str) == expected
