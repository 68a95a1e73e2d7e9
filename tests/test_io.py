"""Staging, report files, resumable scoring and SQL text functions."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmood import schemas
from threadmood.functions import sql as sql_functions
from threadmood.functions.text import with_text_forms
from threadmood.plans import scoring
from threadmood.sources.reports import read_report, write_report
from threadmood.sources.staging import stage_table


def test_json_staging_quarantines_bad_records(spark, scratch_dir):
    src = f"{scratch_dir}/raw.json"
    # Made-up story records for the test, one with a wrong type and one deliberately broken line.
    with open(src, "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"id": "s1", "title": "  Quotes \"and\", commas ", "score": 5}) + "\n")
        fh.write(json.dumps({"id": "s2", "title": "Bad score", "score": "many"}) + "\n")
        fh.write("{not json\n")
        fh.write(json.dumps({"id": "s3", "title": "", "score": None}) + "\n")
    staged = stage_table(spark, src, schemas.SUBMISSIONS, f"{scratch_dir}/stories", fmt="json")
    assert sorted(r["id"] for r in staged.table.collect()) == ["s1", "s3"]
    assert staged.table.filter("id = 's1'").first()["title"] == '  Quotes "and", commas '
    assert staged.table.filter("id = 's3'").first()["title"] == ""
    assert staged.quarantine.count() == 2
    with pytest.raises(Exception):
        stage_table(spark, src, schemas.SUBMISSIONS, f"{scratch_dir}/stories", fmt="json")


def test_parquet_staging_with_wrong_types(spark, scratch_dir):
    raw = spark.createDataFrame([("c1", "12"), ("c2", "x"), ("c3", None)], "id string, score string")
    raw.write.parquet(f"{scratch_dir}/raw")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("score", T.LongType())])
    staged = stage_table(spark, f"{scratch_dir}/raw", schema, f"{scratch_dir}/out")
    assert sorted(map(tuple, staged.table.collect()), key=str) == [("c1", 12), ("c3", None)]
    assert [r["reason"] for r in staged.quarantine.collect()] == ["bad_type:score"]


def test_csv_staging_keeps_text(spark, scratch_dir):
    src = f"{scratch_dir}/labels.csv"
    # Made-up label rows for the test, with the spacing and number forms raw files carry.
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("Input_id,labeldem,labelgop,labeldjt\n a1,0,0, 1\na2,0,0,1.0\na3,0,0,\n")
    staged = stage_table(spark, src, schemas.HAND_LABELS, f"{scratch_dir}/labels", fmt="csv")
    got = sorted((r["Input_id"], r["labeldjt"]) for r in staged.table.collect())
    assert got == [(" a1", " 1"), ("a2", "1.0"), ("a3", None)]


def test_report_csv_round_trip_is_exact(spark, scratch_dir):
    titles = ['plain', 'has, comma', 'has "quotes"', '  edge spaces  ', 'line\nbreak', 'cr\r\nlf', 'emoji 🇺🇸 ünï', '']
    df = spark.createDataFrame([(t, i / 7.0, 1 / 3.0 + i) for i, t in enumerate(titles)],
                               "title string, avg_pos double, avg_neg double")
    path = f"{scratch_dir}/report"
    write_report(df, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = read_report(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    with pytest.raises(Exception):
        write_report(df, path)
    write_report(df, path, mode="overwrite")


def test_scoring_in_units_resumes_without_loss_or_doubles(spark, small_dir, scratch_dir):
    rows = spark.read.parquet(f"{small_dir}/comments.parquet").select(
        "id", "created_utc", "author_flair_text", F.col("score").alias("cscore"), F.lit("s").alias("sub_id"),
        F.lit("t").alias("title"), F.lit(1).cast("long").alias("sscore"), "body")

    def scorer(df):
        n = F.length("body")
        return df.withColumn("pos", (n % 2).cast("double")).withColumn("neg", (n % 3 == 0).cast("double")).select(*schemas.SCORED_COLUMNS)

    job = f"{scratch_dir}/job"
    assert scoring.score_in_units(spark, rows, scorer, job, units=5, stop_after=2) is None
    assert scoring.score_in_units(spark, rows, scorer, job, units=5, stop_after=1) is None
    done = scoring.score_in_units(spark, rows, scorer, job, units=3)  # the staged five units count
    whole = scorer(rows)
    assert sorted(map(tuple, done.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_sql_text_functions_equal_dataframe_forms(spark, data_root):
    comments = spark.read.parquet(f"{data_root}/odd/comments.parquet")
    sql_functions.register_sql(spark, odd_comments=comments)
    via_sql = sql_functions.text_forms_sql(spark, "odd_comments")
    via_df = with_text_forms(comments.select("id", "retrieved_on", "body")).drop("body")
    assert sorted(map(tuple, via_sql.collect()), key=str) == sorted(map(tuple, via_df.collect()), key=str)


def test_shuffle_partitions_follow_the_shuffled_size():
    from threadmood.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(1024**4) == 4096
    assert shuffle_partitions_for(100 * 1024**4) == 20_000


def test_units_read_only_their_partition(spark, scratch_dir):
    df = spark.range(100).select(F.col("id").cast("string").alias("id"), (F.col("id") % 4).cast("int").alias("unit"))
    df.write.partitionBy("unit").parquet(f"{scratch_dir}/staged")
    one = spark.read.parquet(f"{scratch_dir}/staged").filter(F.col("unit") == 2)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(unit" in plan and "= 2)" in plan
    assert one.count() == 25
