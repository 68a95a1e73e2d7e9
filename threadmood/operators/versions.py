"""Join each row to the version of another record that held at the row's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.columns import SECONDS_PER_DAY
from threadmood.operators.corpus import story_key


def story_at_posting(comments: DataFrame, crawls: DataFrame) -> DataFrame:
    """Each comment with its story's newest crawl not after the comment.

    Gives ``id, created_utc, story_key, crawled_at, sscore, num_comments,
    age_seconds``; the last four are null if the story was never crawled or
    only later.  Crawls are ``story_id, crawled_at, score, num_comments``;
    repeats count once.

    Comments meet crawls by story and day, so a thread that runs for months is
    spread over its days.  A day without crawls before a comment takes over
    the last version of the days before.
    """
    day = F.floor(F.col("at") / SECONDS_PER_DAY)
    asked = comments.select("id", "created_utc", story_key("link_id").alias("story_key"), F.col("created_utc").alias("at")).withColumn("day", day).drop("at")
    version = F.struct(F.col("crawled_at").alias("crawled_at"), F.col("score").alias("sscore"), "num_comments")
    seen = crawls.select(F.col("story_id").alias("story_key"), F.col("crawled_at").alias("at"), version.alias("version")).withColumn("day", day)
    days = seen.groupBy("story_key", "day").agg(F.array_sort(F.collect_set("version")).alias("versions"))
    days = days.join(asked.select("story_key", "day").distinct(), ["story_key", "day"], "full")
    before = Window.partitionBy("story_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.get("versions", F.size("versions") - 1), ignorenulls=True).over(before)
    known = days.select("story_key", "day", F.array_compact(F.concat(F.array(carried), F.coalesce("versions", F.array().cast("array<struct<crawled_at:bigint,sscore:bigint,num_comments:bigint>>")))).alias("versions"))
    found = asked.join(known, ["story_key", "day"], "left").withColumn("held", F.filter("versions", lambda v: v["crawled_at"] <= F.col("created_utc")))
    last = F.get("held", F.size("held") - 1)
    return found.withColumn("version", last).select("id", "created_utc", "story_key", "version.*", (F.col("created_utc") - F.col("version.crawled_at")).alias("age_seconds"))
