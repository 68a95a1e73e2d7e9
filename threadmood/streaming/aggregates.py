"""Running sentiment rates and thread activity over a comment stream.

Each job is a streaming aggregation in update mode written through a
``ChangelogSink``.  No watermark is set: late comments must still count in
their own day or hour, and the number of groups (days, states, story-hours)
is what the state store keeps.  Rates are kept as sums and counts, so the
final mean is exact however many batches contributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmood.functions.columns import utc_date, utc_hour_start
from threadmood.operators.corpus import keep_regions, story_key
from threadmood.streaming.io import ChangelogSink, run_to_end, start_stream

DELETED_AUTHOR = "[deleted]"

_SUMS = T.StructType(
    [
        T.StructField("n_rows", T.LongType()),
        T.StructField("sum_pos", T.DoubleType()),
        T.StructField("sum_neg", T.DoubleType()),
    ]
)


def _sums() -> list:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("pos").alias("sum_pos"),
        F.sum("neg").alias("sum_neg"),
    ]


def _rates(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        *keys,
        "n_rows",
        (F.col("sum_pos") / F.col("n_rows")).alias("avg_pos"),
        (F.col("sum_neg") / F.col("n_rows")).alias("avg_neg"),
    )


DAILY_SCHEMA = T.StructType([T.StructField("date", T.DateType())] + _SUMS.fields)
STATE_SCHEMA = T.StructType([T.StructField("author_flair_text", T.StringType())] + _SUMS.fields)
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("story_key", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("author", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def _daily_groups(scored_stream: DataFrame) -> DataFrame:
    return scored_stream.groupBy(utc_date("created_utc").alias("date")).agg(*_sums())


def _state_groups(scored_stream: DataFrame, regions: DataFrame) -> DataFrame:
    states = keep_regions(scored_stream, regions, "author_flair_text")
    return states.groupBy("author_flair_text").agg(*_sums())


def _activity_groups(comment_stream: DataFrame) -> DataFrame:
    return comment_stream.groupBy(
        story_key("link_id").alias("story_key"),
        utc_hour_start("created_utc").alias("hour_start"),
        "author",
    ).agg(F.count(F.lit(1)).alias("n"))


def _writer(grouped: DataFrame, out_dir: str):
    return grouped.writeStream.outputMode("update").foreachBatch(ChangelogSink(out_dir))


def start_daily_rates(scored_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start maintaining daily sums; read them with ``daily_rates_from``."""
    return start_stream(_writer(_daily_groups(scored_stream), out_dir), checkpoint, trigger)


def daily_rates_from(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``date, n_rows, avg_pos, avg_neg`` of a daily-rates stream."""
    return _rates(ChangelogSink(out_dir).latest_rows(spark, DAILY_SCHEMA, ["date"]), "date")


def stream_daily_rates(scored_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """``date, n_rows, avg_pos, avg_neg`` per UTC day of a scored stream, run to the end."""
    run_to_end(_writer(_daily_groups(scored_stream), out_dir), checkpoint)
    return daily_rates_from(scored_stream.sparkSession, out_dir)


def start_state_rates(
    scored_stream: DataFrame, regions: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
):
    """Start maintaining per-state sums; read them with ``state_rates_from``."""
    return start_stream(_writer(_state_groups(scored_stream, regions), out_dir), checkpoint, trigger)


def state_rates_from(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``author_flair_text, n_rows, avg_pos, avg_neg`` of a state-rates stream."""
    return _rates(ChangelogSink(out_dir).latest_rows(spark, STATE_SCHEMA, ["author_flair_text"]), "author_flair_text")


def stream_state_rates(scored_stream: DataFrame, regions: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """``author_flair_text, n_rows, avg_pos, avg_neg`` per exact state flair, run to the end."""
    run_to_end(_writer(_state_groups(scored_stream, regions), out_dir), checkpoint)
    return state_rates_from(scored_stream.sparkSession, out_dir)


def start_story_activity(comment_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start counting thread activity; read it with ``story_activity_from``."""
    return start_stream(_writer(_activity_groups(comment_stream), out_dir), checkpoint, trigger)


def story_activity_from(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``story_key, hour_start, n_comments, n_authors``.

    The stream keeps one count per (story, hour, author); distinct authors
    are the groups whose author is not ``[deleted]``.  A megathread spreads
    over many such groups, so no single state entry grows with it.
    """
    per_author = ChangelogSink(out_dir).latest_rows(spark, ACTIVITY_SCHEMA, ["story_key", "hour_start", "author"])
    counted = F.when(F.col("author").isNotNull() & (F.col("author") != F.lit(DELETED_AUTHOR)), 1)
    return per_author.groupBy("story_key", "hour_start").agg(
        F.sum("n").cast("bigint").alias("n_comments"), F.count(counted).cast("bigint").alias("n_authors")
    )


def stream_story_activity(comment_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """``story_key, hour_start, n_comments, n_authors`` per story and UTC hour, run to the end."""
    run_to_end(_writer(_activity_groups(comment_stream), out_dir), checkpoint)
    return story_activity_from(comment_stream.sparkSession, out_dir)
