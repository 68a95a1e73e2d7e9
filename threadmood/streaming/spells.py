"""Busy spells of stories: when a thread heats up and when it calms down.

The stream keeps one group per story, time slot and comment.  A slot is as long
as the pause that ends a spell, so comments in one slot always belong together
and spells are found from the first and last posting time per slot.  That is
done when the result is read: a late comment that joins two spells leaves only
the joined one, whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmood.operators.corpus import story_key
from threadmood.streaming.io import ChangelogSink, run_to_end, start_stream

#: Seconds without a comment after which a spell is over.
PAUSE = 3_600

_KEYS = ["story_key", "slot", "id"]
POSTINGS = T.StructType(
    [T.StructField("story_key", T.StringType()), T.StructField("slot", T.LongType()), T.StructField("id", T.StringType())]
    + [T.StructField("first", T.LongType()), T.StructField("last", T.LongType())]
)


def _writer(comment_stream: DataFrame, out_dir: str):
    slot = F.floor(F.col("created_utc") / PAUSE).alias("slot")
    postings = comment_stream.groupBy(story_key("link_id").alias("story_key"), slot, "id").agg(
        F.min("created_utc").alias("first"), F.max("created_utc").alias("last")
    )
    return postings.writeStream.outputMode("update").foreachBatch(ChangelogSink(out_dir))


def spells(postings: DataFrame, min_comments: int = 5) -> DataFrame:
    """``story_key, spell_start, spell_end, n_comments`` of spells with at least so many different comments.

    Only one row per slot of a story meets in a window, however many comments it has.
    """
    slots = postings.groupBy("story_key", "slot").agg(F.min("first").alias("opened"), F.max("last").alias("closed"))
    in_order = Window.partitionBy("story_key").orderBy("slot")
    before = F.lag("closed").over(in_order)
    opening = F.when(before.isNull() | (F.col("opened") - before > PAUSE), F.col("opened"))
    dated = slots.withColumn("opening", opening).select(
        "story_key", "slot", F.last("opening", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("start")
    )
    once = postings.join(dated, ["story_key", "slot"]).groupBy("story_key", "start", "id").agg(F.max("last").alias("last"))
    found = once.groupBy("story_key", "start").agg(F.max("last").alias("end"), F.count(F.lit(1)).alias("n_comments"))
    return found.where(F.col("n_comments") >= min_comments).select(
        "story_key", F.timestamp_seconds("start").alias("spell_start"), F.timestamp_seconds("end").alias("spell_end"), "n_comments"
    )


def start_busy_spells(comment_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start following busy spells; read them with ``busy_spells_from``."""
    return start_stream(_writer(comment_stream, out_dir), checkpoint, trigger)


def busy_spells_from(spark: SparkSession, out_dir: str) -> DataFrame:
    """The spells of all comments that have arrived so far."""
    return spells(ChangelogSink(out_dir).latest_rows(spark, POSTINGS, _KEYS))


def stream_busy_spells(comment_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Run the stream to its end and give the spells found."""
    run_to_end(_writer(comment_stream, out_dir), checkpoint)
    return busy_spells_from(comment_stream.sparkSession, out_dir)
