"""Keep current tables of comments, stories and scores as re-crawls arrive.

* ``upsert_latest``: merge a batch of records into a current table holding
  the latest version (greatest ``retrieved_on``) of each id.  Feeding the
  same records in any batches, in any order, or twice, gives the same table.
* ``ScoredCommentStore``: a scored table keyed by comment id, maintained
  incrementally.  A batch only scores the comments it brings and those whose
  story it brings first, and a comment whose newest version no longer
  qualifies leaves the table.

Only the buckets that a batch touches are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmood.operators.corpus import scoring_candidates, story_key
from threadmood.operators.latest import latest_versions
from threadmood.schemas import COMMENTS, SUBMISSIONS
from threadmood.sources.current import MIN_BUCKETS, CurrentTables

MERGED_SCORED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("cscore", T.LongType()),
        T.StructField("sub_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("sscore", T.LongType()),
        T.StructField("pos", T.DoubleType()),
        T.StructField("neg", T.DoubleType()),
    ]
)


def upsert_latest(tables: CurrentTables, name: str, batch: DataFrame, order: str = "retrieved_on") -> set[int]:
    """Merge ``batch`` into a table by its key; returns the buckets that were rewritten.

    The change is not published yet, so several tables can follow together.
    """
    schema, key = tables.tables[name]
    touched = tables.buckets_of(batch, key)
    merged = latest_versions(tables.read(name, touched).unionByName(batch.select(*schema.fieldNames())), key, order)
    tables.replace(name, merged, touched)
    return touched


class ScoredCommentStore:
    """Current comments, current stories and their scores below ``root``.

    ``scorer`` maps scoring candidates (the columns of
    ``scoring_candidates`` plus ``retrieved_on``) to rows with ``pos`` and
    ``neg``; it is the saved classifiers in production.
    """

    def __init__(self, spark: SparkSession, root: str, scorer: Callable[[DataFrame], DataFrame], buckets: int = MIN_BUCKETS):
        self.spark = spark
        tables = {"comments": (COMMENTS, "id"), "submissions": (SUBMISSIONS, "id"), "scored": (MERGED_SCORED, "id")}
        self.tables = CurrentTables(spark, root, tables, buckets)
        self.scorer = scorer

    def merge(self, comment_batch: DataFrame | None = None, story_batch: DataFrame | None = None) -> DataFrame:
        """Apply one batch of re-crawled comments and/or stories; returns the scored table.

        Comments of the batch are scored, and those that waited for a story of
        the batch.  Comments scored before only take over the story's new
        title and score.
        """
        tables, columns = self.tables, MERGED_SCORED.fieldNames()
        tables.refresh()
        touched: set[int] = set()
        to_score = self.spark.createDataFrame([], COMMENTS)
        known = tables.read("submissions")  # as it was before this batch
        if comment_batch is not None:
            touched = upsert_latest(tables, "comments", comment_batch)
            to_score = tables.read("comments", touched).join(comment_batch.select("id").distinct(), "id", "left_semi")
        if story_batch is not None:
            upsert_latest(tables, "submissions", story_batch)
            arrived = story_batch.select("id").distinct().join(known, "id", "left_anti").select(F.col("id").alias("_tm_story"))
            waiting = tables.read("comments").join(arrived, story_key("link_id") == F.col("_tm_story"), "left_semi")
            to_score = to_score.unionByName(waiting).dropDuplicates(["id"])
            touched = set(range(tables.buckets))  # a story's comments lie in any bucket
        stories = tables.read("submissions")
        fresh = self.scorer(scoring_candidates(to_score, stories, extra=["retrieved_on"])).select(*columns)
        kept = tables.read("scored", touched).join(to_score.select("id"), "id", "left_anti")
        if story_batch is not None:
            now = stories.join(story_batch.select("id").distinct(), "id", "left_semi")
            now = now.select(F.col("id").alias("sub_id"), F.lit(True).alias("_tm_found"), F.col("title").alias("_tm_title"), F.col("score").alias("_tm_score"))
            newer = {"title": F.when(F.col("_tm_found"), F.col("_tm_title")).otherwise(F.col("title")), "sscore": F.when(F.col("_tm_found"), F.col("_tm_score")).otherwise(F.col("sscore"))}
            kept = kept.join(now, "sub_id", "left").withColumns(newer)
        tables.replace("scored", kept.select(*columns).unionByName(fresh), touched)
        tables.publish()
        return tables.read("scored")
