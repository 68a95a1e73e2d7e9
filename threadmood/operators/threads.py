"""Reply trees: who answers whom, how deep, and in what tone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood import workspace
from threadmood.sources.tables import read_parquet, write_parquet

#: What stands before a comment's id where it is named as a parent.
COMMENT_PREFIX = "t1_"


def _written(df: DataFrame) -> DataFrame:
    path = workspace.new_run_dir(df.sparkSession, "thread_trees")
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path)


def thread_trees(comments: DataFrame) -> DataFrame:
    """``id, root_id, depth, n_below`` of every comment; takes unique ``id`` with ``parent_id``.

    ``root_id`` is the comment that opened the branch (its parent is a story
    or unknown), ``depth`` the steps to it and ``n_below`` the replies under
    the comment at any depth.  All three are NULL for comments whose parents
    run in a circle, and for those below them.

    Every round doubles the distance ``up`` looks ahead, so a chain of a
    million replies takes twenty rounds.  After round k, ``root_id`` and
    ``depth`` cover the 2^k - 1 nearest ancestors and ``size`` counts the
    comment and its descendants as far down.  A round in which no comment
    reaches its opener leaves only circles.
    """
    known = comments.select(F.col("id").alias("up"))
    parent = F.when(F.startswith("parent_id", F.lit(COMMENT_PREFIX)), F.substring("parent_id", len(COMMENT_PREFIX) + 1, 2**31 - 1))
    named = comments.select("id", parent.alias("up"))
    linked = named.where("up is not null").join(known, "up", "left_semi").select("id", F.col("up").alias("parent"))
    state = _written(
        comments.select("id").join(linked, "id", "left").select(
            "id", F.col("parent").alias("up"), F.col("id").alias("root_id"), F.lit(0).alias("depth"), F.lit(1).cast("long").alias("size")
        )
    )
    climbing, distance = state.where("up is not null").count(), 1
    while climbing:
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("root_id").alias("far"), F.col("depth").alias("more"))
        below = state.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("below"))
        state = _written(
            state.join(ahead, "up", "left").join(below, "id", "left").select(
                "id", F.col("next").alias("up"), F.coalesce("far", "root_id").alias("root_id"),
                F.when(F.col("far").isNull(), F.col("depth")).otherwise(F.col("more") + distance).alias("depth"),
                (F.col("size") + F.coalesce("below", F.lit(0))).alias("size"),
            )
        )
        left = state.where("up is not null").count()
        if left == climbing:
            break
        climbing, distance = left, 2 * distance
    ends = F.col("up").isNull()
    return state.select(
        "id", F.when(ends, F.col("root_id")).alias("root_id"), F.when(ends, F.col("depth")).alias("depth"), F.when(ends, F.col("size") - 1).alias("n_below")
    )


def reply_rates(scored: DataFrame) -> DataFrame:
    """Rates of replies by the predictions of the comment they answer.

    Takes unique ``id`` with ``parent_id``, ``pos`` and ``neg``.  Replies are
    summed per parent before the join, so a comment with millions of replies
    is one row in it.
    """
    own_name = F.concat(F.lit(COMMENT_PREFIX), "id")
    replies = scored.where(F.col("parent_id") != own_name).groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")
    )
    parents = scored.select(own_name.alias("parent_id"), F.col("pos").alias("parent_pos"), F.col("neg").alias("parent_neg"))
    return replies.join(parents, "parent_id").groupBy("parent_pos", "parent_neg").agg(
        F.sum("n").alias("n_replies"), (F.sum("n_pos") / F.sum("n")).alias("avg_pos"), (F.sum("n_neg") / F.sum("n")).alias("avg_neg")
    )
