"""Mix sources to target weights by weighted fair queueing.

The documents of a source queue up in a shuffled but repeatable order.  Each
gets a virtual finish time: the words its source has sent by then, divided by
the source's target.  Taking documents in order of finish time serves every
source at the rate of its target, and the mix ends where the total budget is
spent.  A source may be sent twice (two epochs) where its target asks for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.llm.common import WORD_PATTERN, running_total, spread_hash, stored, table

EPOCHS = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _queue_columns() -> list[Column]:
    """Queue of the source (never null) and the repeatable place in it."""
    return [
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("queue"),
        spread_hash(F.lit("mix"), "doc_id", "text").alias("place"),
    ]


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Target words per source, from (queue, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` of all words by them.  A target stops at ``EPOCHS`` times its
    source; what is cut off goes to the others by weight.  That is the level L
    at which the sum of min(cap, L * weight) is the budget: with sources sorted
    by cap / weight, L follows from sums over the sources before and after.
    The input has one narrow row per source, so one window holds it.
    """
    by_name = Window.orderBy(F.col("queue") == "", "queue")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.select(
        "queue",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.lit(float(EPOCHS)) * F.col("source_size")).alias("cap"),
    )
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "queue")
    everything = Window.partitionBy()
    level = (
        F.least(F.lit(share), F.lit(float(EPOCHS))) * F.sum("source_size").over(everything)
        - F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    # The first source whose cap is not reached sets the level; it falls from there on.
    return levels.withColumn("level", F.max(fits).over(everything)).select(
        "queue",
        "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5
) -> DataFrame:
    """Where the mix stops in each source's queue.

    Takes documents with doc_id, text and source (any of them may be null) and
    returns one row per source: queue, source_size, target, and stops, the last
    place taken in each epoch (-1: none).  Only sizes and hashes are shuffled,
    never text.
    """
    sized = stored(docs.select(*_queue_columns(), word_count(F.col("text")).alias("size")), "mix-sizes")
    sizes = sized.groupBy("queue").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share), "mix-targets")
    sent = running_total(sized, "queue", "place", "size", "sent").join(targets, "queue")
    finish = (F.col("epoch") * F.col("source_size") + F.col("sent")) / F.greatest("target", F.lit(1e-9))
    # At time 1 every source has sent its target, so the budget ends close to it.
    copies = (
        sent.select("*", F.explode(F.array(*[F.lit(e) for e in range(EPOCHS)])).alias("epoch"))
        .withColumn("finish", finish)
        .where("finish < 2")
        .select(
            "queue", "epoch", "place", "size",
            F.lit(0).alias("mix"),
            (F.col("finish") * F.lit(float(2**62))).cast("long").alias("time"),
        )
    )
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    taken = (
        running_total(copies, "mix", "time", "size", "spent", bits=12)
        .where(F.col("spent") <= budget + 1)
    )
    stops = taken.groupBy("queue").agg(
        *[F.max(F.when(F.col("epoch") == e, F.col("place"))).alias(f"stop{e}") for e in range(EPOCHS)]
    )
    last = [F.coalesce(F.col(f"stop{e}"), F.lit(-1)) for e in range(EPOCHS)]
    return stored(
        targets.join(stops, "queue", "left").select(
            "queue", "source_size", "target", F.array(*last).alias("stops")
        ),
        "mix-plan",
    )


def _times_taken() -> Column:
    return F.size(F.filter("stops", lambda stop: F.col("place") <= stop))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it (0, 1 or 2 times).

    Keeps the columns of ``docs`` whatever their names.  Rows that are equal in
    doc_id and text are taken alike.  An empty table gives an empty mix.
    """
    plan = plan_mix(docs, weights, share)
    queued = docs.select(F.struct("*").alias("row"), *_queue_columns())
    copies = F.explode(F.array_repeat("row", _times_taken())).alias("row")
    return queued.join(plan, "queue").select(copies).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's target."""
    docs = table(spark, data_dir, "documents")
    sized = docs.select("doc_id", *_queue_columns(), word_count(F.col("text")).alias("size"))
    return sized.join(plan_mix(docs), "queue").select(
        "doc_id", "size", "source_size", "target", (_times_taken() * F.col("size")).alias("taken")
    )
