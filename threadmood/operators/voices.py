"""Which authors carry a discussion: those answered by authors who are widely answered themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.operators.threads import COMMENT_PREFIX
from threadmood.sources.tables import stored

DELETED = "[deleted]"
#: Steps planned as one job; each reads the written result of the job before.
STEPS = 10


def leading_voices(comments: DataFrame, follow: float = 0.85, precision: float = 1e-8) -> DataFrame:
    """``author, n_comments, n_answers, influence``; takes unique ``id`` with ``parent_id`` and ``author``.

    A reader picks a random author, then follows with probability ``follow``
    a random answer of that author to the author answered, and otherwise, or
    where the author answered nobody, starts anew.  ``influence`` is the share
    of time spent with each author.  Answers to oneself, and deleted or missing
    authors, do not count.

    Starting anew only scales all shares alike, so the expected visits of a
    single walk are computed until a further step changes none of them by more
    than ``precision`` of its value, and then divided by their total.
    """
    named = comments.where(F.col("author") != DELETED).select("id", "parent_id", "author")
    parents = named.select(F.concat(F.lit(COMMENT_PREFIX), "id").alias("parent_id"), F.col("author").alias("dst"))
    answers = named.join(parents, "parent_id").where("author != dst").groupBy(F.col("author").alias("src"), "dst").agg(F.count(F.lit(1)).alias("n"))
    answers = stored(answers, "voices-answers")
    given = answers.groupBy("src").agg(F.sum("n").alias("given"))
    steps = stored(answers.join(given, "src").select("src", "dst", (F.col("n") / F.col("given") * follow).alias("share")), "voices-steps")
    authors = stored(named.groupBy("author").agg(F.count(F.lit(1)).alias("n_comments")), "voices-authors")

    visits = visits_of_walks(steps, follow, precision)
    received = answers.groupBy(F.col("dst").alias("author")).agg(F.sum("n").alias("n_answers"))
    shares = stored(
        authors.join(visits, "author", "left").join(received, "author", "left").select(
            "author", "n_comments", F.coalesce("n_answers", F.lit(0)).cast("long").alias("n_answers"), F.coalesce("visits", F.lit(1.0)).alias("visits")
        ),
        "voices-shares",
    )
    everything = shares.agg(F.sum("visits")).first()[0] or 1.0
    return shares.select("author", "n_comments", "n_answers", (F.col("visits") / everything).alias("influence"))


def visits_of_walks(steps: DataFrame, follow: float, precision: float) -> DataFrame:
    """``author, visits`` of everyone answered, when one walk starts at every author; all others have the one visit.

    Takes ``src, dst, share``; the shares of a ``src`` add up to ``follow``.
    An author's visits are 1 plus the shares of the visits of those who answer.
    Repeating this shrinks what is missing by ``follow`` a step at worst, and
    soon by an even ratio, so after each job the rest of that series is added
    at once.  Further steps correct what this gets wrong; where it doesn't
    speed things up, it is left out.
    """

    def further(visits: DataFrame) -> DataFrame:
        passed = F.col("share") * F.coalesce("visits", F.lit(1.0))
        return steps.join(visits, F.col("src") == F.col("author"), "left").groupBy(F.col("dst").alias("author")).agg((F.sum(passed) + 1).alias("visits"))

    visits = steps.select(F.col("dst").alias("author")).distinct().withColumn("visits", F.lit(1.0))
    missing, leap = float("inf"), True
    while True:
        last = [visits]
        for _ in range(STEPS):
            last = [*last[-2:], further(last[-1])]
        before, previous, latest = (v.withColumnRenamed("visits", name) for v, name in zip(last, ("before", "previous", "visits"), strict=True))
        change, earlier = F.col("visits") - F.col("previous"), F.col("previous") - F.col("before")
        found = stored(latest.join(previous, "author").join(before, "author").select("author", "visits", change.alias("change"), earlier.alias("earlier")), "voices-visits")
        size = F.abs("change")
        worst, moved, along, square = found.agg(F.max(size / F.col("visits")), F.sum(size), F.sum(F.col("change") * F.col("earlier")), F.sum(F.col("earlier") * F.col("earlier"))).first()
        if worst is None or worst <= precision:
            return found.select("author", "visits")
        leap = leap and moved <= missing * follow**STEPS
        missing = moved
        ratio = min(max(along / square, 0.0), follow) if leap and square else 0.0
        visits = found.select("author", (F.col("visits") + F.col("change") * (ratio / (1 - ratio))).alias("visits"))
