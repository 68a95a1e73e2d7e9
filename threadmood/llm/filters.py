"""Audit how quality filters interact: what each removes alone and in every order.

Documents are first reduced to cells: how many of each source fail the same
set of filters.  A recursive query then extends filter prefixes by every unused
filter, carrying the bits applied so far; each level says what that step does
to each set of failures.  Joined to the cells, this gives the counts of every
order without reading a document again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.llm.common import WORD_PATTERN, stored, table

MIN_WORDS = 200
#: Fewer distinct words than this percentage of all words fail.
MIN_DISTINCT = 50
#: More capital letters than this percentage of all characters fail.
MAX_CAPITALS = 2
MARKS = "[#$%&*|]"
#: The letter of the filter for copies, which looks at the whole table.
COPIES = "E"

STEPS_SQL = """
WITH RECURSIVE steps (prefix, letter, applied, step, mask, kept, removed, redundant, only) AS (
  SELECT '', '', 0, 0, mask, true, false, false, false FROM {masks}
  UNION ALL
  SELECT concat(prefix, next), next, applied | 1 << place, step + 1, mask,
         mask & (applied | 1 << place) = 0,
         mask & 1 << place != 0 AND mask & applied = 0,
         mask & 1 << place != 0 AND mask & applied != 0,
         mask = 1 << place
  FROM steps LATERAL VIEW posexplode(split(:letters, '')) AS place, next
  WHERE applied & 1 << place = 0
)
SELECT * FROM steps WHERE step > 0
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Per filter letter, whether it removes ``text`` by its own."""
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
        "C": 100 * capitals > MAX_CAPITALS * F.length(text),
        "D": text.rlike(MARKS),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, bits: dict[str, int]) -> DataFrame:
    """(part, mask, n, good, toxic): documents of each source that fail the filters in mask.

    Copies are told from first documents without a join: every document counts
    as a copy, then the first of each distinct text moves to the cell without
    that bit.  Both sums combine before the shuffle, however common a text is.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, bits[letter]).otherwise(0) for letter, fails in text_failures(text).items()), F.lit(0))
    slim = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    cell = ["part", "mask", "good", "toxic"]
    marked = stored(slim.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-failures")
    all_docs = marked.groupBy(*cell).agg(F.count("*").alias("n"))
    firsts = marked.groupBy("digest").agg(F.min(F.struct("doc_id", *cell)).alias("first")).groupBy(*[F.col(f"first.{c}") for c in cell]).agg(F.count("*").alias("n"))
    copy = F.col("mask").bitwiseOR(bits[COPIES]).alias("mask")
    moved = [all_docs.select("part", copy, "good", "toxic", "n"), firsts, firsts.select("part", copy, "good", "toxic", -F.col("n"))]
    counts = moved[0].union(moved[1]).union(moved[2]).groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )
    return counts


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every filter order, per source.

    ``docs`` has doc_id, text and source; ``labels`` has doc_id, quality and
    toxic.  A null source is the empty string, a null text an empty text, and a
    missing label is neither good nor toxic.  The first of equal texts is the one with the smallest doc_id (null
    before all others; of repeated ids only one row counts as first).  Repeated
    labels count as 1 if any of them is 1.  Other columns play no part; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    letters = [*text_failures(F.lit("")), COPIES]
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    cells = stored(failure_cells(docs, labels, bits), "filter-cells")
    steps = stored(spark.sql(STEPS_SQL, {"letters": "".join(letters)}, masks=cells.select("mask").distinct()), "filter-steps")

    def total(amount: str, flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col(amount)).otherwise(0))

    # At most 32 sets of failures times 325 prefixes, so the steps can be broadcast.
    effects = cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "letter", "step").agg(
        total("n", "kept").alias("kept"),
        total("n", "removed").alias("removed"),
        total("n", "redundant").alias("redundant"),
        total("n", "only").alias("unique_fails"),
        total("good", "removed").alias("good_lost"),
        total("toxic", "removed").alias("toxic_lost"),
    )
    orders = steps.where(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    places = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))).withColumn("prefix", F.expr("left(filter_order, step)"))
    everywhere = Window.partitionBy("part", "letter")
    return effects.join(F.broadcast(places), ["prefix", "step"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(everywhere).alias("shapley"),
    )


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit over all documents of a folder, per source."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
