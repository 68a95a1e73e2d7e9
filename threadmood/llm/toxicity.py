"""Score texts for toxicity with class-conditional Kneser-Ney models.

Two word models, one of toxic and one of ordinary texts, are learnt from
labelled documents.  Each discounts its own counts and backs off to counts that
both share: in how many documents of the whole corpus a word occurs.  So a word
that few labelled texts hold says little, and an unknown one nothing.  A text
is scored by the likelihood ratio of the two models per word.  The mean over
words is a power mean: few insults in a long harmless text still weigh.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm.common import spread_hash, stored, table

#: Runs of anything but ASCII controls, digits, marks and white space.
LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
DISCOUNT = 0.75
#: Exponent of the mean of likelihood ratios: 1 is the plain mean, a large one the worst word.
POWER = 2
THRESHOLD = 0.3
#: At most about so many labelled documents are used for fitting, half of them of each class.
MAX_LABELLED = 12_000


def word_counts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(word, toxic, ordinary, everywhere): documents that hold the word, per class and over all.

    ``docs`` has doc_id and text, ``chosen`` doc_id, toxic and fits; only
    chosen documents that fit count for a class.
    """
    labelled = docs.join(F.broadcast(chosen.where("fits")), "doc_id", "left")  # at most MAX_LABELLED rows
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0)))
    return labelled.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count("*").alias("everywhere")
    )


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """(word, ratio): how much likelier the toxic model makes each word that labelled texts hold.

    Kneser-Ney with the class as context: p(word | class) is the discounted
    share of the class's counts, and what the discounts spare goes by the
    word's share of all documents.  Ratios are relative to an unknown word's.
    """
    totals = counts.agg(
        F.sum("everywhere").alias("all"), *[F.sum(c).alias(c) for c in ("toxic", "ordinary")],
        *[(DISCOUNT * F.count_if(F.col(c) > 0) / F.sum(c)).alias(f"{c}_spare") for c in ("toxic", "ordinary")],
    ).first()

    def relative(kind: str) -> Column:
        own = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / F.lit(totals[kind])
        return own / F.lit(totals[f"{kind}_spare"]) + F.col("everywhere") / F.lit(totals["all"])

    return counts.where("toxic + ordinary > 0").select("word", (relative("toxic") / relative("ordinary")).alias("ratio"))


def text_evidence(text: str | None, weights: dict[str, float], words: re.Pattern) -> float:
    """Logarithm of the power mean of the words' ratios; 0 without words."""
    found = words.findall((text or "").lower())
    if not found:
        return 0.0
    return float(np.log(sum(weights.get(w, 1.0) for w in found) / len(found))) / POWER


def evidence(ratios: pa.Table, spark: SparkSession):
    """A function of a text column that gives each text's evidence."""
    model = spark.sparkContext.broadcast((ratios["word"].to_pylist(), (ratios["ratio"].to_numpy() ** POWER).tolist()))

    @F.arrow_udf("double")
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, words = dict(zip(*model.value, strict=True)), re.compile(LETTERS)
        for batch in texts:
            yield pa.array([text_evidence(text.as_py(), weights, words) for text in batch], pa.float64())

    return found


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted one-variable logistic fit (ridge-damped Newton steps)."""
    w = np.zeros(2)
    rows = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (weight * (p - y)) + 1e-2 * w
        step = np.linalg.solve(rows.T @ (rows * (weight * p * (1 - p))[:, None]) + 1e-2 * np.eye(2), slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Column:
    """A score column (0 to 1) for ``text``, fitted on the documents that ``labels`` names.

    ``labels`` has doc_id and toxic (0 or 1; other rows are ignored, and a
    document with both counts as toxic).  Of each class at most about half of
    ``max_labelled`` are used, a repeatable random part, which bounds the
    model; three quarters fit the word models and one quarter the step from
    evidence to a probability, weighed back to the classes' true shares.  Null
    and empty texts are scored as texts without evidence.  Without labels of
    both kinds every score is 0.
    """
    spark = docs.sparkSession
    usable = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return F.lit(0.0)
    shares = {kind: min(1.0, max_labelled / 2 / n) for kind, n in sizes.items()}
    share = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    draw = spread_hash(F.lit("label"), "doc_id")
    chosen = stored(usable.where(draw <= share * 2.0**63).withColumn("fits", draw % 4 != 0), "toxicity-labels")
    counts = stored(word_counts(docs.select("doc_id", "text"), chosen), "toxicity-words")
    if not counts.where("toxic > 0").count() or not counts.where("ordinary > 0").count():
        return F.lit(0.0)
    found = evidence(likelihood_ratios(counts).toArrow(), spark)
    judged = docs.select("doc_id", "text").join(F.broadcast(chosen.where("not fits")), "doc_id")
    seen: pd.DataFrame = judged.select("toxic", found("text").alias("evidence")).toPandas()
    if seen["toxic"].nunique() < 2:
        return F.lit(0.0)
    weight = seen["toxic"].map({kind: 1 / s for kind, s in shares.items()}).to_numpy(float)
    slope, offset = _logistic(seen["evidence"].to_numpy(float), seen["toxic"].to_numpy(float), weight / weight.mean())
    return 1 / (1 + F.exp(-(F.lit(slope) * found("text") + F.lit(offset))))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below THRESHOLD, with all their columns."""
    scored = docs.select(F.struct("*").alias("row"), "text")
    return scored.where(toxicity(docs, labels) < THRESHOLD).select("row.*")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out quarter of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, labels.where(~held_out)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
