"""Training pairs, the feature vocabulary and binary feature sets.

The vocabulary is every term found in at least ``min_df`` labelled comments,
ranked by total count (then by term), capped at ``max_terms``.  It is computed
with one explode and one aggregation: each bag is sorted so a term's first
occurrence in a row can be flagged without a row id, giving document and
total frequencies in the same pass.  Only the capped vocabulary (a bounded
list) ever reaches the driver, to build the ``CountVectorizerModel``.
"""

from __future__ import annotations

import json

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.text import with_token_bag
from threadmood.operators.corpus import attach_labels, with_targets

MIN_DF = 10
MAX_TERMS = 262_144


class EmptyVocabularyError(ValueError):
    """No term reaches the document-frequency floor, so no model can be fitted."""


def training_pairs(comments: DataFrame, labels: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """``Input_id, retrieved_on, tokens, labeldjt, pos_label, neg_label`` per training pair."""
    pairs = with_token_bag(attach_labels(comments, labels, label_col), "body", "tokens")
    return with_targets(pairs, label_col).select(
        "Input_id", "retrieved_on", "tokens", label_col, "pos_label", "neg_label"
    )


def term_frequencies(pairs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``term, df, tf``: rows whose bag holds the term, and total occurrences."""
    sorted_bag = pairs.select(F.array_sort(F.col(tokens)).alias("_tm_sorted"))
    flagged = sorted_bag.select(
        F.col("_tm_sorted").alias("term"),
        F.transform(
            "_tm_sorted",
            lambda x, i: F.coalesce(x != F.get(F.col("_tm_sorted"), i - 1), F.lit(True)).cast("int"),
        ).alias("first"),
    )
    exploded = flagged.select(F.inline(F.arrays_zip("term", "first")))
    return exploded.groupBy("term").agg(
        F.sum("first").cast("bigint").alias("df"), F.count(F.lit(1)).cast("bigint").alias("tf")
    )


def fit_vocabulary(pairs: DataFrame, tokens: str = "tokens", min_df: int = MIN_DF, max_terms: int = MAX_TERMS) -> DataFrame:
    """``term, term_index, df, tf`` for the kept terms, ``term_index`` from 0 by rank.

    The top-``max_terms`` cut is a sort-and-limit (a per-task top-k), and the
    rank is numbered over at most ``max_terms`` rows.
    """
    stats = term_frequencies(pairs, tokens).filter(F.col("df") >= F.lit(min_df))
    order = [F.desc("tf"), F.asc("term")]
    top = stats.orderBy(*order).limit(max_terms)
    ranked = top.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return ranked.select("term", "term_index", "df", "tf")


def vocabulary_model(vocabulary: DataFrame, input_col: str = "tokens", output_col: str = "features") -> CountVectorizerModel:
    """A binary ``CountVectorizerModel`` whose index ``i`` is the term of ``term_index`` i."""
    terms = [r["term"] for r in vocabulary.orderBy("term_index").select("term").collect()]
    if not terms:
        raise EmptyVocabularyError(
            "no term occurs in enough labelled comments; lower min_df or add labels"
        )
    # from_vocabulary hands the JVM one term a call, minutes for a large vocabulary; this hands over all at once.
    jvm = vocabulary.sparkSession.sparkContext._jvm
    strings = jvm.java.lang.Class.forName("[Ljava.lang.String;")
    handed = jvm.com.fasterxml.jackson.databind.ObjectMapper().readValue(json.dumps(terms), strings)
    model = CountVectorizerModel(jvm.org.apache.spark.ml.feature.CountVectorizerModel(handed))
    model.set(model.vocabSize, len(terms))
    return model.setInputCol(input_col).setOutputCol(output_col).setBinary(True)


def binary_features(pairs: DataFrame, vocabulary: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Distinct ``(Input_id, term_index)`` for vocabulary terms present in a pair's bag.

    The vocabulary is capped at ``max_terms`` rows, which bounds the broadcast.
    """
    present = pairs.select("Input_id", F.explode(F.array_distinct(F.col(tokens))).alias("term"))
    vocab = F.broadcast(vocabulary.select("term", "term_index"))
    return present.join(vocab, "term").select("Input_id", "term_index").distinct()
