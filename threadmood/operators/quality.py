"""Data-quality checks: rule-based quarantine and label audits.

Validation splits a table into clean rows and quarantined rows with the first
rule each breaks; both parts together are exactly the input rows, so nothing
is silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.operators.corpus import NEGATIVE_LABEL, POSITIVE_LABEL, one_vs_rest

# The three label strings training understands: positive, negative, neither.
CANONICAL_LABELS = ["1", "-1", "0"]

# Most distinct labelled ids broadcast when checking which comments exist.
MAX_BROADCAST_IDS = 2_000_000


def comment_reason() -> Column:
    """First broken rule of a comment row, NULL when it is valid.

    ``null_body``: no text.  ``bad_link``: ``link_id`` does not start with
    ``t3_`` or has nothing after it.  Empty, deleted and removed bodies are
    valid text.
    """
    link = F.col("link_id")
    bad_link = link.isNull() | ~link.startswith("t3_") | (F.length(link) <= F.lit(3))
    return F.when(F.col("body").isNull(), F.lit("null_body")).when(bad_link, F.lit("bad_link"))


def split_valid(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with a ``reason`` column)."""
    tagged = df.withColumn("_tm_reason", reason)
    clean = tagged.filter(F.col("_tm_reason").isNull()).drop("_tm_reason")
    bad = tagged.filter(F.col("_tm_reason").isNotNull()).withColumnRenamed("_tm_reason", "reason")
    return clean, bad


def validate_comments(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean comments, quarantine ``id, retrieved_on, reason``)."""
    clean, bad = split_valid(comments, comment_reason())
    return clean, bad.select("id", "retrieved_on", "reason")


def validate_hand_labels(labels: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean labels, quarantine ``Input_id, labeldjt, reason``).

    ``unknown_comment``: no comment has that id exactly.  ``bad_label``: the
    label is not exactly one of the canonical three.  Comment ids are
    de-duplicated before the join so re-crawls do not multiply label rows.
    """
    label_ids = labels.select(F.col("Input_id").alias("_tm_id")).distinct()
    if label_ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS:
        # Few labelled ids: scan only the comment id column against a broadcast
        # of them, so the big table is filtered in place, never shuffled.
        ids = comments.select(F.col("id").alias("_tm_id")).join(F.broadcast(label_ids), "_tm_id")
    else:
        ids = comments.select(F.col("id").alias("_tm_id"))
    known = ids.distinct().withColumn("_tm_known", F.lit(True))
    joined = labels.join(known, labels["Input_id"] == known["_tm_id"], "left").drop("_tm_id")
    reason = F.when(F.col("_tm_known").isNull(), F.lit("unknown_comment")).when(
        ~F.coalesce(F.col("labeldjt").isin(CANONICAL_LABELS), F.lit(False)), F.lit("bad_label")
    )
    clean, bad = split_valid(joined, reason)
    return clean.drop("_tm_known"), bad.select("Input_id", "labeldjt", "reason")


def label_balance(labels: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """Rows per raw label value and how training reads each value."""
    return labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).select(
        label_col,
        "n",
        one_vs_rest(label_col, POSITIVE_LABEL).alias("as_positive"),
        one_vs_rest(label_col, NEGATIVE_LABEL).alias("as_negative"),
    )


def label_conflicts(labels: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """Comments whose label rows disagree (NULL counts as a value of its own).

    Labels are first reduced to distinct (id, value) pairs with counts, so the
    per-comment set holds at most the distinct label strings.
    """
    per_value = labels.groupBy("Input_id", label_col).agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_value.groupBy("Input_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("_values"),
        F.array_sort(F.collect_list(label_col)).alias("labels"),
        F.max(F.col(label_col).isNull()).alias("has_null"),
    )
    return grouped.filter(F.col("_values") >= 2).select(
        "Input_id", F.col("n_rows").cast("bigint").alias("n_rows"), "labels", "has_null"
    )


def label_agreement(labels: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """How often raters agree, per raw label value.

    Over comments with at least two label rows: ``n_comments`` that have at
    least one row with the value, ``n_agree`` whose rows all carry it, and
    ``agreement = n_agree / n_comments``.  NULL is a value of its own.
    """
    per_value = labels.groupBy("Input_id", label_col).agg(F.count(F.lit(1)).alias("_n"))
    w = per_value.groupBy("Input_id").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_values"))
    rated = per_value.join(w.filter(F.col("_rows") >= 2), "Input_id")
    out = rated.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("n_comments"), F.sum((F.col("_values") == 1).cast("long")).alias("n_agree")
    )
    return out.select(
        label_col, "n_comments", F.col("n_agree").cast("bigint").alias("n_agree"),
        (F.col("n_agree") / F.col("n_comments")).alias("agreement"),
    )


LABEL_AGREEMENT_SQL = """
WITH per_value AS (SELECT Input_id, labeldjt, count(*) AS n FROM hand_labels GROUP BY Input_id, labeldjt),
     per_id AS (SELECT Input_id, sum(n) AS rows_, count(*) AS values_ FROM per_value GROUP BY Input_id)
SELECT v.labeldjt, count(*) AS n_comments, CAST(sum(CASE WHEN p.values_ = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_agree,
       CAST(sum(CASE WHEN p.values_ = 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS agreement
FROM per_value v JOIN per_id p ON v.Input_id = p.Input_id
WHERE p.rows_ >= 2
GROUP BY v.labeldjt
"""


COMMENT_QUARANTINE_SQL = """
SELECT id, retrieved_on,
       CASE WHEN body IS NULL THEN 'null_body' ELSE 'bad_link' END AS reason
FROM comments
WHERE body IS NULL OR link_id IS NULL OR NOT starts_with(link_id, 't3_') OR length(link_id) <= 3
"""

LABEL_QUARANTINE_SQL = """
SELECT h.Input_id, h.labeldjt,
       CASE WHEN h.Input_id NOT IN (SELECT id FROM comments) THEN 'unknown_comment' ELSE 'bad_label' END AS reason
FROM hand_labels h
WHERE h.Input_id NOT IN (SELECT id FROM comments)
   OR h.labeldjt IS NULL OR h.labeldjt NOT IN ('1', '-1', '0')
"""

LABEL_BALANCE_SQL = """
SELECT labeldjt, count(*) AS n,
       CAST(CASE WHEN labeldjt = '1' THEN 1 ELSE 0 END AS INTEGER) AS as_positive,
       CAST(CASE WHEN labeldjt = '-1' THEN 1 ELSE 0 END AS INTEGER) AS as_negative
FROM hand_labels GROUP BY labeldjt
"""

LABEL_CONFLICTS_SQL = """
SELECT Input_id, count(*) AS n_rows,
       list_sort(list_distinct(list(labeldjt) FILTER (WHERE labeldjt IS NOT NULL))) AS labels,
       bool_or(labeldjt IS NULL) AS has_null
FROM hand_labels GROUP BY Input_id
HAVING count(DISTINCT labeldjt) + max(CASE WHEN labeldjt IS NULL THEN 1 ELSE 0 END) >= 2
"""
