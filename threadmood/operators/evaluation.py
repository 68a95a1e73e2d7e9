"""Area under the ROC curve of scored rows."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def auc(df: DataFrame, score: str = "score", target: str = "target") -> DataFrame:
    """One row ``auc, n_pos, n_neg``; ``auc`` is NULL when a class is empty.

    ``target`` is 1 for the positive class and anything else for the negative
    class.  A NULL score ranks below all others.  The curve is not binned, so
    the area is exact for any number of distinct scores.
    """
    rows = df.select(
        F.coalesce(F.col(score).cast("double"), F.lit(float("-inf"))).alias("score"),
        F.when(F.col(target) == 1, 1.0).otherwise(0.0).alias("target"),
    )
    n_pos, n_neg = rows.agg(F.count_if(F.col("target") == 1), F.count_if(F.col("target") == 0)).first()
    area = None
    if n_pos and n_neg:
        area = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="target", numBins=0).evaluate(rows)
    return df.sparkSession.createDataFrame([(area, n_pos, n_neg)], "auc double, n_pos bigint, n_neg bigint")
