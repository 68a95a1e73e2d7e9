"""Repeatable Bernoulli samples and random splits.

Spark's ``sample`` and ``randomSplit`` draw per partition, so the rows they
pick change when the input is re-partitioned or a task is retried on other
data order.  Here a row's fate is a hash of a salt and its key columns
(``keyed_uniform``): the same seed and input always give the same rows, on
any cluster layout, and the draw is a plain filter that Catalyst can push
towards the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.columns import keyed_uniform


def sample_rows(df: DataFrame, fraction: float = 0.2, seed: int = 0, key: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``.

    With ``key`` the draw hashes those columns (rows equal on the key share
    their fate); without it Spark's own Bernoulli sampler is used.
    ``fraction=1.0`` keeps everything and ``0.0`` nothing.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.filter(keyed_uniform(f"sample:{seed}", *key) < F.lit(float(fraction)))


def _cut_points(weights: Sequence[float]) -> list[float]:
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    cuts, acc = [], 0.0
    for w in weights:
        acc += w / total
        cuts.append(acc)
    cuts[-1] = 1.0
    return cuts


def split_index(weights: Sequence[float], salt: str, key: Sequence[str]):
    """Column: index of the part a row falls in, by hashing ``key`` with ``salt``."""
    u = keyed_uniform(salt, *key)
    cuts = _cut_points(weights)
    expr = F.when(u < F.lit(cuts[0]), F.lit(0))
    for i, cut in enumerate(cuts[1:], start=1):
        expr = expr.when(u < F.lit(cut), F.lit(i))
    return expr.otherwise(F.lit(len(cuts) - 1)).cast("int")


def split_rows(
    df: DataFrame,
    weights: Sequence[float] = (0.5, 0.5),
    seed: int = 0,
    key: Sequence[str] | None = None,
    salt: str = "split",
) -> list[DataFrame]:
    """Disjoint parts in proportion to ``weights``; with ``key`` repeatable by hash."""
    if key is None:
        return df.randomSplit(list(weights), seed=seed)
    part = split_index(weights, f"{salt}:{seed}", key)
    tagged = df.withColumn("_tm_part", part)
    return [tagged.filter(F.col("_tm_part") == i).drop("_tm_part") for i in range(len(weights))]


def assign_halves(
    pairs: DataFrame,
    classifiers: Sequence[str] = ("positive", "negative"),
    weights: Sequence[float] = (0.5, 0.5),
    seed: int = 0,
    key: Sequence[str] = ("Input_id", "retrieved_on", "labeldjt"),
    out: Sequence[str] = ("Input_id", "retrieved_on"),
) -> DataFrame:
    """One row per (classifier, pair) with the half (0 or 1) the pair falls in.

    Each classifier draws its own split (the salt includes its name).  The
    draw hashes the whole pair (comment row and label), so identical copies
    share a half while different labels on one comment draw independently.
    """
    parts = []
    for name in classifiers:
        parts.append(
            pairs.select(
                F.lit(name).alias("classifier"),
                *out,
                split_index(weights, f"half:{seed}:{name}", list(key)).alias("half"),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
