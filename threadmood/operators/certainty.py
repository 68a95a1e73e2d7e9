"""How far can a rate be trusted?  Error bands, steadier rates and lasting shifts.

All take scored comments (0/1 columns ``pos`` and ``neg``).  Comments are
counted once per group; the statistics then run on the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.columns import utc_date
from threadmood.operators.corpus import keep_regions

REDRAWS = 1000
#: What one more stretch must gain in twice the log-likelihood.
SHIFT_COST = 20.0


def steadier_state_rates(scored: DataFrame, regions: DataFrame) -> DataFrame:
    """``author_flair_text, n_rows, avg_pos, avg_neg, steady_pos, steady_neg`` per state with rows.

    Rates of states with few comments are pulled towards the national rate
    (empirical Bayes): as far as chance alone would explain their distance.
    With one state, or if all comments agree, rates stay as they are.
    """
    states = keep_regions(scored, regions).groupBy("author_flair_text").agg(
        F.count("*").alias("n_rows"), F.avg("pos").alias("avg_pos"), F.avg("neg").alias("avg_neg")
    )
    everywhere = Window.partitionBy(F.lit(1))  # one row per state

    def total(value: Column) -> Column:
        return F.sum(value).over(everywhere)

    n = F.col("n_rows")
    sized = states.withColumns({"_tm_all": total(n), "_tm_states": F.count("*").over(everywhere), "_tm_squares": total(n * n)})
    for name in ("pos", "neg"):
        rate, mean = F.col(f"avg_{name}"), F.col("_tm_mean")
        sized = sized.withColumn("_tm_mean", total(n * rate) / F.col("_tm_all"))
        chance = mean * (1 - mean)
        excess = total(n * (rate - mean) ** 2) - (F.col("_tm_states") - 1) * chance
        sized = sized.withColumn("_tm_spread", F.greatest(F.lit(0.0), F.try_divide(excess, F.col("_tm_all") - F.col("_tm_squares") / F.col("_tm_all"))))
        pulled = mean + (rate - mean) * F.try_divide(F.col("_tm_spread"), F.col("_tm_spread") + chance / n)
        sized = sized.withColumn(f"steady_{name}", F.when((F.col("_tm_states") == 1) | (chance <= 0), rate).otherwise(pulled))
    return sized.select("author_flair_text", "n_rows", "avg_pos", "avg_neg", "steady_pos", "steady_neg")


def daily_rate_bands(scored: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """Rates per UTC day with 95% bands: ``date, n_rows, n_stories, avg_pos, avg_neg, pos_low, pos_high, neg_low, neg_high``.

    Comments below one story resemble each other, so whole stories are redrawn
    (a Poisson bootstrap): in each redraw a story weighs the same on all its
    days.  Weights come from a hash of the story, so reruns agree.
    """
    stories = scored.groupBy(utc_date("created_utc").alias("date"), "sub_id").agg(
        F.count("*").alias("n"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.xxhash64("sub_id").alias("seed")
    )

    def redrawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for date, seed, *counts in batch.itertuples(index=False):
                weights = np.random.Generator(np.random.Philox(key=seed % 2**64)).poisson(1.0, redraws)
                sums[date] = sums.get(date, 0) + np.outer(counts, weights)
        for date, (n, pos, neg) in sums.items():
            yield pd.DataFrame({"date": date, "redraw": np.arange(redraws), "n": n, "pos": pos, "neg": neg})

    totals = stories.select("date", "seed", "n", "pos", "neg").mapInPandas(redrawn, "date date, redraw int, n double, pos double, neg double")
    rates = totals.groupBy("date", "redraw").agg(*[F.sum(c).alias(c) for c in ("n", "pos", "neg")]).where("n > 0")
    ends = [F.percentile(F.col(c) / F.col("n"), F.array(F.lit(0.025), F.lit(0.975))).alias(c) for c in ("pos", "neg")]
    bands = rates.groupBy("date").agg(*ends)
    days = stories.groupBy("date").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_stories"),
        (F.sum("pos") / F.sum("n")).alias("avg_pos"), (F.sum("neg") / F.sum("n")).alias("avg_neg"),
    )
    return days.join(bands, "date").select(
        "date", "n_rows", "n_stories", "avg_pos", "avg_neg",
        F.col("pos")[0].alias("pos_low"), F.col("pos")[1].alias("pos_high"), F.col("neg")[0].alias("neg_low"), F.col("neg")[1].alias("neg_high"),
    )


def _surprise(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Minus twice the log-likelihood of k hits among n at their own rate."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return -2 * (np.where(k > 0, k * np.log(k / n), 0.0) + np.where(k < n, (n - k) * np.log((n - k) / n), 0.0))


def best_stretches(n: np.ndarray, k: np.ndarray, cost: float = SHIFT_COST) -> list[int]:
    """First positions of the stretches of constant rate that explain a series best.

    Of equally good cuts the one with fewest stretches counts, then the one that breaks earliest.
    """
    rows, hits = (np.concatenate(([0.0], np.cumsum(x))) for x in (n, k))
    least, cuts = np.zeros(len(rows)), [()]
    for end in range(1, len(rows)):
        totals = least[:end] + cost + _surprise(rows[end] - rows[:end], hits[end] - hits[:end])
        ties = np.flatnonzero(totals <= totals.min() + 1e-9)
        cuts.append(min(((*cuts[i], int(i)) for i in ties), key=lambda c: (len(c), c)))
        least[end] = totals.min()
    return list(cuts[-1])


def state_mood_shifts(scored: DataFrame, regions: DataFrame) -> DataFrame:
    """Stretches of days in which a state's rate held: ``state, measure, start_date, end_date, n_rows, rate``.

    A new stretch begins only where it explains the daily counts so much
    better that noise is no excuse.  A series without a shift is one row.  One
    task handles one state's days, however many comments they had.
    """
    days = keep_regions(scored, regions).groupBy(F.col("author_flair_text").alias("state"), utc_date("created_utc").alias("date")).agg(
        F.count("*").alias("n"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    series = days.unpivot(["state", "date", "n"], ["pos", "neg"], "measure", "k")

    def stretches(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("date", ignore_index=True)
        starts = best_stretches(found["n"].to_numpy(float), found["k"].to_numpy(float))
        number = np.searchsorted(starts, found.index, "right")
        out = found.groupby(number).agg(
            state=("state", "first"), measure=("measure", "first"), start_date=("date", "first"), end_date=("date", "last"), n_rows=("n", "sum"), k=("k", "sum")
        )
        return out.assign(rate=out["k"] / out["n_rows"]).drop(columns="k")

    schema = "state string, measure string, start_date date, end_date date, n_rows long, rate double"
    return series.groupBy("state", "measure").applyInPandas(stretches, schema)
