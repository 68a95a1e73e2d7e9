"""Jobs that explain and improve the sentiment series.

What each decision threshold costs, daily rates corrected for the
classifiers' errors, the next comments worth labelling, the words behind a
day's jump, and the reply trees.  All use the saved classifiers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.functions.columns import utc_date
from threadmood.functions.text import with_text_forms
from threadmood.operators import campaigns, versions, voices
from threadmood.operators.latest import latest_versions
from threadmood.operators.threads import thread_trees as build_trees
from threadmood.plans import jobs, scoring, training
from threadmood.sources.tables import read_parquet, read_table, spread_partitions

THRESHOLDS = tuple(i / 20 for i in range(1, 20))


def _probability(clf: training.Classifier) -> Column:
    return vector_to_array(f"{clf.prediction}_probability")[1]


def _held_out(spark: SparkSession, bundle: training.TrainedBundle, clf: training.Classifier) -> DataFrame:
    """``target, p, predicted`` of the labelled pairs the classifier has not seen."""
    rows = training.with_split(read_parquet(spark, f"{bundle.path}/training_rows"), clf, training.TrainingConfig())
    scored = bundle.pipeline.transform(rows.where("half = 1"))
    return scored.select(F.col(clf.target).alias("target"), _probability(clf).alias("p"), F.col(clf.prediction).alias("predicted"))


def threshold_tradeoffs(spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Hits, false alarms, precision and recall of each classifier per decision threshold.

    One pass over the held-out pairs counts all thresholds.  A pair is
    predicted 1 when its probability is strictly above the threshold.
    """
    bundle = training.models_for(spark, data_dir)

    def counted(clf: training.Classifier) -> DataFrame:
        def cell(t: float) -> Column:
            above, true = F.col("p") > t, F.col("target") == 1
            return F.struct(
                F.lit(clf.name).alias("classifier"), F.lit(t).alias("threshold"),
                F.count_if(above & true).alias("tp"), F.count_if(above & ~true).alias("fp"),
                F.count_if(~above & true).alias("fn"), F.count_if(~above & ~true).alias("tn"),
            )

        return _held_out(spark, bundle, clf).agg(F.array(*[cell(float(t)) for t in thresholds]).alias("cells")).select(F.inline("cells"))

    found = counted(training.POSITIVE).union(counted(training.NEGATIVE))
    return found.select(
        "*", F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"), F.try_divide("tp", F.col("tp") + F.col("fn")).alias("recall")
    )


def corrected_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rates as predicted, and as they would be without the classifiers' errors.

    A classifier that finds a share ``hit_rate`` of the true cases and a share
    ``false_rate`` of the others reports estimate * hit_rate + (1 - estimate) *
    false_rate; solving for the estimate gives the true share, cut to 0 to 1.
    It is NULL where the held-out labels cannot tell the two rates apart.
    """
    bundle = training.models_for(spark, data_dir)

    def errors(clf: training.Classifier) -> DataFrame:
        return _held_out(spark, bundle, clf).agg(
            F.avg(F.when(F.col("target") == 1, F.col("predicted"))).alias("hit_rate"),
            F.avg(F.when(F.col("target") == 0, F.col("predicted"))).alias("false_rate"),
        ).select(F.lit(clf.name).alias("classifier"), "*")

    daily = jobs.score_comments(spark, data_dir).groupBy(utc_date("created_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("pos").alias("positive"), F.avg("neg").alias("negative")
    )
    rates = daily.unpivot(["date", "n_rows"], ["positive", "negative"], "classifier", "rate")
    both = F.broadcast(errors(training.POSITIVE).union(errors(training.NEGATIVE)))  # two rows
    raw = (F.col("rate") - F.col("false_rate")) / (F.col("hit_rate") - F.col("false_rate"))
    estimate = F.when(F.col("hit_rate") > F.col("false_rate"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw)))
    return rates.join(both, "classifier").select(
        "date", "classifier", "n_rows", "rate", "hit_rate", "false_rate", estimate.alias("estimate")
    )


def next_comments_to_label(spark: SparkSession, data_dir: str, k: int = 1_000) -> DataFrame:
    """The ``k`` unlabelled comments closest to a decision threshold, each text once.

    Every crawl is scored where it is read and goes on without its text; the
    texts of the chosen comments are fetched at the end.
    """
    bundle = training.models_for(spark, data_dir)
    comments = read_table(spark, data_dir, "comments").select("id", "retrieved_on", "body")
    body = F.col("body")
    usable = body.isNotNull() & ~body.isin("[deleted]", "[removed]") & ~F.contains(body, F.lit("/s")) & ~F.startswith(body, F.lit("&gt"))
    read = spread_partitions(comments).select(
        "id", "retrieved_on", F.coalesce(usable, F.lit(False)).alias("usable"), F.sha2("body", 256).alias("digest"), F.coalesce("body", F.lit("")).alias("body")
    )
    scored = scoring.score(read, bundle.pipeline, ["id", "retrieved_on", "usable", "digest", "pos_probability", "neg_probability"])
    scored = scored.select(
        "id", "retrieved_on", "usable", "digest", _probability(training.POSITIVE).alias("p_pos"), _probability(training.NEGATIVE).alias("p_neg")
    )
    labelled = read_table(spark, data_dir, "hand_labels").select(F.col("Input_id").alias("id"))
    open_ = latest_versions(scored).where("usable").join(labelled, "id", "left_anti")
    once = open_.groupBy("digest").agg(F.min(F.struct("id", "retrieved_on", "p_pos", "p_neg")).alias("first")).select("first.*")
    margin = F.least(F.abs(F.col("p_pos") - training.POSITIVE.threshold), F.abs(F.col("p_neg") - training.NEGATIVE.threshold))
    chosen = once.withColumn("margin", margin).orderBy("margin", "id").limit(k)
    ranked = chosen.withColumn("rank", F.row_number().over(Window.orderBy("margin", "id")))  # k rows
    texts = comments.join(F.broadcast(ranked), ["id", "retrieved_on"]).dropDuplicates(["id"])
    return texts.select("rank", "id", "body", "p_pos", "p_neg", "margin")


def trending_terms_by_day(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The words that surged on each UTC day, by log-likelihood against all days.

    A word counts once per comment, in the comment's latest crawl.
    """
    latest = latest_versions(read_table(spark, data_dir, "comments").select("id", "retrieved_on", "created_utc", "body"))
    dated = latest.select(utc_date("created_utc").alias("date"), "body")
    days = read_table(spark, data_dir, "comments").groupBy("id").agg(F.max_by("created_utc", "retrieved_on").alias("created_utc"))
    days = days.groupBy(utc_date("created_utc").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    total = days.agg(F.sum("n")).first()[0] or 0
    words = with_text_forms(dated).select("date", F.explode(F.array_distinct(F.split("unigrams", " "))).alias("word")).where("word != ''")
    daily = words.groupBy("date", "word").agg(F.count(F.lit(1)).alias("n_day"))
    overall = daily.groupBy("word").agg(F.sum("n_day").alias("n_all"))
    expected = F.col("n") * F.col("n_all") / F.lit(float(total))
    surge = 2 * (F.col("n_day") * F.ln(F.col("n_day") / expected) - F.col("n_day") + expected)
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("surge"), "word"))
    return (
        daily.join(overall, "word").join(days, "date")
        .where(F.col("n_day") * F.lit(total) > F.col("n") * F.col("n_all"))
        .withColumn("surge", surge)
        .withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("date", "rank", "word", "n_day", "n_all", "surge")
    )


def thread_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, branch opener and number of replies below every comment."""
    comments = read_table(spark, data_dir, "comments").select("id", "retrieved_on", "parent_id")
    return build_trees(latest_versions(comments).select("id", "parent_id"))


def story_at_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current comment with its story's score and comment count as they stood when it was posted."""
    comments = latest_versions(read_table(spark, data_dir, "comments").select("id", "retrieved_on", "created_utc", "link_id"))
    return versions.story_at_posting(comments, read_table(spark, data_dir, "story_crawls"))


def leading_voices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with their comments, the answers they received and their influence on the discussion."""
    comments = read_table(spark, data_dir, "comments").select("id", "retrieved_on", "parent_id", "author")
    return voices.leading_voices(latest_versions(comments))


def copy_paste_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts in other forums that spread one text, whole or lightly edited, with the size of their campaign."""
    return campaigns.copy_paste_campaigns(spread_partitions(read_table(spark, data_dir, "outside_posts")))
