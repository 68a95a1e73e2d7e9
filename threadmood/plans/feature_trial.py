"""Should comment and story scores be model features?  Retrain with and without them.

Both classifiers are trained on one half of the labelled comments for each
feature set and judged on the other half.  A comment with several labels lies
in one half, so no text is judged that was trained on.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood import workspace
from threadmood.functions.text import with_token_bag
from threadmood.operators.corpus import story_key, with_targets
from threadmood.operators.latest import latest_versions
from threadmood.operators.sampling import split_index
from threadmood.plans import training
from threadmood.plans.features import fit_vocabulary, vocabulary_model
from threadmood.sources.tables import read_parquet, read_table, write_parquet

#: Number columns that each feature set adds to the words.
FEATURE_SETS = {
    "text": (),
    "text+comment_score": ("comment_score",),
    "text+story_score": ("story_score",),
    "text+both": ("comment_score", "story_score"),
}


def _votes(score: str) -> Column:
    """Votes on a signed log scale: a few comments have thousands of them."""
    return F.coalesce(F.signum(score) * F.log1p(F.abs(score)), F.lit(0.0))


def labelled_with_scores(comments: DataFrame, stories: DataFrame, labels: DataFrame) -> DataFrame:
    """``Input_id, tokens, comment_score, story_score, pos_label, neg_label`` per label of a comment with a known story.

    Comment and story count in their latest crawl; repeated labels each give a row.
    """
    labelled = comments.join(labels.select(F.col("Input_id").alias("id")).distinct(), "id", "left_semi")
    latest = latest_versions(labelled.select("id", "retrieved_on", "body", "link_id", F.col("score").alias("votes")))
    known = latest_versions(stories.select("id", "retrieved_on", "score")).select(F.col("id").alias("story"), F.col("score").alias("story_votes"))
    rows = labels.join(latest, labels["Input_id"] == latest["id"]).join(known, story_key("link_id") == F.col("story"))
    scored = rows.select("Input_id", "body", "labeldjt", _votes("votes").alias("comment_score"), _votes("story_votes").alias("story_score"))
    return with_targets(with_token_bag(scored, "body", "tokens")).select(
        "Input_id", "tokens", "comment_score", "story_score", "pos_label", "neg_label"
    )


def compare_feature_sets(rows: DataFrame, config: training.TrainingConfig = training.TrainingConfig()) -> DataFrame:
    """``classifier, features, train_rows, heldout_rows, heldout_auc, gain`` per classifier and feature set.

    ``rows`` should be a stored table: every model reads it.  The vocabulary
    comes from the training half alone.  The AUC is null when the held-out
    half has one class only.  All models are fitted at the same time.
    """
    spark = rows.sparkSession
    setting = config.reg_params[0]
    cached = []

    def prepared(clf: training.Classifier) -> tuple[DataFrame, dict[int, int]]:
        halves = rows.withColumn("half", split_index(config.split_weights, f"trial:{config.seed}:{clf.name}", ["Input_id"]))
        sizes = {r["half"]: r["count"] for r in halves.groupBy("half").count().collect()}
        vocabulary = fit_vocabulary(halves.where("half = 0"), "tokens", config.min_df, config.max_terms)
        words = vocabulary_model(vocabulary, output_col="words").transform(halves).drop("tokens")
        words = words.repartition(training.feature_partitions(spark, sum(sizes.values()))).persist()
        cached.append(words)
        return words, sizes

    def judged(clf: training.Classifier, numbers: tuple[str, ...], words: DataFrame) -> float | None:
        data = VectorAssembler(inputCols=["words", *numbers], outputCol="features").transform(words)
        estimator = training.logistic(clf, config)
        model = estimator.copy({estimator.regParam: setting}).fit(data.where("half = 0"))
        held_out = model.transform(data.where("half = 1"))
        if held_out.select(clf.target).distinct().count() < 2:
            return None
        return float(training.evaluator(clf).evaluate(held_out))

    try:
        with ThreadPoolExecutor(max_workers=config.parallelism) as pool:
            ready = dict(zip(training.CLASSIFIERS, pool.map(prepared, training.CLASSIFIERS), strict=True))
            tasks = [(clf, name) for clf in training.CLASSIFIERS for name in FEATURE_SETS]
            aucs = dict(zip(tasks, pool.map(lambda t: judged(t[0], FEATURE_SETS[t[1]], ready[t[0]][0]), tasks), strict=True))
    finally:
        for words in cached:
            words.unpersist()
    out = []
    for clf, name in tasks:
        auc, plain, sizes = aucs[clf, name], aucs[clf, "text"], ready[clf][1]
        gain = None if auc is None or plain is None else auc - plain
        out.append((clf.name, name, sizes.get(0, 0), sizes.get(1, 0), auc, gain))
    return spark.createDataFrame(out, "classifier string, features string, train_rows long, heldout_rows long, heldout_auc double, gain double")


def compare_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of both classifiers with and without comment and story scores."""
    tables = [read_table(spark, data_dir, name) for name in ("comments", "submissions", "hand_labels")]
    path = f"{workspace.new_run_dir(spark, 'feature_trial')}/rows"
    write_parquet(labelled_with_scores(*tables), path)
    return compare_feature_sets(read_parquet(spark, path))
