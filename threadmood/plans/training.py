"""Train, tune, save and load the two sentiment classifiers.

Two independent binomial logistic regressions share one binary bag-of-terms
vocabulary: *positive* (label ``'1'``, decision threshold 0.2) and *negative*
(label ``'-1'``, threshold 0.25).  A comment can be both.  For each
classifier the labelled pairs are split into a training and a held-out half;
k-fold cross-validation over the regularisation grid picks the setting on
the training half, the chosen model is refitted on that half, and its area
under ROC is measured on the held-out half.

Splits and folds are hashes of the pair key, so a rerun on the same data
trains on the same rows however the data is partitioned.  The vocabulary and
both models are saved together as one ``PipelineModel``, so scoring needs
nothing else.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmood import workspace
from threadmood.functions.columns import keyed_bucket
from threadmood.operators.sampling import split_index
from threadmood.plans.features import MAX_TERMS, MIN_DF, fit_vocabulary, training_pairs, vocabulary_model
from threadmood.sources.tables import read_parquet, read_table, table_path, write_parquet

# A training pair is one label row joined to one comment row.
PAIR_KEY = ("Input_id", "retrieved_on", "labeldjt")


@dataclass(frozen=True)
class Classifier:
    name: str
    target: str
    threshold: float
    prediction: str


POSITIVE = Classifier("positive", "pos_label", 0.2, "pos")
NEGATIVE = Classifier("negative", "neg_label", 0.25, "neg")
CLASSIFIERS = (POSITIVE, NEGATIVE)


@dataclass(frozen=True)
class TrainingConfig:
    reg_params: tuple[float, ...] = (1.0,)
    folds: int = 5
    max_iter: int = 10
    min_df: int = MIN_DF
    max_terms: int = MAX_TERMS
    split_weights: tuple[float, float] = (0.5, 0.5)
    seed: int = 0
    parallelism: int = 12

    def describe(self) -> str:
        """The settings that change the models (thread count does not)."""
        return (
            f"reg_params={self.reg_params} folds={self.folds} max_iter={self.max_iter} "
            f"min_df={self.min_df} max_terms={self.max_terms} split={self.split_weights} seed={self.seed}"
        )


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("classifier", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("vocabulary_size", T.LongType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("heldout_rows", T.LongType()),
        T.StructField("heldout_auc", T.DoubleType()),
    ]
)

CV_SCHEMA = T.StructType(
    [
        T.StructField("classifier", T.StringType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("avg_auc", T.DoubleType()),
        T.StructField("best", T.BooleanType()),
    ]
)


def with_split(pairs: DataFrame, clf: Classifier, config: TrainingConfig) -> DataFrame:
    """Add ``half`` (0 train, 1 held out) and ``fold`` for one classifier."""
    half = split_index(config.split_weights, f"half:{config.seed}:{clf.name}", list(PAIR_KEY))
    fold = keyed_bucket(f"fold:{config.seed}:{clf.name}", config.folds, *PAIR_KEY)
    return pairs.withColumn("half", half).withColumn("fold", fold)


def logistic(clf: Classifier, config: TrainingConfig) -> LogisticRegression:
    """L2 logistic regression with intercept and standardization (Spark's defaults)."""
    return LogisticRegression(
        featuresCol="features",
        labelCol=clf.target,
        predictionCol=clf.prediction,
        probabilityCol=f"{clf.prediction}_probability",
        rawPredictionCol=f"{clf.prediction}_raw",
        maxIter=config.max_iter,
        elasticNetParam=0.0,
        threshold=clf.threshold,
    )


def evaluator(clf: Classifier) -> BinaryClassificationEvaluator:
    """Exact area under ROC (``numBins=0``: the curve is not down-sampled; it stays an RDD)."""
    return BinaryClassificationEvaluator(
        rawPredictionCol=f"{clf.prediction}_raw", labelCol=clf.target, metricName="areaUnderROC", numBins=0
    )


@dataclass
class FittedClassifier:
    clf: Classifier
    model: object
    reg_param: float
    avg_metrics: list[float]
    train_rows: int
    heldout_rows: int
    heldout_auc: float | None


def _fold_auc(lr: LogisticRegression, reg: float, clf: Classifier, train: DataFrame, fold: int) -> float:
    model = lr.copy({lr.regParam: reg}).fit(train.filter(F.col("fold") != fold))
    value = evaluator(clf).evaluate(model.transform(train.filter(F.col("fold") == fold)))
    return float(value)


def fit_classifiers(features: DataFrame, config: TrainingConfig) -> list[FittedClassifier]:
    """Cross-validate, refit and evaluate every classifier.

    Every (classifier, setting, fold) fit is an independent Spark job, so
    they are submitted together from a thread pool; each fit is itself
    distributed (gradients are tree-aggregated over the partitions of the
    cached feature table).  With a one-point grid the refit's setting is
    known up front, so refits run alongside the fold fits.
    """
    splits = {clf.name: with_split(features, clf, config) for clf in CLASSIFIERS}
    trains = {name: df.filter(F.col("half") == 0) for name, df in splits.items()}
    estimators = {clf.name: logistic(clf, config) for clf in CLASSIFIERS}
    tasks = [(clf, reg, k) for clf in CLASSIFIERS for reg in config.reg_params for k in range(config.folds)]

    def refit(clf: Classifier, reg: float) -> tuple:
        lr = estimators[clf.name]
        model = lr.copy({lr.regParam: reg}).fit(trains[clf.name])
        split = splits[clf.name]
        counts = {r["half"]: r["n"] for r in split.groupBy("half").agg(F.count(F.lit(1)).alias("n")).collect()}
        held_auc = None
        if counts.get(1, 0):
            scored = model.transform(split.filter(F.col("half") == 1))
            if scored.agg(F.countDistinct(clf.target)).first()[0] == 2:
                held_auc = float(evaluator(clf).evaluate(scored))
        return model, reg, int(counts.get(0, 0)), int(counts.get(1, 0)), held_auc

    single = len(config.reg_params) == 1
    workers = max(1, config.parallelism)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        early = {clf.name: pool.submit(refit, clf, config.reg_params[0]) for clf in CLASSIFIERS} if single else {}
        aucs = list(
            pool.map(lambda t: _fold_auc(estimators[t[0].name], t[1], t[0], trains[t[0].name], t[2]), tasks)
        )
        metrics: dict[tuple[str, float], list[float]] = {}
        for (clf, reg, _), value in zip(tasks, aucs):
            metrics.setdefault((clf.name, reg), []).append(value)
        averages = {key: sum(v) / len(v) for key, v in metrics.items()}

        def best_reg(clf: Classifier) -> float:
            scored = [(reg, averages[(clf.name, reg)]) for reg in sorted(config.reg_params)]
            return max(scored, key=lambda p: (-math.inf if math.isnan(p[1]) else p[1], -p[0]))[0]

        futures = early or {clf.name: pool.submit(refit, clf, best_reg(clf)) for clf in CLASSIFIERS}
        out = []
        for clf in CLASSIFIERS:
            model, reg, n_train, n_held, held_auc = futures[clf.name].result()
            avg = [averages[(clf.name, r)] for r in config.reg_params]
            out.append(FittedClassifier(clf, model, reg, avg, n_train, n_held, held_auc))
        return out


def grid_metrics(fitted: list[FittedClassifier], config: TrainingConfig) -> list[tuple]:
    """Rows ``classifier, reg_param, avg_auc, best``; ties go to the smaller setting."""
    rows = []
    for f in fitted:
        pairs = sorted(zip(config.reg_params, f.avg_metrics), key=lambda p: p[0])
        best_reg = max(pairs, key=lambda p: (p[1], -p[0]))[0]
        rows += [(f.clf.name, float(r), float(m), r == best_reg) for r, m in pairs]
    return rows


@dataclass
class TrainedBundle:
    path: str
    pipeline: PipelineModel
    summary: DataFrame
    cv_metrics: DataFrame
    vocabulary: DataFrame


ROWS_PER_FEATURE_PARTITION = 50_000


def feature_partitions(spark: SparkSession, rows: int) -> int:
    """Partitions of the cached feature table: one per ~50k rows.

    Every optimizer step is one small job, and the fold fits run
    concurrently; a label set of a few thousand rows is fastest as one
    partition per fit, while big label sets still spread over the cluster
    (capped at twice its cores).
    """
    cores = spark.sparkContext.defaultParallelism
    return int(max(1, min(2 * cores, -(-rows // ROWS_PER_FEATURE_PARTITION))))


def train_and_save(spark: SparkSession, pairs: DataFrame, path: str, config: TrainingConfig = TrainingConfig()) -> TrainedBundle:
    """Fit both classifiers on ``pairs`` and save everything below ``path``.

    ``pairs`` is written first as the training table, so both classifiers,
    all folds and the refits read one materialized table instead of
    re-running the join and the text cleaning.  Layout: ``training_rows``,
    ``vocabulary``, ``model`` (vocabulary plus both classifiers),
    ``summary``, ``cv_metrics``; a completion marker is written last.
    """
    write_parquet(pairs, f"{path}/training_rows")
    stored = read_parquet(spark, f"{path}/training_rows")
    vocabulary = fit_vocabulary(stored, "tokens", config.min_df, config.max_terms)
    write_parquet(vocabulary, f"{path}/vocabulary")
    vocabulary = read_parquet(spark, f"{path}/vocabulary")
    vectorizer = vocabulary_model(vocabulary)
    features = vectorizer.transform(stored).select(*PAIR_KEY, "features", "pos_label", "neg_label")
    features = features.repartition(feature_partitions(spark, stored.count())).persist()
    try:
        fitted = fit_classifiers(features, config)
    finally:
        features.unpersist()
    vocab_size = len(vectorizer.vocabulary)
    pipeline = PipelineModel(stages=[vectorizer] + [f.model for f in fitted])
    pipeline.save(f"{path}/model")
    summary_rows = [
        (f.clf.name, f.clf.threshold, f.reg_param, vocab_size, f.train_rows, f.heldout_rows, f.heldout_auc)
        for f in fitted
    ]
    write_parquet(spark.createDataFrame(summary_rows, SUMMARY_SCHEMA).coalesce(1), f"{path}/summary")
    write_parquet(spark.createDataFrame(grid_metrics(fitted, config), CV_SCHEMA).coalesce(1), f"{path}/cv_metrics")
    workspace.mark_complete(spark, path, config.describe())
    return load_bundle(spark, path)


def load_bundle(spark: SparkSession, path: str) -> TrainedBundle:
    """Reload a saved bundle; the classifiers keep their thresholds."""
    if not workspace.is_complete(spark, path):
        raise FileNotFoundError(f"no finished model bundle at {path}")
    return TrainedBundle(
        path=path,
        pipeline=PipelineModel.load(f"{path}/model"),
        summary=read_parquet(spark, f"{path}/summary"),
        cv_metrics=read_parquet(spark, f"{path}/cv_metrics"),
        vocabulary=read_parquet(spark, f"{path}/vocabulary"),
    )


def models_for(spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()) -> TrainedBundle:
    """The bundle trained on ``data_dir``'s comments and hand labels, training it once.

    Bundles live under the shared work folder, keyed by a fingerprint of the
    inputs and the configuration.  Each training run writes its own attempt
    folder and marks it complete last, so a run stopped half-way leaves
    nothing that a later call would load; later calls load the first
    finished attempt instead of retraining.
    """
    comments = table_path(data_dir, "comments")
    labels = table_path(data_dir, "hand_labels")
    key = workspace.input_fingerprint(spark, comments, labels, extra=config.describe())
    home = f"{workspace.work_root(spark)}/models/{key}"
    found = finished_bundle(spark, home)
    if found is not None:
        return load_bundle(spark, found)
    attempt = f"{home}/{workspace.new_run_dir(spark, 'train').rsplit('/', 1)[-1]}"
    pairs = training_pairs(read_table(spark, data_dir, "comments"), read_table(spark, data_dir, "hand_labels"))
    return train_and_save(spark, pairs, attempt, config)


def finished_bundle(spark: SparkSession, home: str) -> str | None:
    """The first finished attempt folder below ``home``, if any."""
    for name in workspace.list_children(spark, home):
        candidate = f"{home}/{name}"
        if workspace.is_complete(spark, candidate):
            return candidate
    return None


def term_weights(spark: SparkSession, bundle: TrainedBundle) -> DataFrame:
    """Vocabulary terms with both classifiers' coefficients.

    ``term, term_index, df, tf, pos_weight, neg_weight``.  The coefficient
    vectors have one entry per vocabulary term, so their size is bounded by
    the vocabulary cap.
    """
    stages = bundle.pipeline.stages
    pos = stages[1].coefficients.toArray().tolist()
    neg = stages[2].coefficients.toArray().tolist()
    rows = [(i, float(p), float(n)) for i, (p, n) in enumerate(zip(pos, neg))]
    weights = spark.createDataFrame(rows, "term_index int, pos_weight double, neg_weight double")
    return bundle.vocabulary.join(weights, "term_index").select(
        "term", "term_index", "df", "tf", "pos_weight", "neg_weight"
    )
