"""Ready-to-run jobs over a folder of forum tables.

Each job takes a ``SparkSession`` and the folder holding ``comments``,
``submissions``, ``hand_labels`` and ``map_regions`` (one Parquet table
each) and returns a DataFrame.  Jobs that write take an output folder; by
default they use a fresh folder below the shared work folder
(``spark.checkpoint.dir``), so runs never overwrite each other.  Trained
models are kept there too and reused by later scoring jobs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood import schemas, workspace
from threadmood.functions import sql as sql_functions
from threadmood.functions.text import with_text_forms, with_token_bag
from threadmood.operators import corpus, quality, rates
from threadmood.operators.ngrams import comment_ngrams as explode_ngrams
from threadmood.operators.sampling import assign_halves, sample_rows
from threadmood.plans import features, reporting, scoring, training, upserts
from threadmood.sources.current import CurrentTables, bucket_count
from threadmood.sources.staging import stage_table
from threadmood.sources.tables import read_parquet, read_table, spread_partitions, table_path, write_parquet
from threadmood.streaming import aggregates as stream_aggregates
from threadmood.streaming import dedup as stream_dedup
from threadmood.streaming import scoring as stream_scoring
from threadmood.streaming import spells as stream_spells
from threadmood.streaming.io import read_stream


def _comments(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    df = read_table(spark, data_dir, "comments")
    return spread_partitions(df) if spread else df


def _out(spark: SparkSession, job: str, path: str | None) -> str:
    return path or workspace.new_run_dir(spark, job)


# ---------------------------------------------------------------- staging

def stage_comments(spark: SparkSession, data_dir: str, target: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Stage comments with the declared 14-column schema; returns the staged table."""
    target = _out(spark, "stage_comments", target)
    return stage_table(spark, table_path(data_dir, "comments"), schemas.COMMENTS, target, mode=mode).table


def stage_submissions(spark: SparkSession, data_dir: str, target: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Stage stories with the declared 12-column schema; returns the staged table."""
    target = _out(spark, "stage_submissions", target)
    return stage_table(spark, table_path(data_dir, "submissions"), schemas.SUBMISSIONS, target, mode=mode).table


def stage_hand_labels(spark: SparkSession, data_dir: str, target: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Stage hand labels as four text columns named by the header; values unchanged."""
    target = _out(spark, "stage_hand_labels", target)
    return stage_table(spark, table_path(data_dir, "hand_labels"), schemas.HAND_LABELS, target, mode=mode).table


# ---------------------------------------------------------------- corpus

def join_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment attached to its story (no text filter)."""
    return corpus.attach_stories(_comments(spark, data_dir), read_table(spark, data_dir, "submissions"))


def scoring_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Story-linked comments that scoring accepts."""
    return corpus.scoring_candidates(_comments(spark, data_dir), read_table(spark, data_dir, "submissions"))


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand labels attached to the comments they name: the raw training pairs."""
    return corpus.attach_labels(_comments(spark, data_dir), read_table(spark, data_dir, "hand_labels"))


def binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hand label with its positive and negative 0/1 targets."""
    return corpus.binary_labels(read_table(spark, data_dir, "hand_labels"))


def sample_comments(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """A repeatable Bernoulli sample of comment rows, keyed by (id, retrieved_on)."""
    return sample_rows(_comments(spark, data_dir), fraction, seed, key=["id", "retrieved_on"])


# ---------------------------------------------------------------- text

def text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed text, unigrams, bigrams and trigrams of every comment body."""
    c = _comments(spark, data_dir, spread=True).select("id", "retrieved_on", "body")
    return with_text_forms(c).drop("body")


def token_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier terms of every comment body."""
    c = _comments(spark, data_dir, spread=True).select("id", "retrieved_on", "body")
    return with_token_bag(c).drop("body")


def sql_text_forms(spark: SparkSession, data_dir: str, table: str = "comments") -> DataFrame:
    """The text forms computed through SQL functions over a registered comments view."""
    sql_functions.register_sql(spark, **{table: _comments(spark, data_dir, spread=True)})
    return sql_functions.text_forms_sql(spark, table)


def comment_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every n-gram occurrence of every comment, one row each."""
    return explode_ngrams(_comments(spark, data_dir, spread=True))


# ---------------------------------------------------------------- features and models

def training_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled training table (pairs, token bags, targets) and return it."""
    out_dir = _out(spark, "training_rows", out_dir)
    pairs = features.training_pairs(_comments(spark, data_dir), read_table(spark, data_dir, "hand_labels"))
    write_parquet(pairs, out_dir)
    return read_parquet(spark, out_dir)


def fit_vocabulary(spark: SparkSession, data_dir: str, min_df: int = features.MIN_DF, max_terms: int = features.MAX_TERMS) -> DataFrame:
    """The feature vocabulary of the labelled comments; fails when no term qualifies.

    With the default settings this is the vocabulary saved with the trained
    classifiers; other settings compute a vocabulary without training.
    """
    if (min_df, max_terms) == (features.MIN_DF, features.MAX_TERMS):
        return training.models_for(spark, data_dir).vocabulary
    pairs = features.training_pairs(_comments(spark, data_dir), read_table(spark, data_dir, "hand_labels"))
    vocab = features.fit_vocabulary(pairs, "tokens", min_df, max_terms)
    features.vocabulary_model(vocab)
    return vocab


def binary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (Input_id, term_index) of vocabulary terms present in each labelled comment."""
    bundle = training.models_for(spark, data_dir)
    stored = read_parquet(spark, f"{bundle.path}/training_rows")
    return features.binary_features(stored, bundle.vocabulary)


def split_labelled(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The training/held-out half of every labelled pair, for each classifier."""
    pairs = corpus.attach_labels(_comments(spark, data_dir), read_table(spark, data_dir, "hand_labels"))
    return assign_halves(pairs, [c.name for c in training.CLASSIFIERS], seed=seed)


def train_sentiment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reuse) both classifiers; one summary row per classifier."""
    return training.models_for(spark, data_dir).summary


def grid_search_reg_param(spark: SparkSession, data_dir: str, reg_params: tuple[float, ...] = (1.0,)) -> DataFrame:
    """Mean five-fold AUC per classifier and regularisation setting."""
    config = training.TrainingConfig(reg_params=tuple(reg_params))
    return training.models_for(spark, data_dir, config).cv_metrics


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both classifiers with the vocabulary, reload them and compare predictions.

    One row per classifier: ``classifier, n_rows`` scored training rows and
    ``n_same``, the rows where the reloaded model predicts exactly what the
    saved one predicted.  Both run on the same rows in one pass.
    """
    bundle = training.models_for(spark, data_dir)
    copy = f"{workspace.new_run_dir(spark, 'model_roundtrip')}/model"
    bundle.pipeline.save(copy)
    reloaded = PipelineModel.load(copy)
    stored = read_parquet(spark, f"{bundle.path}/training_rows").select("tokens")
    first = bundle.pipeline.transform(stored).select(
        "tokens", F.col("pos").alias("pos_saved"), F.col("neg").alias("neg_saved")
    )
    second = reloaded.transform(first)
    totals = second.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("pos") == F.col("pos_saved")).cast("long")).alias("pos_same"),
        F.sum((F.col("neg") == F.col("neg_saved")).cast("long")).alias("neg_same"),
    )
    per_classifier = [
        F.struct(F.lit(clf.name).alias("classifier"), F.col("n").alias("n_rows"), F.col(same).alias("n_same"))
        for clf, same in ((training.POSITIVE, "pos_same"), (training.NEGATIVE, "neg_same"))
    ]
    rows = totals.select(F.explode(F.array(*per_classifier)).alias("r"))
    return rows.select(
        "r.classifier",
        F.coalesce("r.n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("r.n_same", F.lit(0)).cast("bigint").alias("n_same"),
    )


# ---------------------------------------------------------------- scoring

def score_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every candidate comment with the saved classifiers; writes and returns the scored table."""
    bundle = training.models_for(spark, data_dir)
    out_dir = _out(spark, "score_comments", out_dir)
    comments = _comments(spark, data_dir, spread=True)
    scored = scoring.score_with_stories(comments, read_table(spark, data_dir, "submissions"), bundle.pipeline)
    return scoring.checkpoint_scored(scored, out_dir)


def score_comments_in_units(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, units: int = 16
) -> DataFrame:
    """Score every candidate with the saved classifiers in durable, restartable units.

    Calling it again with the same ``job_dir`` after a stop resumes where the
    stopped run left off; the result equals ``score_comments``.  Comments are
    staged once; each unit scores its share and then attaches the stories.
    """
    bundle = training.models_for(spark, data_dir)
    job_dir = _out(spark, "score_in_units", job_dir)
    stories = read_table(spark, data_dir, "submissions")

    def scorer(rows: DataFrame) -> DataFrame:
        return scoring.score_with_stories(rows, stories, bundle.pipeline)

    needed = _comments(spark, data_dir).select("id", "body", "created_utc", "link_id", "author_flair_text", "score")
    return scoring.score_in_units(spark, corpus.accepted_for_scoring(needed), scorer, job_dir, units=units)


def score_sample(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Score a repeatable sample of story pairs (sampled before the text filters)."""
    bundle = training.models_for(spark, data_dir)
    comments = _comments(spark, data_dir, spread=True)
    stories = read_table(spark, data_dir, "submissions")
    pairs = corpus.attach_stories(comments, stories, extra=["retrieved_on"])
    sampled = sample_rows(pairs, fraction, seed, key=["id", "retrieved_on", "sub_id", "sscore", "title"])
    out_dir = _out(spark, "score_sample", out_dir)
    scored = scoring.score(corpus.accepted_for_scoring(sampled), bundle.pipeline)
    return scoring.checkpoint_scored(scored, out_dir)


def daily_sentiment_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score every candidate comment and report rates per UTC day."""
    return rates.rates_by_day(score_comments(spark, data_dir))


def report_sentiment_from(spark: SparkSession, scored: DataFrame, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report from one scored table; returns the manifest."""
    out_dir = _out(spark, "reports", out_dir)
    return reporting.write_all_reports(spark, scored, read_table(spark, data_dir, "map_regions"), out_dir)


def sentiment_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the inputs, train, score, checkpoint the scores and write every report.

    Returns the manifest of report files (``report, path, n_rows``).
    """
    out_dir = _out(spark, "end_to_end", out_dir)
    staged = f"{out_dir}/staged"
    stage_comments(spark, data_dir, f"{staged}/comments.parquet")
    stage_submissions(spark, data_dir, f"{staged}/submissions.parquet")
    stage_hand_labels(spark, data_dir, f"{staged}/hand_labels.parquet")
    write_parquet(read_table(spark, data_dir, "map_regions"), f"{staged}/map_regions.parquet")
    scored = score_comments(spark, staged, f"{out_dir}/scored")
    return report_sentiment_from(spark, scored, staged, f"{out_dir}/reports")


# ---------------------------------------------------------------- upkeep and quality

def _upserted(spark: SparkSession, data_dir: str, name: str, table_dir: str | None) -> DataFrame:
    buckets = bucket_count(spark, table_path(data_dir, name))
    tables = CurrentTables(spark, _out(spark, f"current_{name}", table_dir), {name: (schemas.TABLES[name], "id")}, buckets)
    upserts.upsert_latest(tables, name, read_table(spark, data_dir, name))
    tables.publish()
    return tables.read(name)


def upsert_latest_comments(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all comments into a current table holding each comment's latest crawl."""
    return _upserted(spark, data_dir, "comments", table_dir)


def upsert_latest_submissions(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all stories into a current table holding each story's latest crawl."""
    return _upserted(spark, data_dir, "submissions", table_dir)


def validate_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined comments; returns the quarantine (id, retrieved_on, reason)."""
    out_dir = _out(spark, "validate_comments", out_dir)
    clean, bad = quality.validate_comments(_comments(spark, data_dir))
    write_parquet(clean, f"{out_dir}/clean")
    write_parquet(bad, f"{out_dir}/quarantine")
    return read_parquet(spark, f"{out_dir}/quarantine")


def validate_hand_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined labels; returns the quarantine (Input_id, labeldjt, reason)."""
    out_dir = _out(spark, "validate_hand_labels", out_dir)
    clean, bad = quality.validate_hand_labels(read_table(spark, data_dir, "hand_labels"), _comments(spark, data_dir))
    write_parquet(clean, f"{out_dir}/clean")
    write_parquet(bad, f"{out_dir}/quarantine")
    return read_parquet(spark, f"{out_dir}/quarantine")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled comments whose label rows disagree."""
    return quality.label_conflicts(read_table(spark, data_dir, "hand_labels"))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rater agreement per raw label value over doubly rated comments."""
    return quality.label_agreement(read_table(spark, data_dir, "hand_labels"))


def term_sentiment_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary terms with the positive and negative classifiers' weights."""
    return training.term_weights(spark, training.models_for(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw label value and how training reads it."""
    return quality.label_balance(read_table(spark, data_dir, "hand_labels"))


# ---------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, job: str, run_dir: str | None) -> tuple[str, str]:
    run_dir = _out(spark, job, run_dir)
    return f"{run_dir}/output", f"{run_dir}/checkpoint"


def stream_dedup_comments(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream comments and pass each id on once, as its first crawl."""
    out, ck = _stream_dirs(spark, "stream_dedup", run_dir)
    stream = read_stream(spark, table_path(data_dir, "comments"), schemas.COMMENTS, max_files_per_trigger)
    return stream_dedup.stream_dedup_comments(stream, out, ck)


def stream_story_activity(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream comments and count comments and distinct authors per story and hour."""
    out, ck = _stream_dirs(spark, "stream_activity", run_dir)
    stream = read_stream(spark, table_path(data_dir, "comments"), schemas.COMMENTS, max_files_per_trigger)
    return stream_aggregates.stream_story_activity(stream, out, ck)


def stream_busy_spells(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream comments and report when each story was busy."""
    out, ck = _stream_dirs(spark, "stream_spells", run_dir)
    stream = read_stream(spark, table_path(data_dir, "comments"), schemas.COMMENTS, max_files_per_trigger)
    return stream_spells.stream_busy_spells(stream, out, ck)


def stream_score_comments(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream comments and score them with the saved classifiers."""
    bundle = training.models_for(spark, data_dir)
    out, ck = _stream_dirs(spark, "stream_score", run_dir)
    stream = read_stream(spark, table_path(data_dir, "comments"), schemas.COMMENTS, max_files_per_trigger)
    return stream_scoring.stream_score_comments(
        stream, read_table(spark, data_dir, "submissions"), bundle.pipeline, out, ck
    )


# Oracle SQL (DuckDB) of the jobs above whose result SQL can state.
STAGED_COMMENTS_SQL = (
    "SELECT id, link_id, parent_id, author, subreddit, body, created_utc, retrieved_on, score, "
    "controversiality, gilded, author_flair_text, distinguished, stickied FROM comments"
)
STAGED_SUBMISSIONS_SQL = (
    "SELECT id, title, score, author, subreddit, created_utc, retrieved_on, num_comments, over_18, "
    "domain, url, selftext FROM submissions"
)
STAGED_HAND_LABELS_SQL = "SELECT Input_id, labeldem, labelgop, labeldjt FROM hand_labels"
STORY_ACTIVITY_SQL = """
SELECT substr(link_id, 4, 12) AS story_key,
       make_timestamp(CAST((created_utc - (created_utc % 3600)) AS BIGINT) * 1000000) AS hour_start,
       count(*) AS n_comments,
       count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS n_authors
FROM comments GROUP BY 1, 2
"""
