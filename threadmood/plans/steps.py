"""Single-step jobs: each building block of the pipeline run alone over the tables.

These expose one operator at a time over a folder of forum tables -- a text
cleaning step, a projection, a filter, a calendar column, a source or sink
round trip -- so each step can be inspected, timed and checked on its own.
Every job reads the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood import schemas, workspace
from threadmood.functions import columns, text
from threadmood.operators import corpus
from threadmood.operators.sampling import sample_rows
from threadmood.plans import scoring, training
from threadmood.sources.tables import read_parquet, read_table, spread_partitions, write_parquet

KEYS = ("id", "retrieved_on")


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_partitions(read_table(spark, data_dir, "comments"))


def _text_step(spark: SparkSession, data_dir: str, out: str, build) -> DataFrame:
    c = _comments(spark, data_dir).select(*KEYS, "body")
    return c.select(*KEYS, build(F.col("body")).alias(out))


# ---------------------------------------------------------------- text steps

def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased body with newlines and tabs as spaces."""
    return _text_step(spark, data_dir, "text", text.normalize)


def text_unwrap_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized body with Markdown links replaced by their anchor text."""
    return _text_step(spark, data_dir, "text", lambda b: text.unwrap_links(text.normalize(b)))


def text_strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """After link unwrapping, bare http(s) and www. runs deleted."""
    return _text_step(spark, data_dir, "text", lambda b: text.strip_urls(text.unwrap_links(text.normalize(b))))


def text_strip_backslashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fully cleaned text the tokenizer reads."""
    return _text_step(spark, data_dir, "text", text.cleaned)


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and marks of each body, in order."""
    return _text_step(spark, data_dir, "tokens", lambda b: text.tokens(text.cleaned(b)))


def _arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.with_text_arrays(_comments(spark, data_dir).select(*KEYS, "body"))


def text_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed text: words and marks single-spaced."""
    return _arrays(spark, data_dir).select(*KEYS, F.array_join("tokens", " ").alias("parsed_text"))


def text_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words without marks, space-joined."""
    return _arrays(spark, data_dir).select(*KEYS, F.array_join("unigram_terms", " ").alias("unigrams"))


def text_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of words between marks (empty runs dropped)."""
    arrays = _arrays(spark, data_dir)
    return arrays.select(*KEYS, text.clause_array("tokens").alias("clauses"))


def text_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs joined by '_', never across a mark."""
    return _arrays(spark, data_dir).select(*KEYS, F.array_join("bigram_terms", " ").alias("bigrams"))


def text_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word triples joined by '_', never across a mark."""
    return _arrays(spark, data_dir).select(*KEYS, F.array_join("trigram_terms", " ").alias("trigrams"))


# ---------------------------------------------------------------- projections, filters, columns

def project_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment columns scoring needs, ``link_id`` reduced to the story key."""
    return corpus.project_comments(read_table(spark, data_dir, "comments"))


def project_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sub_id, title, sscore`` of every story row."""
    return corpus.project_submissions(read_table(spark, data_dir, "submissions"))


def filter_sarcasm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments without a ``/s`` mark (and with a body)."""
    return corpus.drop_sarcasm(read_table(spark, data_dir, "comments")).select(*KEYS, "body")


def filter_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments that do not open with an escaped quote (and have a body)."""
    return corpus.drop_quotes(read_table(spark, data_dir, "comments")).select(*KEYS, "body")


def filter_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose flair names a state or DC exactly."""
    c = read_table(spark, data_dir, "comments").select(*KEYS, "author_flair_text")
    return corpus.keep_regions(c, read_table(spark, data_dir, "map_regions"))


def story_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The story key inside every comment's ``link_id``."""
    c = read_table(spark, data_dir, "comments")
    return c.select(*KEYS, "link_id", corpus.story_key("link_id").alias("story_key"))


def epoch_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC calendar date of every comment."""
    c = read_table(spark, data_dir, "comments")
    return c.select(*KEYS, "created_utc", columns.utc_date("created_utc").alias("date"))


def sample_story_pairs(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """A repeatable Bernoulli sample of story pairs, keyed by both sides."""
    pairs = corpus.attach_stories(
        read_table(spark, data_dir, "comments"), read_table(spark, data_dir, "submissions"), extra=["retrieved_on"]
    )
    return sample_rows(pairs, fraction, seed, key=["id", "retrieved_on", "sub_id", "sscore", "title"])


# ---------------------------------------------------------------- sources and sinks

def parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments written as Parquet and read back with the declared schema."""
    path = f"{workspace.new_run_dir(spark, 'sink_parquet')}/comments"
    write_parquet(read_table(spark, data_dir, "comments"), path)
    return read_parquet(spark, path, schemas.COMMENTS)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories read with the declared schema."""
    return read_table(spark, data_dir, "submissions")


# ---------------------------------------------------------------- model steps

def train_classifier(spark: SparkSession, data_dir: str, reg_param: float = 1.0) -> DataFrame:
    """One plain fit per classifier on its training half (no cross-validation).

    ``classifier, reg_param, iterations, train_rows, train_auc``.
    """
    bundle = training.models_for(spark, data_dir)
    stored = read_parquet(spark, f"{bundle.path}/training_rows")
    feats = bundle.pipeline.stages[0].transform(stored).persist()
    try:
        config = training.TrainingConfig()
        rows = []
        for clf in training.CLASSIFIERS:
            train = training.with_split(feats, clf, config).filter(F.col("half") == 0)
            model = training.logistic(clf, config).setRegParam(reg_param).fit(train)
            auc_value = training.evaluator(clf).evaluate(model.transform(train))
            rows.append((clf.name, float(reg_param), int(model.summary.totalIterations), train.count(), float(auc_value)))
    finally:
        feats.unpersist()
    return spark.createDataFrame(
        rows, "classifier string, reg_param double, iterations int, train_rows bigint, train_auc double"
    )


def with_decision(df: DataFrame, probability: str, threshold: float, out: str) -> DataFrame:
    """``out`` = 1.0 when the class-1 probability is strictly above ``threshold``."""
    from pyspark.ml.functions import vector_to_array

    p1 = vector_to_array(F.col(probability)).getItem(1)
    return df.withColumn(f"{out}_p", p1).withColumn(out, (p1 > F.lit(float(threshold))).cast("double"))


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled comments with both class-1 probabilities and the thresholded decisions.

    ``Input_id, retrieved_on, pos_p, pos, neg_p, neg``; the decisions equal
    the saved classifiers' own predictions.
    """
    bundle = training.models_for(spark, data_dir)
    stored = read_parquet(spark, f"{bundle.path}/training_rows").select("Input_id", "retrieved_on", "tokens")
    scored = bundle.pipeline.transform(stored).drop("pos", "neg")
    scored = with_decision(scored, "pos_probability", training.POSITIVE.threshold, "pos")
    scored = with_decision(scored, "neg_probability", training.NEGATIVE.threshold, "neg")
    return scored.select("Input_id", "retrieved_on", "pos_p", "pos", "neg_p", "neg")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates with the saved bundle, without persisting (a lazy plan)."""
    bundle = training.models_for(spark, data_dir)
    cands = corpus.scoring_candidates(_comments(spark, data_dir), read_table(spark, data_dir, "submissions"))
    return scoring.score(cands, bundle.pipeline)


# ---------------------------------------------------------------- oracle SQL (DuckDB)

def _over_text(select: str) -> str:
    return "WITH " + text.TEXT_STEPS_SQL + select


TEXT_NORMALIZE_SQL = _over_text("SELECT id, retrieved_on, t AS text FROM normalized")
TEXT_UNWRAP_LINKS_SQL = _over_text("SELECT id, retrieved_on, t AS text FROM unwrapped")
TEXT_STRIP_URLS_SQL = _over_text("SELECT id, retrieved_on, t AS text FROM stripped")
TEXT_STRIP_BACKSLASHES_SQL = _over_text("SELECT id, retrieved_on, t AS text FROM unslashed")
TEXT_TOKENS_SQL = _over_text("SELECT id, retrieved_on, tokens FROM tokenized")
TEXT_PARSED_SQL = _over_text("SELECT id, retrieved_on, array_to_string(tokens, ' ') AS parsed_text FROM grams")
TEXT_UNIGRAMS_SQL = _over_text("SELECT id, retrieved_on, array_to_string(uni, ' ') AS unigrams FROM grams")
TEXT_BIGRAMS_SQL = _over_text("SELECT id, retrieved_on, array_to_string(bi, ' ') AS bigrams FROM grams")
TEXT_TRIGRAMS_SQL = _over_text("SELECT id, retrieved_on, array_to_string(tri, ' ') AS trigrams FROM grams")
TEXT_CLAUSES_SQL = _over_text(
    "SELECT id, retrieved_on, list_filter(regexp_split_to_array(array_to_string("
    "list_transform(tokens, lambda x: CASE WHEN x IN (',', '.', '!', '?', ':', ';') THEN chr(10) ELSE x END), ' '), "
    "' ?' || chr(10) || ' ?'), lambda r: r <> '') AS clauses FROM grams"
)
COMMENT_NGRAMS_SQL = _over_text(
    """SELECT id, retrieved_on, CAST(1 AS INTEGER) AS n, CAST(generate_subscripts(uni, 1) AS INTEGER) AS position,
              unnest(uni) AS gram FROM grams
       UNION ALL
       SELECT id, retrieved_on, CAST(2 AS INTEGER), CAST(generate_subscripts(bi, 1) AS INTEGER), unnest(bi) FROM grams
       UNION ALL
       SELECT id, retrieved_on, CAST(3 AS INTEGER), CAST(generate_subscripts(tri, 1) AS INTEGER), unnest(tri) FROM grams"""
)
_BAGS = """, bags AS (SELECT id, retrieved_on, list_concat(list_concat(list_concat(tokens, uni), bi), tri) AS tokens FROM grams),
labelled AS (
  SELECT h.Input_id, b.retrieved_on, b.tokens, h.labeldjt,
         CAST(CASE WHEN h.labeldjt = '1' THEN 1 ELSE 0 END AS INTEGER) AS pos_label,
         CAST(CASE WHEN h.labeldjt = '-1' THEN 1 ELSE 0 END AS INTEGER) AS neg_label
  FROM hand_labels h JOIN bags b ON h.Input_id = b.id),
numbered AS (SELECT row_number() OVER () AS rid, tokens FROM labelled),
occurrences AS (SELECT rid, unnest(tokens) AS term FROM numbered),
stats AS (SELECT term, count(DISTINCT rid) AS df, count(*) AS tf FROM occurrences GROUP BY term),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY tf DESC, term ASC) - 1 AS INTEGER) AS term_index, df, tf
  FROM stats WHERE df >= 10 ORDER BY tf DESC, term ASC LIMIT 262144)
"""
TRAINING_ROWS_SQL = "WITH " + text.TEXT_STEPS_SQL + _BAGS + "SELECT * FROM labelled"
VOCABULARY_SQL = "WITH " + text.TEXT_STEPS_SQL + _BAGS + "SELECT term, term_index, df, tf FROM vocab"
BINARY_FEATURES_SQL = "WITH " + text.TEXT_STEPS_SQL + _BAGS + """
SELECT DISTINCT l.Input_id, v.term_index
FROM (SELECT Input_id, unnest(tokens) AS term FROM labelled) l JOIN vocab v ON l.term = v.term
"""
PROJECT_COMMENTS_SQL = """
SELECT id, body, created_utc, substr(link_id, 4, 12) AS link_id, author_flair_text, score AS cscore FROM comments
"""
PROJECT_SUBMISSIONS_SQL = "SELECT id AS sub_id, title, score AS sscore FROM submissions"
FILTER_SARCASM_SQL = "SELECT id, retrieved_on, body FROM comments WHERE body IS NOT NULL AND NOT contains(body, '/s')"
FILTER_QUOTES_SQL = "SELECT id, retrieved_on, body FROM comments WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')"
FILTER_STATES_SQL = """
SELECT id, retrieved_on, author_flair_text FROM comments
WHERE author_flair_text IN (SELECT state_name FROM map_regions WHERE kind IN ('state', 'district'))
"""
STORY_KEY_SQL = "SELECT id, retrieved_on, link_id, substr(link_id, 4, 12) AS story_key FROM comments"
EPOCH_TO_DATE_SQL = """
SELECT id, retrieved_on, created_utc,
       CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS DATE) AS date FROM comments
"""
SCAN_PARQUET_SQL = (
    "SELECT id, title, score, author, subreddit, created_utc, retrieved_on, num_comments, over_18, "
    "domain, url, selftext FROM submissions"
)
PARQUET_ROUND_TRIP_SQL = (
    "SELECT id, link_id, parent_id, author, subreddit, body, created_utc, retrieved_on, score, "
    "controversiality, gilded, author_flair_text, distinguished, stickied FROM comments"
)
