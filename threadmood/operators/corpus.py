"""Projections, filters and joins that turn raw forum tables into work sets.

* story pairs: each comment attached to its story by the key inside
  ``link_id`` (the first three characters are a type prefix);
* scoring candidates: story pairs whose body the classifiers accept;
* training pairs: hand labels attached to the comments they name.

Joins keep duplicates on both sides (a re-crawled comment joined to a
re-crawled story gives four rows), as the reports weigh every stored row.
Filters on comment columns are written after the join and Catalyst pushes
them below it, so rejected comments never reach the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw label strings that mean positive and negative; anything else is neither.
POSITIVE_LABEL = "1"
NEGATIVE_LABEL = "-1"

# Largest dimension list turned into an IN filter; larger lists join instead.
MAX_INLINE_VALUES = 10_000


def story_key(link_id: str | Column = "link_id") -> Column:
    """Characters 4 to 15 of ``link_id``: the story key after the 3-character prefix.

    The prefix is not checked, so ``t1_x`` and ``x`` give keys too.
    """
    c = F.col(link_id) if isinstance(link_id, str) else link_id
    return F.substring(c, 4, 12)


def project_comments(comments: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Comment columns the scoring path needs; ``link_id`` becomes the story key."""
    return comments.select(
        "id",
        "body",
        "created_utc",
        story_key("link_id").alias("link_id"),
        "author_flair_text",
        F.col("score").alias("cscore"),
        *extra,
    )


def project_submissions(submissions: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Story columns the reports need: ``sub_id, title, sscore`` (plus ``extra`` renamed)."""
    more = [F.col(src).alias(name) for name, src in (extra or {}).items()]
    return submissions.select(F.col("id").alias("sub_id"), "title", F.col("score").alias("sscore"), *more)


def attach_stories(
    comments: DataFrame, submissions: DataFrame, extra: Iterable[str] = (), story_extra: dict[str, str] | None = None
) -> DataFrame:
    """Inner join of comments and stories on the story key.

    Orphans on either side vanish and repeats multiply.  The planner picks the
    strategy: AQE turns it into a broadcast join when the story side turns out
    small at run time and splits skewed partitions (a megathread) otherwise.
    ``extra`` carries more comment columns; ``story_extra`` maps output
    names to more story columns.
    """
    extra = list(extra)
    story_extra = dict(story_extra or {})
    c = project_comments(comments, extra)
    return with_stories(c, submissions, story_extra).select(
        "id", "body", "created_utc", "link_id", "author_flair_text", "cscore",
        "sub_id", "title", "sscore", *extra, *story_extra,
    )


def with_stories(rows: DataFrame, submissions: DataFrame, story_extra: dict[str, str] | None = None) -> DataFrame:
    """Add the story columns to rows whose ``link_id`` is a story key."""
    s = project_submissions(submissions, story_extra)
    return rows.join(s, rows["link_id"] == s["sub_id"], "inner")


def hot_story_counts(rows: DataFrame, share: float) -> tuple[int, dict[str, int]]:
    """(total rows, {story key: rows}) for stories holding at least ``share`` of the rows.

    Takes rows whose ``link_id`` is a story key.  One aggregation over it
    (map-side combined, so a megathread costs one row per task) and a row
    count; at most ``1 / share`` keys can qualify, which bounds the dict.
    """
    total = rows.count()
    floor = max(1, int(total * share))
    counts = rows.where("link_id is not null").groupBy("link_id").agg(F.count(F.lit(1)).alias("n"))
    return total, {r["link_id"]: r["n"] for r in counts.where(F.col("n") >= floor).collect()} if total else {}


def salt_counts(total: int, hot: dict[str, int], partitions: int) -> dict[str, int]:
    """Pieces to cut each hot story into, so no piece exceeds an average partition."""
    per_piece = max(1, total // max(1, partitions))
    return {k: int(max(2, min(partitions, -(-n // per_piece)))) for k, n in hot.items()}


def with_stories_split_hot(
    rows: DataFrame, submissions: DataFrame, share: float | None = None, counted: DataFrame | None = None
) -> DataFrame:
    """``with_stories`` with hot stories salted so they spread over many tasks.

    A story is hot when it holds ``share`` of the rows (default: half of an
    average shuffle partition).  Each of its rows gets a salt -- a hash of the
    row, modulo that story's piece count -- and the story itself is repeated
    once per salt; everything else has salt 0.  The join on (story key, salt)
    then sends a hot story's rows to many partitions in one shuffle.  Rows are
    counted in ``counted`` where a cheaper table with the same threads is at hand.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total, hot = hot_story_counts(rows if counted is None else counted, share or 0.5 / partitions)
    if not hot:
        return with_stories(rows, submissions)
    # At most two stories per shuffle partition are hot, so this table is small.
    pieces = F.broadcast(
        spark.createDataFrame(sorted(salt_counts(total, hot, partitions).items()), "_tm_story string, _tm_pieces int")
    )
    n = F.coalesce("_tm_pieces", F.lit(1))
    keep = rows.columns
    salted = rows.join(pieces, F.col("link_id") == F.col("_tm_story"), "left").select(
        *keep, F.pmod(F.xxhash64(*keep), n).cast("int").alias("_tm_salt")
    )
    s = project_submissions(submissions).join(pieces, F.col("sub_id") == F.col("_tm_story"), "left").select(
        "sub_id", "title", "sscore", F.explode(F.sequence(F.lit(0), n - 1)).alias("_tm_part")
    )
    joined = salted.join(s, (F.col("link_id") == F.col("sub_id")) & (F.col("_tm_salt") == F.col("_tm_part")), "inner")
    return joined.drop("_tm_salt", "_tm_part")


def drop_sarcasm(df: DataFrame, col: str = "body") -> DataFrame:
    """Drop rows whose text holds ``/s`` anywhere (case-sensitive), and NULL text."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).contains("/s"))


def drop_quotes(df: DataFrame, col: str = "body") -> DataFrame:
    """Drop rows whose text starts with an escaped quote ``&gt``, and NULL text."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).startswith("&gt"))


def accepted_for_scoring(df: DataFrame, col: str = "body") -> DataFrame:
    """Both text filters: no NULL body, no sarcasm mark, no leading quote."""
    return drop_quotes(drop_sarcasm(df, col), col)


def scoring_candidates(comments: DataFrame, submissions: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Story pairs that scoring accepts (both filters see the raw body)."""
    return accepted_for_scoring(attach_stories(comments, submissions, extra))


def attach_labels(comments: DataFrame, labels: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """Training pairs: each hand label joined to every comment row it names.

    Ids compare exactly (no trimming).  Gives ``Input_id, retrieved_on, body,
    <label_col>``; a label naming no comment gives no row.
    """
    l = labels.select("Input_id", label_col)
    c = comments.select("id", "retrieved_on", "body")
    return l.join(c, l["Input_id"] == c["id"], "inner").select("Input_id", "retrieved_on", "body", label_col)


def one_vs_rest(label: str | Column, value: str) -> Column:
    """1 when the raw label equals ``value`` exactly, else 0 (NULL included)."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast("int")


def with_targets(df: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """Add ``pos_label`` and ``neg_label``, the two 0/1 training targets."""
    return df.withColumn("pos_label", one_vs_rest(label_col, POSITIVE_LABEL)).withColumn(
        "neg_label", one_vs_rest(label_col, NEGATIVE_LABEL)
    )


def binary_labels(labels: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """Every hand-label row with its two targets."""
    return with_targets(labels.select("Input_id", label_col), label_col)


def _bounded_values(values: DataFrame, col: str, max_values: int) -> list | None:
    """The distinct values of a dimension column, or None when there are too many."""
    rows = values.select(col).distinct().limit(max_values + 1).collect()
    if len(rows) > max_values:
        return None
    return [r[0] for r in rows]


def keep_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``col`` equals one of ``values`` exactly (NULL never matches)."""
    return df.filter(F.col(col).isin(list(values)))


def drop_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values``; NULL values stay."""
    return df.filter(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def region_names(regions: DataFrame, kinds: Iterable[str] = ("state", "district")) -> DataFrame:
    """Names of the map regions of the given kinds (50 states and DC by default)."""
    return regions.filter(F.col("kind").isin(list(kinds))).select("state_name")


def flair_match_key(flair: str | Column = "author_flair_text") -> Column:
    """Lower-cased flair with edge spaces and a trailing ", USA" removed."""
    c = F.col(flair) if isinstance(flair, str) else flair
    return F.lower(F.trim(F.regexp_replace(c, r"(?i), *usa *$", "")))


def canonical_regions(
    df: DataFrame, regions: DataFrame, col: str = "author_flair_text", kinds: Iterable[str] = ("state", "district")
) -> DataFrame:
    """Add ``state`` -- the region a loosely written flair names -- keeping only matches.

    A flair matches a region when, lower-cased and without edge spaces or a
    trailing ", USA", it equals the region's name or postal code.  The
    lookup has two rows per region (name and code) and is broadcast when
    its checked size is under ``MAX_INLINE_VALUES`` rows.
    """
    picked = regions.filter(F.col("kind").isin(list(kinds)))
    lookup = picked.select(F.lower("state_name").alias("_tm_key"), F.col("state_name").alias("state")).unionByName(
        picked.select(F.lower("postal_code").alias("_tm_key"), F.col("state_name").alias("state"))
    ).distinct()
    keyed = df.withColumn("_tm_key", flair_match_key(col))
    small = lookup.limit(MAX_INLINE_VALUES + 1).count() <= MAX_INLINE_VALUES
    return keyed.join(F.broadcast(lookup) if small else lookup, "_tm_key").drop("_tm_key")


def keep_regions(
    df: DataFrame,
    regions: DataFrame,
    col: str = "author_flair_text",
    kinds: Iterable[str] = ("state", "district"),
    max_inline: int = MAX_INLINE_VALUES,
) -> DataFrame:
    """Keep rows whose ``col`` is exactly a region name of the given kinds.

    A region list of checked, bounded size becomes an IN filter, which reaches
    the Parquet scan as a pushed filter; a longer one is a left-semi join.
    """
    names = region_names(regions, kinds)
    values = _bounded_values(names, "state_name", max_inline)
    if values is not None:
        return keep_values(df, col, values)
    return df.join(names, df[col] == names["state_name"], "left_semi")


# Oracle SQL (DuckDB) over the raw tables, one statement per operator.
STORY_PAIRS_SQL = """
SELECT c.id, c.body, c.created_utc, substr(c.link_id, 4, 12) AS link_id,
       c.author_flair_text, c.score AS cscore, s.id AS sub_id, s.title, s.score AS sscore
FROM comments c JOIN submissions s ON substr(c.link_id, 4, 12) = s.id
"""

SCORING_CANDIDATES_SQL = STORY_PAIRS_SQL + """
WHERE c.body IS NOT NULL AND NOT contains(c.body, '/s') AND NOT starts_with(c.body, '&gt')
"""

TRAINING_PAIRS_SQL = """
SELECT h.Input_id, c.retrieved_on, c.body, h.labeldjt
FROM hand_labels h JOIN comments c ON h.Input_id = c.id
"""

BINARY_LABELS_SQL = """
SELECT Input_id, labeldjt,
       CAST(CASE WHEN labeldjt = '1' THEN 1 ELSE 0 END AS INTEGER) AS pos_label,
       CAST(CASE WHEN labeldjt = '-1' THEN 1 ELSE 0 END AS INTEGER) AS neg_label
FROM hand_labels
"""
