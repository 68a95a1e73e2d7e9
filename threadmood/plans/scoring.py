"""Score comments with saved classifiers and persist the scored table.

Scoring appends the token bag, runs the saved ``PipelineModel`` (vocabulary
then both classifiers, all JVM-side) and keeps only report columns: text,
vectors and probabilities never reach the scored table.  Reports then read
that table instead of re-running inference.

``score_in_units`` makes long scoring runs restartable: rows are staged
once, bucketed by a hash of the comment id; each bucket is scored into its
own folder and marked complete, so a restarted run skips finished buckets,
and the final table is published only after every bucket is done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood import workspace
from threadmood.functions.columns import keyed_bucket
from threadmood.functions.text import with_token_bag
from threadmood.operators.corpus import accepted_for_scoring, project_comments, story_key, with_stories_split_hot
from threadmood.schemas import SCORED, SCORED_COLUMNS
from threadmood.sources.tables import read_parquet, write_parquet


def score(candidates: DataFrame, model: PipelineModel, keep: list[str] | None = None) -> DataFrame:
    """Apply both classifiers to ``candidates``; ``pos`` and ``neg`` are 0.0 or 1.0."""
    keep = keep or SCORED_COLUMNS
    bagged = with_token_bag(candidates, "body", "tokens")
    return model.transform(bagged).select(*keep)


#: What is left of a comment once it is scored: everything but its text.
_NARROW_COLUMNS = ["id", "created_utc", "link_id", "author_flair_text", "cscore", "pos", "neg"]


def score_comments(comments: DataFrame, model: PipelineModel) -> DataFrame:
    """Score the comments that scoring accepts; their text is dropped, ``link_id`` is the story key.

    Predictions need only the text, so they come before the story join, which
    then shuffles narrow rows.
    """
    return score(accepted_for_scoring(project_comments(comments)), model, _NARROW_COLUMNS)


def score_with_stories(comments: DataFrame, submissions: DataFrame, model: PipelineModel) -> DataFrame:
    """Scored rows of every accepted comment that has a story; hot threads are spread over many tasks."""
    keys = comments.select(story_key("link_id").alias("link_id"))
    return with_stories_split_hot(score_comments(comments, model), submissions, counted=keys).select(*SCORED_COLUMNS)


def checkpoint_scored(scored: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the scored rows to ``path`` and return them read back from there."""
    spark = scored.sparkSession
    write_parquet(scored, path, mode)
    return read_parquet(spark, path)


def score_in_units(
    spark: SparkSession,
    candidates: DataFrame,
    scorer: Callable[[DataFrame], DataFrame],
    job_dir: str,
    units: int = 16,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Score ``candidates`` in ``units`` durable buckets below ``job_dir``.

    Layout: ``staged/`` holds the candidates partitioned by ``unit`` (one
    scan of the inputs however many units there are); ``units/unit=k/``
    holds finished buckets, each marked complete after its files; ``final/``
    is the published table.  Rerunning with the same ``job_dir`` resumes:
    finished steps are skipped and unfinished ones are redone in a fresh
    attempt folder, so no row is lost or doubled.  The number of units is kept
    with the staged rows; a restart uses that one, whatever it is given.
    ``stop_after`` ends the
    run after that many newly scored units (used to rehearse a stop); the
    return value is then ``None``.
    """
    staged = f"{job_dir}/staged"
    if not workspace.is_complete(spark, staged):
        attempt = f"{staged}-attempts/{workspace.new_run_dir(spark, 'stage').rsplit('/', 1)[-1]}"
        unit = keyed_bucket("unit", units, "id")
        write_parquet(candidates.withColumn("unit", unit), attempt, partition_by=["unit"])
        workspace.mark_complete(spark, staged, f"{attempt}\n{units}")
    staged_path, staged_units = workspace.read_text(spark, f"{staged}/{workspace.DONE_MARKER}").split("\n")
    units = int(staged_units)
    done_now = 0
    for k in range(units):
        unit_dir = f"{job_dir}/units/unit={k}"
        if workspace.is_complete(spark, unit_dir):
            continue
        if stop_after is not None and done_now >= stop_after:
            return None
        rows = read_parquet(spark, staged_path).filter(F.col("unit") == k).drop("unit")
        attempt = f"{unit_dir}-attempts/{workspace.new_run_dir(spark, 'unit').rsplit('/', 1)[-1]}"
        write_parquet(scorer(rows), attempt)
        workspace.mark_complete(spark, unit_dir, attempt)
        done_now += 1
    final = f"{job_dir}/final"
    if not workspace.is_complete(spark, final):
        paths = [
            workspace.read_text(spark, f"{job_dir}/units/unit={k}/{workspace.DONE_MARKER}").strip()
            for k in range(units)
        ]
        workspace.mark_complete(spark, final, "\n".join(paths))
    paths = workspace.read_text(spark, f"{final}/{workspace.DONE_MARKER}").strip().split("\n")
    return spark.read.schema(SCORED).parquet(*paths)
