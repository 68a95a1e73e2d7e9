"""Score comments with saved classifiers as they arrive in a stream.

The saved ``PipelineModel`` is loaded once on the driver; its vocabulary
and coefficients become part of the streaming plan.  Each comment batch is
filtered as batch scoring filters, scored, and without its text joined to the
static story table; the Parquet file sink commits batches exactly once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from threadmood.operators.corpus import with_stories
from threadmood.plans.scoring import score_comments
from threadmood.schemas import SCORED, SCORED_COLUMNS
from threadmood.streaming.io import run_to_end, start_stream


def scored_stream(comment_stream: DataFrame, submissions: DataFrame, model: PipelineModel) -> DataFrame:
    """Streaming scored rows with the columns of the batch scored table."""
    return with_stories(score_comments(comment_stream, model), submissions).select(*SCORED_COLUMNS)


def stream_score_comments(
    comment_stream: DataFrame, submissions: DataFrame, model: PipelineModel, out_dir: str, checkpoint: str
) -> DataFrame:
    """Run the scoring stream to the end into ``out_dir`` and return the scored rows."""
    spark = comment_stream.sparkSession
    writer = scored_stream(comment_stream, submissions, model).writeStream.format("parquet").option("path", out_dir)
    run_to_end(writer.outputMode("append"), checkpoint)
    return spark.read.schema(SCORED).parquet(out_dir)


def start_score_comments(
    comment_stream: DataFrame, submissions: DataFrame, model: PipelineModel, out_dir: str, checkpoint: str,
    trigger: dict | None = None,
):
    """Start scoring arriving comments into Parquet at ``out_dir``; returns the ``StreamingQuery``."""
    writer = scored_stream(comment_stream, submissions, model).writeStream.format("parquet").option("path", out_dir)
    return start_stream(writer.outputMode("append"), checkpoint, trigger)
