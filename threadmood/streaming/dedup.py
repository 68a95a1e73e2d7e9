"""Keep the first crawl of every comment from a stream of repeats and re-crawls.

The first crawl of a comment is its row with the smallest ``retrieved_on``.
Crawls mostly arrive in that order, but one may come late, and one micro-batch
may hold several crawls of an id.  So each micro-batch goes through
``FirstCrawlSink``:

1. the batch is reduced to its earliest crawl per id (an aggregation with
   map-side combining, all in the JVM);
2. rows no earlier than one already passed on are removed with a left-anti
   join against the ids and crawl times of the sink's own finished output;
3. the rows are written to a folder for that batch id, marked complete last.

``read`` gives the earliest crawl passed on per id, so a late first crawl
replaces the one that came before it.  A batch replayed after a restart finds
its folder complete and is skipped; a batch stopped half-way left no marker and
is redone in a fresh attempt folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from threadmood import workspace
from threadmood.operators.latest import earliest_versions
from threadmood.schemas import COMMENTS
from threadmood.sources.tables import write_parquet
from threadmood.streaming.io import run_to_end, start_stream

_CRAWLS = T.StructType([T.StructField("id", T.StringType()), T.StructField("retrieved_on", T.LongType())])


class FirstCrawlSink:
    """``foreachBatch`` sink that appends a comment's crawl if none as early came before."""

    def __init__(self, path: str, schema: T.StructType = COMMENTS):
        self.path = path.rstrip("/")
        self.schema = schema

    def finished(self, spark: SparkSession) -> list[tuple[int, str]]:
        out = []
        for name in workspace.list_children(spark, self.path):
            if name.startswith("batch=") and not name.endswith("-attempts"):
                folder = f"{self.path}/{name}"
                if workspace.is_complete(spark, folder):
                    note = workspace.read_text(spark, f"{folder}/{workspace.DONE_MARKER}").strip()
                    out.append((int(name.split("=", 1)[1]), note))
        return sorted(out)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{self.path}/batch={batch_id}"
        if workspace.is_complete(spark, folder):
            return
        firsts = earliest_versions(batch.select(*[f.name for f in self.schema.fields]))
        earlier = [p for b, p in self.finished(spark) if b < batch_id]
        if earlier:
            seen = spark.read.schema(_CRAWLS).parquet(*earlier)
            known = (firsts["id"] == seen["id"]) & (seen["retrieved_on"] <= firsts["retrieved_on"])
            firsts = firsts.join(seen, known, "left_anti")
        attempt = f"{folder}-attempts/{workspace.new_run_dir(spark, 'batch').rsplit('/', 1)[-1]}"
        write_parquet(firsts, attempt)
        workspace.mark_complete(spark, folder, attempt)

    def read(self, spark: SparkSession) -> DataFrame:
        """The first crawl of every comment so far."""
        paths = [p for _, p in self.finished(spark)]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return earliest_versions(spark.read.schema(self.schema).parquet(*paths))


def stream_dedup_comments(comment_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Run the de-duplicating stream to the end into ``out_dir``; return the first crawls."""
    sink = FirstCrawlSink(out_dir)
    run_to_end(comment_stream.writeStream.foreachBatch(sink), checkpoint)
    return sink.read(comment_stream.sparkSession)


def start_dedup_comments(comment_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start passing first crawls on; read them with ``FirstCrawlSink(out_dir).read(spark)``."""
    return start_stream(comment_stream.writeStream.foreachBatch(FirstCrawlSink(out_dir)), checkpoint, trigger)
