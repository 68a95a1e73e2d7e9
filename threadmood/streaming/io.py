"""Streaming sources and an exactly-once sink for updating aggregates.

Comments arrive as Parquet files in a folder (or as one file).  The source
reads them with the declared schema.

Aggregating streams run in *update* mode: each micro-batch emits only the
groups it changed.  ``ChangelogSink`` appends those rows durably, one folder
per batch id, marked complete after its files; a batch replayed after a
restart finds its folder complete and is skipped, so nothing is counted
twice.  ``latest_rows`` reads the log back and keeps, per key, the row of
the newest batch -- which is the group's current value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmood import workspace
from threadmood.sources.tables import write_parquet


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders; a single file is addressed through a glob
    that matches exactly that file (its last character as a one-letter
    class), so its parent folder is not scanned for other files.
    """
    fs_path = path.rstrip("/")
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(fs_path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{fs_path[:-1]}[{fs_path[-1]}]"
    return fs_path


#: Files in one micro-batch, so that a backlog is worked off in bounded steps.
MAX_FILES_PER_TRIGGER = 1_000


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or MAX_FILES_PER_TRIGGER)
    return reader.parquet(stream_source_path(spark, path))


class ChangelogSink:
    """Append each micro-batch's updated groups to ``path/batch=<id>``, exactly once."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{self.path}/batch={batch_id}"
        if workspace.is_complete(spark, folder):
            return
        attempt = f"{folder}-attempts/{workspace.new_run_dir(spark, 'batch').rsplit('/', 1)[-1]}"
        write_parquet(batch.withColumn("_tm_batch", F.lit(batch_id).cast("long")), attempt)
        workspace.mark_complete(spark, folder, attempt)

    def finished_batches(self, spark: SparkSession) -> list[tuple[int, str]]:
        out = []
        for name in workspace.list_children(spark, self.path):
            if name.startswith("batch=") and not name.endswith("-attempts"):
                folder = f"{self.path}/{name}"
                if workspace.is_complete(spark, folder):
                    note = workspace.read_text(spark, f"{folder}/{workspace.DONE_MARKER}").strip()
                    out.append((int(name.split("=", 1)[1]), note))
        return sorted(out)

    def latest_rows(self, spark: SparkSession, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
        """Per key, the row written by the newest batch."""
        paths = [path for _, path in self.finished_batches(spark)]
        if not paths:
            return spark.createDataFrame([], schema)
        logged = T.StructType(list(schema.fields) + [T.StructField("_tm_batch", T.LongType())])
        log = spark.read.schema(logged).parquet(*paths)
        others = [f.name for f in schema.fields if f.name not in keys]
        newest = log.groupBy(*keys).agg(
            F.max_by(F.struct(*others), F.col("_tm_batch")).alias("_tm_row")
        )
        return newest.select(*keys, *[F.col(f"_tm_row.{c}").alias(c) for c in others])


def start_stream(query_writer, checkpoint: str, trigger: dict | None = None):
    """Start a stream with progress kept in ``checkpoint``; returns the ``StreamingQuery``.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords, e.g.
    ``{"processingTime": "1 minute"}`` for continuous operation; the default
    processes everything available and stops.
    """
    return query_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query_writer, checkpoint: str):
    """Process everything available, then stop.

    ``availableNow`` reads all input present at start in bounded batches and
    stops; progress lives in ``checkpoint``, so a second call resumes.
    """
    query = start_stream(query_writer, checkpoint)
    query.awaitTermination()
    return query
