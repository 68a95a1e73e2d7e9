"""Where jobs keep durable intermediate state, and small file-system helpers.

Every job that writes (staged tables, training sets, models, scored tables,
stream checkpoints) writes below one shared folder: the one the cluster names
in ``spark.checkpoint.dir``.  Executors and the driver all see it, so a lost
executor or a restarted driver finds finished work there.  Only a local-mode
session without that setting gets a private temporary folder.

File operations go through Hadoop's ``FileSystem`` so the same code works on
local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}

DONE_MARKER = "_COMPLETE"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """The shared folder for this package's durable files.

    It is ``<spark.checkpoint.dir>/threadmood``.  When the setting is absent a
    local-mode session gets a fresh temporary folder (and Spark's RDD
    checkpoint directory is pointed there too); a cluster session raises,
    because a machine-local folder would be invisible to other executors.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/") + "/threadmood"
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="threadmood-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root + "/rdd-checkpoints")
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` carries the marker written after its last file."""
    return exists(spark, f"{path.rstrip('/')}/{DONE_MARKER}")


def mark_complete(spark: SparkSession, path: str, note: str = "") -> None:
    """Publish ``path`` as finished by giving it its marker file last.

    The marker is written under another name and renamed, so a stop in between
    never leaves a marker without its note.
    """
    fs, jpath = _hadoop_path(spark, f"{path.rstrip('/')}/{DONE_MARKER}")
    _, draft = _hadoop_path(spark, f"{path.rstrip('/')}/_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(note.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, jpath):
        fs.delete(draft, False)  # another run has published this folder first


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _hadoop_path(spark, path)
    stream = fs.open(jpath)
    jvm = spark.sparkContext._jvm
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names (not paths) of the entries directly inside ``path``; empty if absent."""
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def total_bytes(spark: SparkSession, *paths: str) -> int:
    """Summed size of the files below ``paths``; absent ones count as 0."""
    found = [_hadoop_path(spark, path) for path in paths]
    return sum(fs.getContentSummary(jpath).getLength() for fs, jpath in found if fs.exists(jpath))


def input_fingerprint(spark: SparkSession, *paths: str, extra: str = "") -> str:
    """A short digest of the inputs' sizes and modification times.

    Used to key saved models by the data they were trained on, so a rerun on
    unchanged inputs reuses them and changed inputs never see stale models.
    """
    digest = hashlib.sha256(extra.encode("utf-8"))
    for path in paths:
        fs, jpath = _hadoop_path(spark, path)
        qualified = fs.makeQualified(jpath)
        digest.update(str(qualified.toString()).encode("utf-8"))
        if fs.exists(jpath):
            summary = fs.getContentSummary(jpath)
            status = fs.getFileStatus(jpath)
            digest.update(f"{summary.getLength()}:{summary.getFileCount()}".encode())
            digest.update(str(status.getModificationTime()).encode())
    return digest.hexdigest()[:16]
