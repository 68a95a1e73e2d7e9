"""A SparkSession configured for the jobs in this package.

The jobs run on any session; this helper only applies the settings that
matter when the inputs are large: adaptive execution with skew splitting and
partition coalescing, shuffle partitions sized from the shuffled volume, the
RocksDB state store for streams, and a shared checkpoint folder for durable
state.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024
#: Every map task writes a block for every shuffle partition, so more of them cost more than they help.
MAX_SHUFFLE_PARTITIONS = 20_000


def shuffle_partitions_for(shuffled_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 8) -> int:
    """Initial shuffle partitions so each holds about ``target_bytes``, within bounds.

    AQE coalesces them after each map stage, so erring high is cheap.
    """
    return min(MAX_SHUFFLE_PARTITIONS, max(minimum, -(-int(shuffled_bytes) // int(target_bytes))))


def build_session(
    app_name: str = "threadmood",
    checkpoint_dir: str | None = None,
    shuffled_bytes: int | None = None,
    master: str | None = None,
) -> SparkSession:
    """Create (or get) a session with the settings above.

    ``shuffled_bytes`` is what the largest join or aggregation moves; the jobs
    drop comment text before they shuffle, so it is far less than the input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffled_bytes:
        parts = shuffle_partitions_for(shuffled_bytes)
        builder = builder.config("spark.sql.shuffle.partitions", str(parts)).config(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts)
        )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
