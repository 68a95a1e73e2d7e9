"""Stage raw forum files into typed Parquet tables.

Staging reads a source with the declared schema and writes it unchanged:
no trimming, case change or Unicode normalisation, repeats and re-crawls
kept.  Records that break the declared types go to a quarantine table with
the raw record and a reason instead of failing the job or being dropped.

* JSON lines: a permissive read with a corrupt-record column catches lines
  whose fields do not fit the schema.
* CSV: every column is text named by the header (hand labels), so no value
  can break a type.
* Parquet: types live in the file footer.  When they already equal the
  declared ones no row can break them, and the data is written in one pass;
  otherwise each column is converted with ``try_cast`` and rows whose value
  does not convert are quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmood.sources.tables import NULL_TOKEN, read_csv, read_json, read_parquet, write_parquet

CORRUPT = "_corrupt_record"

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("record", T.StringType()), T.StructField("reason", T.StringType())]
)


@dataclass
class StagedTable:
    path: str
    quarantine_path: str | None
    table: DataFrame
    quarantine: DataFrame | None


def _typed_from_parquet(raw: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame | None]:
    present = {f.name: f.dataType for f in raw.schema.fields}
    if all(present.get(f.name) == f.dataType for f in schema.fields):
        # No row can break types the file already has: the quarantine is empty.
        empty = raw.sparkSession.createDataFrame([], QUARANTINE_SCHEMA)
        return raw.select(*[f.name for f in schema.fields]), empty
    converted, broken = [], []
    for f in schema.fields:
        if f.name not in present:
            converted.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        value = F.col(f.name).try_cast(f.dataType)
        converted.append(value.alias(f.name))
        broken.append(F.when(F.col(f.name).isNotNull() & value.isNull(), F.lit(f.name)))
    reason = F.concat_ws(",", *broken) if broken else F.lit("")
    tagged = raw.withColumn("_tm_reason", reason)
    good = tagged.filter(F.col("_tm_reason") == "").select(*converted)
    bad = tagged.filter(F.col("_tm_reason") != "").select(
        F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("record"),
        F.concat(F.lit("bad_type:"), F.col("_tm_reason")).alias("reason"),
    )
    return good, bad


def stage_table(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    fmt: str = "parquet",
    quarantine: str | None = None,
    mode: str = "errorifexists",
) -> StagedTable:
    """Stage ``source`` (``json``, ``csv`` or ``parquet``) into ``target``.

    ``mode='errorifexists'`` (the default) fails when ``target`` exists;
    ``'overwrite'`` replaces it.  Quarantined records go to ``quarantine``
    (default ``<target>_quarantine``) as ``record, reason``.
    """
    quarantine = quarantine or f"{target.rstrip('/')}_quarantine"
    bad = None
    parsed = None
    if fmt == "json":
        # Parse every column once: which lines are corrupt depends on the
        # full schema, so both outputs read the same (disk-backed) result.
        raw = read_json(spark, source, schema, corrupt_column=CORRUPT).persist(StorageLevel.MEMORY_AND_DISK)
        parsed = raw
        good = raw.filter(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
        bad = raw.filter(F.col(CORRUPT).isNotNull()).select(
            F.col(CORRUPT).alias("record"), F.lit("malformed_or_bad_type").alias("reason")
        )
    elif fmt == "csv":
        raw = read_csv(spark, source, null_value=NULL_TOKEN)
        good = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    elif fmt == "parquet":
        good, bad = _typed_from_parquet(read_parquet(spark, source), schema)
    else:
        raise ValueError(f"unknown source format {fmt!r}")
    try:
        write_parquet(good, target, mode)
        if bad is not None:
            write_parquet(bad, quarantine, mode)
    finally:
        if parsed is not None:
            parsed.unpersist()
    staged = read_parquet(spark, target, schema)
    held = read_parquet(spark, quarantine, QUARANTINE_SCHEMA) if bad is not None else None
    return StagedTable(target, quarantine if bad is not None else None, staged, held)
