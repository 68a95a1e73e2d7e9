"""Readers and writers for the forum tables.

All readers take a declared schema (see ``threadmood.schemas``); inference is
available only on request.  Parquet is the working format: it keeps column
pruning and predicate pushdown at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from threadmood import schemas, workspace


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with ``schema`` only the declared columns are read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the forum tables (comments, submissions, hand_labels, map_regions)."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES.get(name))


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    corrupt_column: str | None = None,
) -> DataFrame:
    """Read JSON lines (plain or compressed, e.g. ``.bz2``) with a declared schema.

    With ``corrupt_column`` the reader is permissive: a line that does not fit
    the schema keeps its raw text in that column instead of failing the job.
    """
    reader = spark.read
    if schema is not None:
        if corrupt_column:
            schema = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType())])
            reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
        reader = reader.schema(schema)
    return reader.json(path)


#: Stands for NULL in CSV files: U+FDD0 is no character, so no text holds it,
#: and an empty string ("" in the file) stays apart from NULL.
NULL_TOKEN = "\ufdd0"


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, null_value: str | None = None
) -> DataFrame:
    """Read a headered CSV file.

    Without a schema every column is a string named after the header, which is
    how hand labels are kept.  Values are not trimmed, and quoted fields may
    span lines.  By default an empty field is NULL; with ``null_value`` only
    that token is NULL and a quoted empty field stays an empty string.
    """
    reader = spark.read
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = (
        reader.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; by default fail when ``path`` already exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so later steps start from files."""
    path = workspace.new_run_dir(df.sparkSession, job)
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


def spread_partitions(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields too few partitions.

    Call it on a freshly read table (a plain scan) before per-row CPU work
    (text cleaning, scoring); on a plan with joins, asking for the partition
    count would make adaptive execution run those joins early.  A big input is already split into many scan partitions and
    passes through untouched; a small file that Spark reads as one
    partition (one row group) would otherwise run all of that work on one
    core.  Counting scan partitions of a plain file scan runs no job.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
