"""Helpers shared by the corpus operators: written tables and distributed running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.workspace import new_run_dir

#: A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage with files every executor can reach, so a lost executor
    costs no recomputation, and gives the planner the true size of the table.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_hash(*cols: Column | str) -> Column:
    """A repeatable number spread evenly over 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 1)


def running_total(
    rows: DataFrame, group: str, order: str, value: str | None, out: str, bits: int = 10
) -> DataFrame:
    """Add ``out``: a running total of ``value`` within ``group`` along ``order``.

    ``order`` is a long from 0 to 2^63 - 1 that spreads over that range.  Each
    group is cut into 2^bits ranges of it; one small window over the ranges'
    sums gives every range its start, and one window inside each range adds
    the rest, so no task ever holds a whole group.  Rows that tie in ``order``
    get the same total (that of the last of them).  Without a ``value`` the
    rows are numbered from 0 and ties are numbered one after another.
    """
    piece, start = f"{out}_piece", f"{out}_start"
    rows = rows.withColumn(piece, F.shiftright(order, 63 - bits).cast("int"))
    amount = F.sum(value) if value else F.count("*")
    sums = rows.groupBy(group, piece).agg(amount.alias(start))
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, piece, F.coalesce(F.sum(start).over(before), F.lit(0)).alias(start))
    within = Window.partitionBy(group, piece).orderBy(order)
    inner = F.sum(value).over(within) if value else F.row_number().over(within) - 1
    return (
        rows.join(starts, [group, piece])
        .withColumn(out, F.col(start) + inner)
        .drop(piece, start)
    )
