"""Reports as single headered CSV files, and reading them back with types.

A report is small (one row per day, state, score or title), so it is
gathered into one task only after the aggregation has run in parallel, and
written as one part file.  Quoting is set for faithful text: quotes inside a
field are doubled, edge spaces are kept, and line breaks stay inside quoted
fields; reading back uses the same options and a declared schema, so titles
and doubles come back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from threadmood.sources.tables import NULL_TOKEN

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": NULL_TOKEN,
}


def write_report(df: DataFrame, path: str, mode: str = "errorifexists", quote_all: bool = False) -> None:
    """Write ``df`` as one headered CSV file in folder ``path``.

    Fails when ``path`` exists unless ``mode='overwrite'``.
    """
    writer = df.repartition(1).write.mode(mode).options(**CSV_OPTIONS)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    writer.csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report folder written by ``write_report`` with declared column types."""
    options = dict(CSV_OPTIONS)
    options.pop("lineSep")
    return spark.read.schema(schema).options(**options).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
