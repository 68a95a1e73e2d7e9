"""Write every sentiment report from one scored table.

All keyed reports come out of one grouping-sets aggregation over the scored
table (one scan, one shuffle); that small result is persisted and split into
the overall, daily, state, comment-score, story-score and title reports, and
the two top-ten lists are taken from the title report.  Each report is one
headered CSV file.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmood.operators import rates
from threadmood.sources.reports import write_report

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

REPORT_ORDER = {
    "rates_overall": [],
    "rates_by_day": ["date"],
    "rates_by_state": ["author_flair_text"],
    "rates_by_comment_score": ["cscore"],
    "rates_by_story_score": ["sscore"],
}


def write_all_reports(spark: SparkSession, scored: DataFrame, regions: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Write the reports below ``out_dir``; returns ``report, path, n_rows`` per file.

    The reports are independent small jobs over one persisted aggregate, so
    they are submitted together from a thread pool.
    """
    combined = rates.all_rates(scored, regions).persist()
    try:
        combined.count()
        reports = {}
        for name, order in REPORT_ORDER.items():
            report = rates.report_from_all(combined, name)
            reports[name] = report.orderBy(*order) if order else report
        titles = rates.report_from_all(combined, "rates_by_title")
        for name, by in (("top_positive_stories", "pos"), ("top_negative_stories", "neg")):
            metric = f"avg_{by}"
            top = titles.orderBy(F.desc(metric), F.asc("title")).limit(k)
            ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(metric), F.asc("title"))).cast("int"))
            reports[name] = ranked.select("rank", "title", *rates.RATE_COLUMNS).orderBy("rank")

        def write(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
            name, report = item
            path = f"{out_dir}/{name}"
            write_report(report, path)
            return name, path, report.count()

        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            manifest = list(pool.map(write, reports.items()))
    finally:
        combined.unpersist()
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)
