"""Whole jobs against values computed here from their scored tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timezone

import pytest

from threadmood.plans import jobs
from threadmood.sources.reports import read_report


def _daily_means(scored):
    days = defaultdict(list)
    for r in scored.collect():
        days[datetime.fromtimestamp(r["created_utc"], timezone.utc).date()].append((r["pos"], r["neg"]))
    return {day: tuple(sum(x) / len(x) for x in zip(*rows, strict=True)) for day, rows in days.items()}


def _by_day(report):
    return {r["date"]: pytest.approx((r["avg_pos"], r["avg_neg"])) for r in report.collect()}


def test_daily_slice_is_the_daily_mean_of_the_scores(spark, small_dir):
    scored = jobs.score_comments(spark, small_dir)
    assert scored.count() == jobs.scoring_candidates(spark, small_dir).count()
    assert _daily_means(scored) == _by_day(jobs.daily_sentiment_slice(spark, small_dir))


def test_end_to_end_reports_follow_the_scored_table(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/run"
    paths = {r["report"]: r["path"] for r in jobs.sentiment_end_to_end(spark, small_dir, out).collect()}
    daily = read_report(spark, paths["rates_by_day"], "date date, avg_pos double, avg_neg double")
    assert _daily_means(spark.read.parquet(f"{out}/scored")) == _by_day(daily)


def test_units_give_the_scores_of_one_run(spark, small_dir):
    whole = jobs.score_comments(spark, small_dir)
    units = jobs.score_comments_in_units(spark, small_dir, units=3)
    assert sorted(map(tuple, units.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
