"""Rate reports on scored rows built here, with odd rows, and grouping-set equivalence."""

from __future__ import annotations

import datetime as dt

import pytest

from threadmood.operators import rates
from threadmood.schemas import SCORED

DAY = 86_400
START = 1_477_958_400  # 2016-11-01T00:00:00Z

ROWS = [
    ("c1", START - 1, "Texas", 5, "s1", "Alpha", 10, 1.0, 1.0),
    ("c2", START, "Texas", 5, "s1", "Alpha", 10, 0.0, 1.0),
    ("c3", START + 3600, "texas", -2, "s2", "Beta", 3, 1.0, 0.0),
    ("c4", START + DAY + 5, None, -2, "s3", "Alpha", 7, 1.0, 0.0),
    ("c5", START + 2 * DAY, "District of Columbia", 0, "s4", "Gamma", 3, 0.0, 0.0),
    ("c5", START + 2 * DAY, "District of Columbia", 0, "s4", "Gamma", 3, 0.0, 0.0),
    ("c6", START + 3 * DAY, "Puerto Rico", 1, "s5", "delta", 1, 1.0, 1.0),
]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(ROWS, SCORED)


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame(
        [("Texas", "TX", "state", True), ("Alaska", "AK", "state", False),
         ("District of Columbia", "DC", "district", True), ("Puerto Rico", "PR", "territory", False)],
        "state_name string, postal_code string, kind string, lower48 boolean",
    )


def test_overall_and_empty(spark, scored):
    r = rates.rates_overall(scored).first()
    assert r["avg_pos"] == pytest.approx(4 / 7) and r["avg_neg"] == pytest.approx(3 / 7)
    empty = rates.rates_overall(scored.limit(0)).collect()
    assert len(empty) == 1 and empty[0]["avg_pos"] is None


def test_days_are_utc_whatever_the_session_zone(scored):
    got = {r["date"]: r["avg_pos"] for r in rates.rates_by_day(scored).collect()}
    assert got[dt.date(2016, 10, 31)] == 1.0
    assert got[dt.date(2016, 11, 1)] == 0.5
    assert set(got) == {dt.date(2016, 10, 31), dt.date(2016, 11, 1), dt.date(2016, 11, 2), dt.date(2016, 11, 3), dt.date(2016, 11, 4)}


def test_hour_and_weekday(scored):
    hours = {r["hour"] for r in rates.rates_by_hour(scored).collect()}
    assert hours == {23, 0, 1}
    days = {r["weekday"] for r in rates.rates_by_weekday(scored).collect()}
    # 2016-10-31 was a Monday.
    assert days == {1, 2, 3, 4, 5}


def test_state_rates_are_exact_names(scored, regions):
    got = {r["author_flair_text"]: r["avg_neg"] for r in rates.rates_by_state(scored, regions).collect()}
    assert got == {"Texas": 1.0, "District of Columbia": 0.0}


def test_titles_merge_and_stories_stay_apart(scored):
    titles = {r["title"]: r["avg_pos"] for r in rates.rates_by_title(scored).collect()}
    assert titles["Alpha"] == pytest.approx(2 / 3)
    stories = {r["sub_id"]: (r["title"], r["n_rows"]) for r in rates.rates_by_story(scored).collect()}
    assert stories["s1"] == ("Alpha", 2) and stories["s3"] == ("Alpha", 1) and stories["s4"] == ("Gamma", 2)


def test_top_stories_break_ties_by_title(scored):
    top = rates.top_stories(scored, "pos", 10).collect()
    assert [(r["rank"], r["title"]) for r in top] == [(1, "Beta"), (2, "delta"), (3, "Alpha"), (4, "Gamma")]
    assert [r["title"] for r in rates.top_stories(scored, "neg", 2).collect()] == ["delta", "Alpha"]


def test_series_drops_bad_days_and_sorts(spark):
    daily = spark.createDataFrame(
        [(dt.date(2018, 12, 31), 0.1, 0.2), (dt.date(2018, 1, 2), 0.3, 0.4), (dt.date(2018, 1, 1), 0.5, 0.6)],
        "date date, avg_pos double, avg_neg double",
    )
    assert [r["date"] for r in rates.daily_series(daily).collect()] == [dt.date(2018, 1, 1), dt.date(2018, 1, 2)]


def test_map_values_scale_and_nulls(spark, regions):
    state_rates = spark.createDataFrame([("Texas", 0.2, 1.0)], "author_flair_text string, avg_pos double, avg_neg double")
    got = {r["state_name"]: r for r in rates.state_map_values(state_rates, regions).collect()}
    assert set(got) == {"Texas", "Alaska"}
    tx = got["Texas"]
    assert tx["pos_scaled"] == 0.0 and tx["neg_scaled"] == 1.0
    assert tx["net"] == pytest.approx(-0.8) and tx["net_scaled"] == pytest.approx(0.1)
    assert got["Alaska"]["avg_pos"] is None and got["Alaska"]["net_scaled"] is None
    zero = spark.createDataFrame([("Texas", 0.0, 0.0)], "author_flair_text string, avg_pos double, avg_neg double")
    assert rates.state_map_values(zero, regions).filter("state_name = 'Texas'").first()["pos_scaled"] == -0.25


@pytest.mark.parametrize(
    "name, single",
    [
        ("rates_overall", rates.rates_overall),
        ("rates_by_day", rates.rates_by_day),
        ("rates_by_comment_score", rates.rates_by_comment_score),
        ("rates_by_story_score", rates.rates_by_story_score),
        ("rates_by_title", rates.rates_by_title),
    ],
)
def test_grouping_sets_equal_single_reports(scored, regions, name, single):
    combined = rates.report_from_all(rates.all_rates(scored, regions), name)
    assert sorted(map(tuple, combined.collect()), key=str) == sorted(map(tuple, single(scored).collect()), key=str)


def test_report_set_of_no_rows_has_an_overall_row(scored, regions):
    combined = rates.all_rates(scored.limit(0), regions)
    assert [tuple(r) for r in rates.report_from_all(combined, "rates_overall").collect()] == [(None, None)]
    assert rates.report_from_all(combined, "rates_by_day").count() == 0


def test_grouping_sets_state_report(scored, regions):
    combined = rates.report_from_all(rates.all_rates(scored, regions), "rates_by_state")
    assert sorted(map(tuple, combined.collect())) == sorted(map(tuple, rates.rates_by_state(scored, regions).collect()))


def test_reports_use_partial_aggregation(scored):
    plan = rates.rates_by_title(scored)._jdf.queryExecution().executedPlan().toString()
    assert "partial_avg" in plan


def test_reports_read_only_their_columns(spark, scored, scratch_dir):
    path = f"{scratch_dir}/scored"
    scored.write.parquet(path)
    plan = rates.rates_by_day(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "created_utc" in read_schema and "title" not in read_schema and "author_flair_text" not in read_schema


def test_top_stories_with_support_drop_thin_titles(scored):
    got = rates.top_stories_with_support(scored, k=10, min_rows=2).collect()
    assert sorted((r["list"], r["rank"], r["title"], r["n_rows"]) for r in got) == [
        ("negative", 1, "Alpha", 3), ("negative", 2, "Gamma", 2), ("positive", 1, "Alpha", 3), ("positive", 2, "Gamma", 2)]
    plan = rates.top_stories_with_support(scored)._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan


def test_written_reports_equal_computed_ones(spark, scored, regions, scratch_dir):
    from threadmood.plans.reporting import write_all_reports
    from threadmood.sources.reports import read_report

    manifest = {r["report"]: r for r in write_all_reports(spark, scored, regions, scratch_dir).collect()}
    daily = rates.rates_by_day(scored)
    back = read_report(spark, manifest["rates_by_day"]["path"], daily.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, daily.collect()))
    top = rates.top_stories(scored, "neg", 10)
    back_top = read_report(spark, manifest["top_negative_stories"]["path"], top.schema)
    assert [tuple(r) for r in back_top.collect()] == [tuple(r) for r in top.collect()]
    assert manifest["rates_by_state"]["n_rows"] == 2
