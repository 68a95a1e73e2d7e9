"""Sentiment rate reports over scored comments.

A scored table has one row per scored comment pair with 0/1 predictions
``pos`` and ``neg`` (independent classifiers: a comment can be both).  Every
report is a group-by with the two means, computed with partial (map-side)
aggregation, so only one small row per key and task crosses the shuffle
however skewed the key is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.columns import iso_weekday, scaled, utc_date, utc_hour
from threadmood.operators.corpus import canonical_regions, drop_values, keep_regions

RATE_COLUMNS = ["avg_pos", "avg_neg"]

# Days known to be broken in the forum dump; the chart series leaves them out.
KNOWN_BAD_DAYS = (dt.date(2018, 12, 31),)

# Regions not drawn on the state maps.
UNMAPPED_REGIONS = ("District of Columbia", "Puerto Rico")

# Fixed colour ranges of the map values: rates over [0.2, 1.0], net over [-1, 1].
RATE_RANGE = (0.2, 1.0)
NET_RANGE = (-1.0, 1.0)


def rate_aggregates() -> list:
    return [F.avg("pos").alias("avg_pos"), F.avg("neg").alias("avg_neg")]


def sentiment_rates(scored: DataFrame, *keys) -> DataFrame:
    """``keys..., avg_pos, avg_neg`` with one row per key (one row overall without keys)."""
    return scored.groupBy(*keys).agg(*rate_aggregates())


def rates_overall(scored: DataFrame) -> DataFrame:
    """One row of overall rates; NULLs when there are no rows."""
    return sentiment_rates(scored)


def with_date(df: DataFrame, col: str = "created_utc", out: str = "date") -> DataFrame:
    return df.withColumn(out, utc_date(col))


def rates_by_day(scored: DataFrame) -> DataFrame:
    """Rates per UTC calendar day of posting; days without rows are absent."""
    return sentiment_rates(scored.select(utc_date("created_utc").alias("date"), "pos", "neg"), "date")


def rates_by_hour(scored: DataFrame) -> DataFrame:
    """Rates per UTC hour of the day (0 to 23)."""
    return sentiment_rates(scored.select(utc_hour("created_utc").alias("hour"), "pos", "neg"), "hour")


def rates_by_weekday(scored: DataFrame) -> DataFrame:
    """Rates per ISO weekday (1 Monday to 7 Sunday) of the UTC date."""
    return sentiment_rates(scored.select(iso_weekday("created_utc").alias("weekday"), "pos", "neg"), "weekday")


def rates_by_state(scored: DataFrame, regions: DataFrame, kinds: Iterable[str] = ("state", "district")) -> DataFrame:
    """Rates per author flair that names a state (or DC) exactly; others are ignored."""
    return sentiment_rates(keep_regions(scored, regions, "author_flair_text", kinds), "author_flair_text")


def rates_by_flair_region(scored: DataFrame, regions: DataFrame) -> DataFrame:
    """Rates per state named loosely in the flair ('texas', 'TX', 'Texas, USA' count as Texas)."""
    return sentiment_rates(canonical_regions(scored, regions), "state")


def state_daily_rates(scored: DataFrame, regions: DataFrame) -> DataFrame:
    """Rates per (state flair, UTC day)."""
    states = keep_regions(scored, regions, "author_flair_text")
    return sentiment_rates(
        states.select("author_flair_text", utc_date("created_utc").alias("date"), "pos", "neg"),
        "author_flair_text",
        "date",
    )


def rates_by_comment_score(scored: DataFrame) -> DataFrame:
    """Rates per exact comment score (no binning)."""
    return sentiment_rates(scored, "cscore")


def rates_by_story_score(scored: DataFrame) -> DataFrame:
    """Rates per exact story score; each scored comment weighs once."""
    return sentiment_rates(scored, "sscore")


def rates_by_title(scored: DataFrame) -> DataFrame:
    """Rates per exact title; different stories sharing a title merge."""
    return sentiment_rates(scored, "title")


def rates_by_subreddit(scored: DataFrame) -> DataFrame:
    """Rates per forum the comment was posted in."""
    return sentiment_rates(scored, "subreddit")


def rates_by_controversiality(scored: DataFrame) -> DataFrame:
    """Rates for controversial (1) versus other (0) comments."""
    return sentiment_rates(scored, "controversiality")


def rates_by_story_age(scored: DataFrame) -> DataFrame:
    """Rates per whole hour between story creation and comment creation.

    Needs ``created_utc`` (comment) and ``story_created_utc``; ``age_hours``
    is floored, so a comment 90 minutes after its story is in hour 1 (and a
    comment stamped before its story gets a negative hour).
    """
    age = F.floor((F.col("created_utc") - F.col("story_created_utc")) / F.lit(3600)).cast("bigint")
    return sentiment_rates(scored.select(age.alias("age_hours"), "pos", "neg"), "age_hours")


def rates_by_story(scored: DataFrame) -> DataFrame:
    """Rates per story id, keeping apart stories that share a title.

    ``title`` is the smallest title among the story's rows (re-crawls may
    have renamed it) and ``n_rows`` the number of scored rows.
    """
    return scored.groupBy("sub_id").agg(
        F.min("title").alias("title"), F.count(F.lit(1)).alias("n_rows"), *rate_aggregates()
    )


def net_sentiment_by_day(scored: DataFrame) -> DataFrame:
    """Per UTC day: ``net = avg_pos - avg_neg`` with both rates."""
    daily = rates_by_day(scored)
    return daily.select("date", (F.col("avg_pos") - F.col("avg_neg")).alias("net"), *RATE_COLUMNS)


def top_stories(scored: DataFrame, by: str = "pos", k: int = 10) -> DataFrame:
    """The ``k`` titles with the highest positive (or negative) rate.

    Ties go to the smaller title.  Spark plans sort-plus-limit as a top-k that
    keeps ``k`` rows per task, so the final ranking sees at most
    ``k * tasks`` rows; ``rank`` is numbered over those ``k`` rows.
    """
    if by not in ("pos", "neg"):
        raise ValueError("by must be 'pos' or 'neg'")
    metric = f"avg_{by}"
    top = rates_by_title(scored).orderBy(F.desc(metric), F.asc("title")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(metric), F.asc("title"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "title", *RATE_COLUMNS)


def top_stories_with_support(scored: DataFrame, k: int = 10, min_rows: int = 10) -> DataFrame:
    """Both top-``k`` title lists, counting only titles with at least ``min_rows`` scored comments.

    ``list`` ('positive' or 'negative'), ``rank``, ``title``, ``n_rows`` and
    both rates; ties go to the smaller title.  One aggregation feeds both
    lists; each list is a per-task top-k.
    """
    titles = scored.groupBy("title").agg(F.count(F.lit(1)).alias("n_rows"), *rate_aggregates())
    # Both branches share this subtree, so Spark reuses its shuffle.
    titles = titles.filter(F.col("n_rows") >= F.lit(min_rows))
    lists = []
    for name, metric in (("positive", "avg_pos"), ("negative", "avg_neg")):
        order = [F.desc(metric), F.asc("title")]
        top = titles.orderBy(*order).limit(k)
        lists.append(
            top.select(
                F.lit(name).alias("list"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                "title",
                F.col("n_rows").cast("bigint").alias("n_rows"),
                *RATE_COLUMNS,
            )
        )
    return lists[0].unionByName(lists[1])


def daily_series(daily: DataFrame, exclude: Iterable[dt.date] = KNOWN_BAD_DAYS) -> DataFrame:
    """A daily report as a chart series: bad days removed, sorted by date."""
    return drop_values(daily, "date", list(exclude)).orderBy("date")


def state_map_values(state_rates: DataFrame, regions: DataFrame, skip: Iterable[str] = UNMAPPED_REGIONS) -> DataFrame:
    """Values for colouring state maps, one row per drawn region.

    Rates of states without rows are NULL.  ``*_scaled`` use fixed ranges
    (rates over 0.2..1.0, net over -1..1) and are not clipped.
    """
    drawn = regions.filter(~F.col("state_name").isin(list(skip))).select("state_name")
    rates = state_rates.select(F.col("author_flair_text").alias("state_name"), *RATE_COLUMNS)
    joined = drawn.join(rates, "state_name", "left")
    net = F.col("avg_pos") - F.col("avg_neg")
    return joined.select(
        "state_name",
        "avg_pos",
        "avg_neg",
        net.alias("net"),
        scaled("avg_pos", *RATE_RANGE).alias("pos_scaled"),
        scaled("avg_neg", *RATE_RANGE).alias("neg_scaled"),
        scaled(net, *NET_RANGE).alias("net_scaled"),
    )


# Report name -> grouping key of the single-pass report set.
REPORT_KEYS = {
    "rates_overall": None,
    "rates_by_day": "date",
    "rates_by_state": "author_flair_text",
    "rates_by_comment_score": "cscore",
    "rates_by_story_score": "sscore",
    "rates_by_title": "title",
}


def all_rates(scored: DataFrame, regions: DataFrame) -> DataFrame:
    """Every keyed report in one scan and one shuffle, as grouping sets.

    Rows carry ``report`` (a key of ``REPORT_KEYS``), the key columns (NULL
    outside their own report) and both rates.  The state key is kept only for
    exact state names; other flairs fall into a NULL key that is dropped.
    """
    names = keep_regions(
        scored.select("author_flair_text").distinct(), regions, "author_flair_text"
    ).withColumn("_is_state", F.lit(True))
    base = scored.select(
        utc_date("created_utc").alias("date"), "author_flair_text", "cscore", "sscore", "title", "pos", "neg"
    )
    base = base.join(F.broadcast(names), "author_flair_text", "left").withColumn(
        "author_flair_text", F.when(F.col("_is_state"), F.col("author_flair_text"))
    )
    keys = ["date", "author_flair_text", "cscore", "sscore", "title"]
    grouped = base.groupingSets([[], ["date"], ["author_flair_text"], ["cscore"], ["sscore"], ["title"]], *keys).agg(
        F.grouping_id(*keys).alias("_gid"), *rate_aggregates()
    )
    full = (1 << len(keys)) - 1
    report = F.when(F.col("_gid") == full, F.lit("rates_overall"))
    for i, (name, key) in enumerate((n, k) for n, k in REPORT_KEYS.items() if k):
        bit = 1 << (len(keys) - 1 - keys.index(key))
        report = report.when(F.col("_gid") == full - bit, F.lit(name))
    out = grouped.withColumn("report", report).drop("_gid")
    return out.filter(~((F.col("report") == "rates_by_state") & F.col("author_flair_text").isNull()))


def report_from_all(all_reports: DataFrame, name: str) -> DataFrame:
    """One report out of ``all_rates``, with its own columns.

    The overall report always has one row; without scored rows its rates are NULL.
    """
    key = REPORT_KEYS[name]
    rows = all_reports.filter(F.col("report") == name)
    if key is None:
        return rows.agg(*[F.first(c).alias(c) for c in RATE_COLUMNS])
    return rows.select(key, *RATE_COLUMNS)


# Oracle SQL (DuckDB) of the reports over a ``scored`` relation.
RATES_OVERALL_SQL = "SELECT avg(pos) AS avg_pos, avg(neg) AS avg_neg FROM scored"
RATES_BY_DAY_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS DATE) AS date,
       avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM scored GROUP BY 1
"""
RATES_BY_HOUR_SQL = """
SELECT CAST(floor((created_utc % 86400) / 3600) AS INTEGER) AS hour, avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM scored GROUP BY 1
"""
RATES_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) AS INTEGER) AS weekday,
       avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM scored GROUP BY 1
"""
STATE_NAMES_SQL = "SELECT state_name FROM map_regions WHERE kind IN ('state', 'district')"
RATES_BY_STATE_SQL = f"""
SELECT author_flair_text, avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM scored WHERE author_flair_text IN ({STATE_NAMES_SQL}) GROUP BY 1
"""
STATE_DAILY_RATES_SQL = f"""
SELECT author_flair_text, CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS DATE) AS date,
       avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM scored WHERE author_flair_text IN ({STATE_NAMES_SQL}) GROUP BY 1, 2
"""
RATES_BY_COMMENT_SCORE_SQL = "SELECT cscore, avg(pos) AS avg_pos, avg(neg) AS avg_neg FROM scored GROUP BY 1"
RATES_BY_STORY_SCORE_SQL = "SELECT sscore, avg(pos) AS avg_pos, avg(neg) AS avg_neg FROM scored GROUP BY 1"
RATES_BY_TITLE_SQL = "SELECT title, avg(pos) AS avg_pos, avg(neg) AS avg_neg FROM scored GROUP BY 1"
RATES_BY_SUBREDDIT_SQL = "SELECT subreddit, avg(pos) AS avg_pos, avg(neg) AS avg_neg FROM scored GROUP BY 1"
RATES_BY_FLAIR_REGION_SQL = """
WITH lookup AS (
  SELECT DISTINCT k, state FROM (
    SELECT lower(state_name) AS k, state_name AS state FROM map_regions WHERE kind IN ('state', 'district')
    UNION ALL
    SELECT lower(postal_code), state_name FROM map_regions WHERE kind IN ('state', 'district')))
SELECT l.state, avg(s.pos) AS avg_pos, avg(s.neg) AS avg_neg
FROM scored s JOIN lookup l
  ON lower(trim(regexp_replace(s.author_flair_text, '(?i), *usa *$', ''))) = l.k
GROUP BY l.state
"""
RATES_BY_CONTROVERSIALITY_SQL = (
    "SELECT controversiality, avg(pos) AS avg_pos, avg(neg) AS avg_neg FROM scored GROUP BY 1"
)
RATES_BY_STORY_AGE_SQL = """
SELECT CAST(floor((created_utc - story_created_utc) / 3600) AS BIGINT) AS age_hours,
       avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM scored GROUP BY 1
"""
RATES_BY_STORY_SQL = """
SELECT sub_id, min(title) AS title, count(*) AS n_rows, avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM scored GROUP BY 1
"""
NET_SENTIMENT_BY_DAY_SQL = f"""
SELECT date, avg_pos - avg_neg AS net, avg_pos, avg_neg FROM ({RATES_BY_DAY_SQL}) d
"""
TOP_POSITIVE_STORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_pos DESC, title ASC) AS INTEGER) AS rank, title, avg_pos, avg_neg
FROM ({RATES_BY_TITLE_SQL}) t ORDER BY avg_pos DESC, title ASC LIMIT 10
"""
TOP_NEGATIVE_STORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_neg DESC, title ASC) AS INTEGER) AS rank, title, avg_pos, avg_neg
FROM ({RATES_BY_TITLE_SQL}) t ORDER BY avg_neg DESC, title ASC LIMIT 10
"""
TOP_STORIES_WITH_SUPPORT_SQL = """
WITH t AS (SELECT title, count(*) AS n_rows, avg(pos) AS avg_pos, avg(neg) AS avg_neg
           FROM scored GROUP BY title HAVING count(*) >= 10)
SELECT * FROM (
  SELECT 'positive' AS list, CAST(row_number() OVER (ORDER BY avg_pos DESC, title) AS INTEGER) AS rank,
         title, n_rows, avg_pos, avg_neg FROM t) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'negative' AS list, CAST(row_number() OVER (ORDER BY avg_neg DESC, title) AS INTEGER) AS rank,
         title, n_rows, avg_pos, avg_neg FROM t) WHERE rank <= 10
"""
DAILY_SERIES_SQL = f"""
SELECT * FROM ({RATES_BY_DAY_SQL}) d WHERE date <> DATE '2018-12-31' ORDER BY date
"""
STATE_MAP_VALUES_SQL = f"""
SELECT r.state_name, s.avg_pos, s.avg_neg, s.avg_pos - s.avg_neg AS net,
       (s.avg_pos - 0.2) / 0.8 AS pos_scaled, (s.avg_neg - 0.2) / 0.8 AS neg_scaled,
       (s.avg_pos - s.avg_neg + 1.0) / 2.0 AS net_scaled
FROM map_regions r LEFT JOIN ({RATES_BY_STATE_SQL}) s ON s.author_flair_text = r.state_name
WHERE r.state_name NOT IN ('District of Columbia', 'Puerto Rico')
"""


def with_net(report: DataFrame) -> DataFrame:
    """Add ``net = avg_pos - avg_neg``."""
    return report.withColumn("net", F.col("avg_pos") - F.col("avg_neg"))


def with_scaled(report: DataFrame, col: str, vmin: float = RATE_RANGE[0], vmax: float = RATE_RANGE[1]) -> DataFrame:
    """Add ``<col>_scaled``, the fixed-range scaling of ``col`` (not clipped)."""
    return report.withColumn(f"{col}_scaled", scaled(col, vmin, vmax))


def region_rates(regions: DataFrame, state_rates: DataFrame) -> DataFrame:
    """Every region with its rates by exact name; regions without rows get NULL.

    The state report has at most one row per region name, a bounded size,
    so it is broadcast.
    """
    report = state_rates.select(F.col("author_flair_text").alias("state_name"), *RATE_COLUMNS)
    return regions.select("state_name").join(F.broadcast(report), "state_name", "left")
