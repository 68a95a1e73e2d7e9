"""Story versions at posting time against a plain search."""

from __future__ import annotations
from threadmood.operators.versions import story_at_posting


def _plain(comments, crawls):
    out = []
    for i, created, link in comments:
        key = link[3:15]
        held = max((c for c in crawls if c[0] == key and c[1] <= created), key=lambda c: c[1], default=(None,) * 4)
        out.append((i, created, key, *held[1:], None if held[1] is None else created - held[1]))
    return sorted(out, key=str)


def test_late_missing_and_simultaneous_crawls(spark):
    day = 86_400
    crawls = [("a", 10, 1, 1), ("a", 10, 1, 1), ("a", day - 1, 2, 2), ("a", 5 * day, 3, 3), ("late", 9 * day, 1, 1), ("a", 5 * day + 9, 4, 4)]
    times = [0, 9, 10, 11, day - 1, day, 3 * day, 5 * day - 1, 5 * day, 5 * day + 8, 5 * day + 9, 50 * day]
    comments = [(f"{s}{t}", t, f"t3_{s}") for s in ("a", "late", "none") for t in times] + [("short", 5, "t3")]
    found = story_at_posting(
        spark.createDataFrame(comments, "id string, created_utc long, link_id string"),
        spark.createDataFrame(crawls, "story_id string, crawled_at long, score long, num_comments long"),
    )
    assert sorted(map(tuple, found.collect()), key=str) == _plain(comments, crawls)
