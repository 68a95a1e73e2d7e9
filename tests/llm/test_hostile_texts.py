"""Texts made up to be as slow or deep as possible for the patterns."""

import time

from pyspark.sql import functions as F

from threadmood.llm import decontamination, hosts, language, personal


def test_endless_host_names(spark):
    pages = [(1, "http://x.org/", "@" + "a." * 500_000 + "com"), (2, "http://y.org/", "//" + "b." * 100 + "com. @c.net. @d.1")]
    links = hosts.host_links(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", hosts.url_parts(F.col("url"))[0]))
    assert {(r["src"], r["dst"]) for r in links.collect()} == {("y.org", "b." * 100 + "com"), ("y.org", "c.net")}


def test_unclosed_tags(spark):
    pages = ["<" * 1_000_000, "<script " * 100_000, "<!-- " * 200_000, "a<b>c</b><!-- x -->d<script>e</script>f < g"]
    started = time.monotonic()
    left = spark.createDataFrame([(p,) for p in pages], "html string").select(F.regexp_replace("html", language.TAGS, " ").alias("t")).collect()
    assert [r["t"].replace(" ", "") for r in left] == [pages[0], "", "", "acdf<g"]
    assert time.monotonic() - started < 20


def test_many_addresses_take_linear_time():
    # The addresses are made up.
    def seconds(lines):
        text = "\n".join(f"host 10.{i % 250}.{i // 250 % 250}.7 is up" for i in range(lines))
        started = time.monotonic()
        plain, spans = personal.all_spans(text, {})
        assert len(plain) == lines <= len(spans)
        return time.monotonic() - started

    seconds(100)
    assert seconds(16_000) < 12 * max(0.05, seconds(4_000))


def test_ruled_lines_in_documents_and_benchmark():
    line = "-" * 90
    index = decontamination.PassageIndex(["name and score " + line + " total", "=-" * 60])
    started = time.monotonic()
    assert {r["item"] for r in index.search("a" * 50 + "-" * 1_000_000)} == {0}
    assert {r["item"] for r in index.search("=-" * 500_000)} == {1}
    assert {r["item"] for r in index.search("-" * 50_000 + " total " + "x" * 300)} == {0}
    assert time.monotonic() - started < 10
