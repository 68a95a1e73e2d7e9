"""Judge URLs by rules and, where none fits, by trust and distrust over links between hosts.

Trust starts at hosts whose pages the rules allow and flows along links
(personalised PageRank).  Distrust starts at hosts whose pages they block and
flows against the links: whoever points to a bad host is suspect.  A host is
blocked where its distrust exceeds its trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm.common import stored, table

#: (verdict, host, path): for that host and its subdomains, and paths that start so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DAMPING = 0.85
ROUNDS = 12

_HOST = r"^((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
#: No host name is longer.  The pattern, which takes a stack frame per label, reads nothing longer either.
MAX_HOST = 253


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.substr(rest, F.length(host) + 1)


def rule_for(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits (host, path), as struct<rule, verdict>; null if none does."""
    fits = [
        F.when(
            ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path)),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, weight): pages of src that link to dst or name a mail address there.

    Takes (host, html).  A host also vouches for the domain it belongs to, and
    the domain for it, once per page, since they share an owner.
    """
    addressed = F.filter(F.regexp_extract_all("html", F.lit("(?://|@)([A-Za-z0-9.-]+)"), F.lit(1)), lambda name: F.length(name) <= MAX_HOST)
    named = F.array_remove(F.array_distinct(F.transform(addressed, lambda name: F.lower(F.regexp_extract(name, _HOST, 1)))), "")
    outside = pages.where("host != '' and html is not null").select(F.col("host").alias("src"), F.explode(named).alias("dst"))
    outside = outside.where("src != dst").groupBy("src", "dst").agg(F.count("*").alias("weight"))
    domain = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    owned = pages.where("host != ''").groupBy("host").count().select("host", domain.alias("domain"), "count").where("domain != ''")
    both_ways = owned.select(F.explode(F.array(F.struct("host", "domain"), F.struct(F.col("domain").alias("host"), F.col("host").alias("domain")))).alias("e"), "count")
    links = outside.union(both_ways.select("e.host", "e.domain", "count"))
    return links.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def propagate(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(host, trust, distrust) after ``rounds`` steps from seeds (host, good, bad), each summing to 1.

    Hosts that no seed reaches are left out.
    """
    leaving = links.groupBy("src").agg(F.sum("weight").alias("leaves"))
    arriving = links.groupBy("dst").agg(F.sum("weight").alias("arrives"))
    edges = stored(
        links.join(leaving, "src").join(arriving, "dst").select(
            "src", "dst", (F.col("weight") / F.col("leaves")).alias("onward"), (F.col("weight") / F.col("arrives")).alias("back")
        ),
        "host-links",
    )
    ranks = stored(seeds.select("host", F.col("good").alias("trust"), F.col("bad").alias("distrust")), "host-ranks")
    start = seeds.select("host", ((1 - DAMPING) * F.col("good")).alias("trust"), ((1 - DAMPING) * F.col("bad")).alias("distrust"))
    for _ in range(rounds):
        onward = edges.join(ranks, F.col("src") == F.col("host")).select(
            F.col("dst").alias("host"), (DAMPING * F.col("trust") * F.col("onward")).alias("trust"), F.lit(0.0).alias("distrust")
        )
        back = edges.join(ranks, F.col("dst") == F.col("host")).select(
            F.col("src").alias("host"), F.lit(0.0).alias("trust"), (DAMPING * F.col("distrust") * F.col("back")).alias("distrust")
        )
        moved = start.union(onward).union(back).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        ranks = stored(moved, "host-ranks")
    return ranks


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of every page.

    Takes page_id, url and html, any of which may be null.  Hosts that neither
    trust nor distrust reaches are allowed.
    """
    host, path = url_parts(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = read.select("page_id", "host", "path", rule_for(rules).alias("fit"))
    shares = ruled.where("host != ''").groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == "allow").alias("good"), F.count_if(F.col("fit.verdict") == "block").alias("bad")
    )
    total = shares.agg(F.sum("good"), F.sum("bad")).first()
    seeds = stored(
        shares.select("host", (F.col("good") / (total[0] or 1)).alias("good"), (F.col("bad") / (total[1] or 1)).alias("bad")), "host-seeds"
    )
    ranks = propagate(host_links(read.select("host", "html")), seeds)
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    return ruled.join(ranks, "host", "left").select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.verdict", F.when(distrust > trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(table(spark, data_dir, "pages"))
