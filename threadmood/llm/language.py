"""Identify the language of web pages by fusing four kinds of evidence.

A page's text gives a likelihood per language, learnt from documents of known
language.  The language its markup declares, the suffix of its address and its
host are further evidence: how often each goes with a language is counted over
all pages, and hosts fall back on their domain and that on all pages, so that a
host with few pages is judged mostly by its neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm.common import stored, table
from threadmood.llm.hosts import url_parts

#: Letter triples are counted by a hash of so many bits.
TRIPLE_BITS = 16
#: Neighbouring triples overlap, so each counts as a part of an observation.
TEXT_WEIGHT = 0.3
#: Pages' worth of belief in the wider group when a narrower one is estimated.
SMOOTHING = 5.0

#: A script, style or comment that is never closed runs to the end of the page; so each character is read once.
TAGS = r"(?s)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&[#\w]+;"


def triples(text: str | None) -> np.ndarray:
    """Hashed ids of the byte triples in the lower-cased text, white space folded."""
    data = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode(), np.uint8).astype(np.uint32)
    mixed = (data[:-2] * 65537 + data[1:-1] * 257 + data[2:]) * np.uint32(2654435761) if len(data) > 2 else data[:0]
    return (mixed >> np.uint32(32 - TRIPLE_BITS)).astype(np.int64)


def triple_model(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each triple in them, from all (text, lang)."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                total = found.setdefault(lang, np.zeros(1 << TRIPLE_BITS, np.int64))
                total += np.bincount(triples(text), minlength=len(total))
        for lang, total in found.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "triple": used, "n": total[used]})

    known = documents.where("lang is not null and text is not null").select("lang", "text")
    found = known.mapInPandas(counts, "lang string, triple int, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(found["lang"].unique())
    table_ = np.full((1 << TRIPLE_BITS, max(1, len(langs))), 0.5)
    table_[found["triple"], found["lang"].map({x: i for i, x in enumerate(langs)}).astype(int)] += found["n"]
    return langs, np.log(table_ / table_.sum(axis=0)).astype(np.float32)


def _shares(scores: Column) -> Column:
    """Scores (logarithms) as probabilities."""
    top = F.array_max(scores)
    raised = F.transform(scores, lambda x: F.exp(x - top))
    total = F.aggregate(raised, F.lit(0.0), lambda a, x: a + x)
    return F.transform(raised, lambda x: x / total)


def _counted(pages: DataFrame, keys: Sequence[str], width: int, name: str) -> DataFrame:
    """Pages per language (an array) in each group of ``keys``, by what their texts say."""
    sums = F.array(*[F.coalesce(F.sum(F.col("text_share")[i]), F.lit(0.0)) for i in range(width)])
    return pages.groupBy(*keys).agg(sums.alias(name))


def _smoothed(own: str, wider: str) -> Column:
    """Language shares of a group: its own counts plus SMOOTHING pages of the wider group."""
    total = F.aggregate(own, F.lit(SMOOTHING), lambda a, x: a + x)
    return F.zip_with(own, wider, lambda a, b: (a + SMOOTHING * b) / total)


def identify(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """(page_id, lang, probability, text_lang, declared) of every page.

    Pages have page_id, url and html; documents of known language have text and
    lang.  Missing evidence of any kind is left out; a page with none gets the
    most common language.  Without any known language lang is null.
    """
    langs, model = triple_model(documents)
    if not langs:
        return pages.select("page_id", *[F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("probability", "double"), ("text_lang", "string"), ("declared", "string"))])
    weights = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def likelihood(texts: pd.Series) -> pd.Series:
        return pd.Series([(TEXT_WEIGHT * weights.value[triples(t)].sum(axis=0, dtype=float)).tolist() for t in texts])

    host, _ = url_parts(F.col("url"))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    read = pages.select(
        "page_id", host.alias("host"), declared.alias("declared"),
        likelihood(F.regexp_replace(F.coalesce("html", F.lit("")), TAGS, " ")).alias("text_score"),
    )
    read = read.select(
        "*", _shares(F.col("text_score")).alias("text_share"),
        F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix"),
        F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"),
    )
    read = stored(read, "language-text")
    width = len(langs)
    overall = _counted(read, [], width, "all").select(F.transform("all", lambda x: (x + 1) / (F.aggregate("all", F.lit(float(width)), lambda a, y: a + y))).alias("all"))
    everywhere = F.array(*[F.lit(float(x)) for x in overall.first()["all"]])  # one number per language

    def evidence(key: str) -> DataFrame:
        grouped = _counted(read, [key], width, f"{key}_n").withColumn("all", everywhere)
        return stored(grouped.select(key, _smoothed(f"{key}_n", "all").alias(f"{key}_share")), f"language-{key}")

    domains = evidence("domain")
    hosts = _counted(read, ["host", "domain"], width, "host_n").join(domains, "domain")
    hosts = stored(hosts.select("host", _smoothed("host_n", "domain_share").alias("host_share")), "language-host")
    fused = (
        read.join(evidence("declared"), "declared").join(evidence("suffix"), "suffix").join(hosts, "host").withColumn("all", everywhere)
    )
    # Given the language, the kinds of evidence count as independent: each adds the logarithm of its lift.
    def lift(share: str) -> Column:
        return F.zip_with(share, "all", lambda a, b: F.ln(a / b))

    score = F.transform("host_share", lambda x: F.ln(x))
    for part in ("text_score", lift("declared_share"), lift("suffix_share")):
        score = F.zip_with(score, part, lambda a, b: a + b)
    names = F.array(*[F.lit(x) for x in langs])

    def best(shares: str) -> Column:
        return F.get(names, (F.array_position(shares, F.array_max(shares)) - 1).cast("int"))

    return fused.withColumn("share", _shares(score)).select(
        "page_id", best("share").alias("lang"), F.array_max("share").alias("probability"),
        best("text_share").alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page."""
    return identify(table(spark, data_dir, "pages"), table(spark, data_dir, "documents"))
