"""Fingerprint documents by I-Match over randomised lexicons.

A document is described by its distinct terms, without those that are too
frequent (or too rare) in the corpus to tell texts apart.  Many random subsets
of the lexicon each keep a few of them, and the sorted terms kept are hashed:
one hash per subset.  An edit changes the hashes of the subsets it touches and
leaves the others, so the share of equal hashes measures likeness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from threadmood.llm.common import table

#: Terms are counted by a hash of so many bits; that bounds the lexicon for any corpus.
TERM_BITS = 18
#: Terms in a larger share of the documents, or in fewer documents, are left out.
MAX_SHARE, MIN_DOCS = 0.05, 2
SUBSETS = 64
#: A text with fewer terms in the band is described by all of its terms.
FEW_TERMS = 4
#: Documents in one range of the document order, about.
RANGE_ROWS = 5_000
MAX_RANGES = 10_000


def terms(text: str | None) -> np.ndarray:
    """Hashes of the distinct lower-cased words."""
    words = set((text or "").lower().encode().split())
    return np.sort(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))


def _term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def lexicon(docs: DataFrame) -> Broadcast:
    """A table that says which term ids lie in the frequency band, from all documents."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(1 << TERM_BITS, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                total[np.unique(_term_ids(terms(text)))] += 1
        used = np.flatnonzero(total)
        yield pd.DataFrame({"term": np.append(used, -1), "docs": np.append(total[used], rows)})

    found = docs.select("text").mapInPandas(counts, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    rows = int(found.loc[found["term"] < 0, "docs"].sum())
    found = found[(found["term"] >= 0) & (found["docs"] >= MIN_DOCS) & (found["docs"] <= max(MIN_DOCS, MAX_SHARE * rows))]
    band = np.zeros(1 << TERM_BITS, bool)
    band[found["term"].to_numpy()] = True
    return docs.sparkSession.sparkContext.broadcast(band)


def fingerprint(text: str | None, band: np.ndarray) -> bytes:
    """A density (one byte), then for this density and the next one a 16-bit hash per subset.

    At density d each of the disjoint subsets holds a random 2^-d of the
    lexicon.  A text takes the density at which a subset keeps one of its terms
    or fewer on average; taking two lets texts of different length meet.  A
    subset that keeps nothing has hash 0.
    """
    found = terms(text)
    within = found[band[_term_ids(found)]]
    if len(within) >= FEW_TERMS:
        found = within
    density = max(SUBSETS.bit_length() - 1, len(found).bit_length())
    drawn = found * np.uint64(0x9E3779B97F4A7C15)
    drawn = (drawn ^ (drawn >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    parts = [bytes([density])]
    for d in (density, density + 1):
        subset = (drawn >> np.uint64(64 - d)).astype(np.int64)
        kept = subset < SUBSETS
        # A sum of hashes is the same for every order of the terms, as a hash of the sorted terms is.
        total = np.zeros(SUBSETS, np.uint64)
        np.add.at(total, subset[kept], found[kept] | np.uint64(1 << 48))
        parts.append((total >> np.uint64(48)).astype("<u2").tobytes())
    return b"".join(parts)


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal hashes among the subsets that keep a term of either text, at a common density."""
    if a == b:
        return 1.0
    size = 2 * SUBSETS
    levels = [{x[0]: x[1 : 1 + size], x[0] + 1: x[1 + size :]} for x in (a, b)]
    common = levels[0].keys() & levels[1].keys()
    if not common:
        return 0.0
    left, right = (np.frombuffer(b"".join(x[d] for d in sorted(common)), "<u2") for x in levels)
    used = (left > 0) | (right > 0)
    return float((left == right)[used].mean()) if used.any() else 0.0


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column> of the following document by doc_id; after the last comes the first.

    Documents are dealt into ranges of doc_id; a copy of each range's first
    document closes the range before it, so that every window stays within one
    range.  Only one doc_id per range (MAX_RANGES at most) reaches the driver.
    Null ids come first; documents with the same id follow each other by text.
    """
    docs = docs.withColumn("at", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    ranges = min(MAX_RANGES, docs.count() // RANGE_ROWS)
    cuts = docs.approxQuantile("at", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    bounds = np.unique(np.array([min(int(c), 2**63 - 1) for c in cuts], np.int64))

    @F.pandas_udf("int")
    def rough(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, at, "right"))

    # The cuts are doubles, which large ids do not survive: each range starts at its first real id.
    firsts = docs.select("at", rough("at").alias("part")).groupBy("part").agg(F.min("at").alias("at")).collect()
    starts = docs.sparkSession.sparkContext.broadcast(np.sort(np.array([r["at"] for r in firsts] or [0], np.int64)))

    @F.pandas_udf("array<struct<part:int,closes:boolean>>")
    def places(at: pd.Series) -> pd.Series:
        known = starts.value
        part = np.searchsorted(known, at, "right") - 1
        before = (part - 1) % len(known)
        return pd.Series([
            [(p, False), (b, True)] if first else [(p, False)]
            for p, b, first in zip(part.tolist(), before.tolist(), known[part] == at, strict=True)
        ])

    following = Window.partitionBy("place.part").orderBy("place.closes", "at", F.xxhash64("text"))
    return (
        docs.withColumn("place", F.explode(places("at")))
        .select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
        .where("not place.closes")
        .drop("at", "place")
    )


def edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike fingerprints stay when the last quarter of a text is replaced.

    Each text gets an edited twin: its last quarter gives way to the beginning
    of the next document.  near_edited compares a text with its twin, near_next
    with the next document.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    band = lexicon(docs)

    @F.pandas_udf("binary")
    def printed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda text: fingerprint(text, band.value))

    @F.pandas_udf("double")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    n_chars = F.length("text").cast("long")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.expr("substring(text, 1, cast(n_chars - quarter as int))"), F.expr("substring(next_text, 1, quarter)"))
    pairs = (
        with_next(docs.withColumn("print", printed("text")), ["text", "print"])
        .select("*", n_chars.alias("n_chars"), quarter.alias("quarter"))
        .select("doc_id", "n_chars", "print", "next_print", edited.alias("edited"))
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "print", "next_print", printed("edited").alias("edited_print"))
    )
    return pairs.select(
        "doc_id", "n_chars", "edited_sha256",
        F.lower(F.hex("print")).alias("fingerprint"),
        F.lower(F.hex("edited_print")).alias("edited_fingerprint"),
        near("print", "edited_print").alias("near_edited"),
        near("print", "next_print").alias("near_next"),
    )
