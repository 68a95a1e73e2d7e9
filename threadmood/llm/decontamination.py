"""Find benchmark passages in documents by q-gram filtering and banded alignment.

A passage leaks when ``WINDOW`` bytes of a benchmark text occur in a document
with ``EDITS`` edits at most (letter case and kind of white space aside).  By
the q-gram lemma such an occurrence shares at least
``WINDOW + 1 - Q * (EDITS + 1)`` q-grams with the text, all on neighbouring
diagonals.  Shared q-grams are counted in overlapping diagonal bands; only
regions that reach the bound are aligned.

Benchmark texts under ``SHORTEST`` bytes must occur unchanged and as whole
words; those under ``Q`` bytes ("yes") only count as the text of a whole document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm.common import table

WINDOW = 80
EDITS = 5
Q = 10
#: Diagonals per band, without the overlap of EDITS diagonals with the next one.
BAND = 8
#: Benchmark texts shorter than this are matched without edits.
SHORTEST = 30
#: Benchmark bytes searched for in one pass over the documents.
PASS_BYTES = 32 << 20
FILTER_BITS = 24

#: Text that repeats itself after so many bytes or fewer is read only near its ends.
PERIOD = 8

_FOLDED = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
MATCH = "array<struct<item:int,start:int,end:int,edits:int>>"


def folded(text: str | None) -> bytes:
    """UTF-8 bytes in lower case with plain spaces; code points keep their places."""
    text = text or ""
    lower = text.lower()
    return (lower if len(lower) == len(text) else text).encode().translate(_FOLDED)


def gram_keys(data: bytes) -> np.ndarray:
    """A 64-bit key for each run of Q bytes."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    head = np.ndarray((n,), "<u8", data, strides=(1,))
    tail = np.ndarray((n,), "<u2", data, offset=8, strides=(1,)).astype(np.uint64)
    mixed = (head ^ (tail << np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29)) ^ tail) * np.uint64(0xBF58476D1CE4E5B9)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _repetitive(keys: np.ndarray) -> np.ndarray:
    """Which q-grams lie deep inside text that repeats itself, such as a ruled line.

    More than two windows on both sides repeat as well, so whatever matches
    there also matches where the repetition begins.
    """
    around, deep = 2 * WINDOW, np.zeros(len(keys), bool)
    for period in range(1, PERIOD + 1):
        if len(keys) <= 2 * around + period:
            break
        same = np.concatenate(([0], np.cumsum(keys[period:] == keys[:-period])))
        deep[around + period : len(keys) - around + 1] |= same[2 * around :] - same[: -2 * around] == 2 * around
    return deep


def _whole_words(data: bytes, start: int, end: int) -> bool:
    return not (data[start - 1 : start + 1] if start else b" ").isalnum() and not (data[end - 1 : end + 1] if end < len(data) else b" ").isalnum()


def _needed(window: int) -> tuple[int, int]:
    """Edits allowed in a window of so many bytes, and the q-grams that must then be shared."""
    edits = window * EDITS // WINDOW
    return edits, window + 1 - Q * (edits + 1)


class PassageIndex:
    """The q-grams of some benchmark texts, for search in one document at a time."""

    def __init__(self, texts: list[str | None]):
        self.texts = [folded(t) for t in texts]
        keys, items, places = [], [], []
        self.short = np.array([len(data) < SHORTEST for data in self.texts], bool)
        self.whole = {data.strip(): i for i, data in enumerate(self.texts) if len(data) < Q and data.strip()}
        for i, data in enumerate(self.texts):
            if len(data) >= Q:
                found = gram_keys(data)[: 1 if self.short[i] else None]
                keys.append(found)
                items.append(np.full(len(found), i))
                places.append(np.arange(len(found)))
        flat = np.concatenate(keys or [np.empty(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.keys = flat[order]
        self.items = np.concatenate(items or [np.empty(0, int)])[order]
        self.places = np.concatenate(places or [np.empty(0, int)])[order]
        #: Shared q-grams that a leak of each text needs; longer texts may need fewer, as more edits are allowed.
        self.bounds = np.array([_needed(min(WINDOW, len(data)))[1] for data in self.texts], int)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[_slots(self.keys)] = True

    def search(self, text: str | None) -> list[dict]:
        """Leaks in ``text``: item (position in the list), start and end (code points), edits."""
        data = folded(text)
        if len(data) < SHORTEST and data.strip() in self.whole:
            return [{"item": self.whole[data.strip()], "start": 0, "end": len(text), "edits": 0}]
        keys = gram_keys(data)
        at = np.flatnonzero(self.seen[_slots(keys)])
        if not len(at):
            return []
        at = at[~_repetitive(keys)[at]]
        low = np.searchsorted(self.keys, keys[at], "left")
        count = np.searchsorted(self.keys, keys[at], "right") - low
        if not count.any():
            return []
        where = np.repeat(at, count)
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        item, place = self.items[entry], self.places[entry]
        short, found = self.short[item], []
        for i, start, end, edits in chain(
            self._unchanged(data, where[short], item[short]), self._regions(data, where[~short], item[~short], place[~short])
        ):
            first = len(data[:start].decode(errors="ignore"))
            found.append({"item": i, "start": first, "end": first + len(data[start:end].decode(errors="ignore")), "edits": edits})
        return found

    def _unchanged(self, data: bytes, where: np.ndarray, item: np.ndarray) -> Iterator[tuple]:
        """Short texts that stand in ``data`` as they are; ``where`` holds the places of their first q-gram."""
        for start, i in zip(where.tolist(), item.tolist(), strict=True):
            end = start + len(self.texts[i])
            if data[start:end] == self.texts[i] and _whole_words(data, start, end):
                yield i, start, end, 0

    def _regions(self, data: bytes, where: np.ndarray, item: np.ndarray, place: np.ndarray) -> Iterator[tuple]:
        if not len(where):
            return
        diagonal = where - place
        band = diagonal // BAND
        shared = diagonal % BAND < EDITS  # also in the overlap of the band before
        groups = np.concatenate((band, band[shared] - 1))
        items = np.concatenate((item, item[shared]))
        spots = np.concatenate((where, where[shared]))
        places = np.concatenate((place, place[shared]))
        order = np.lexsort((spots, groups, items))
        groups, items, spots, places = groups[order], items[order], spots[order], places[order]
        cuts = np.concatenate(([0], np.flatnonzero((np.diff(items) != 0) | (np.diff(groups) != 0)) + 1, [len(items)]))
        best: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for k in np.flatnonzero(np.diff(cuts) >= self.bounds[items[cuts[:-1]]]):
            a, b = int(cuts[k]), int(cuts[k + 1])
            i = int(items[a])
            window = min(WINDOW, len(self.texts[i]))
            edits, bound = _needed(window)
            dense = np.flatnonzero(spots[a + bound - 1 : b] - spots[a : b - bound + 1] <= window - Q + edits)
            if not len(dense):
                continue
            stretches = np.split(dense, np.flatnonzero(np.diff(dense) > bound) + 1)
            for s in stretches:
                first, last = a + int(s[0]), a + int(s[-1]) + bound - 1
                low = max(0, int(places[first : last + 1].min()) + Q - window)
                high = min(len(self.texts[i]) - window, int(places[first : last + 1].max()))
                middle = int(groups[a]) * BAND + (BAND + EDITS) // 2
                hit = aligned(self.texts[i], data, low, high, window, middle, edits)
                if hit:
                    best[i].append(hit)
        for i, hits in best.items():
            hits.sort()
            start, end, edits = hits[0]
            for s, e, n in hits[1:]:
                if s <= end:
                    end, edits = max(end, e), min(edits, n)
                else:
                    yield i, start, end, edits
                    start, end, edits = s, e, n
            yield i, start, end, edits


def aligned(item: bytes, data: bytes, low: int, high: int, window: int, middle: int, edits: int) -> tuple[int, int, int] | None:
    """Align every window of ``item`` starting from ``low`` to ``high`` near one diagonal.

    Returns the part of ``data`` (bytes) under the windows that need at most
    ``edits`` edits, with the fewest edits of any of them, or None.
    """
    starts = np.arange(low, high + 1)
    if not len(starts):
        return None
    reach = (BAND + EDITS) // 2 + 1 + edits
    lanes = np.arange(2 * reach + 1)
    text = np.frombuffer(item, np.uint8)
    padded = np.full(len(item) + window + 4 * reach + 2, 256, np.int16)  # 256 matches no byte
    origin = low + middle - reach  # place in data of padded[0]
    a, b = max(0, origin), min(len(data), origin + len(padded))
    if b > a:
        padded[a - origin : b - origin] = np.frombuffer(data, np.uint8)[a:b]
    cost = np.zeros((len(starts), len(lanes)), np.int16)
    for step in range(window):
        differs = padded[(starts - low)[:, None] + step + lanes] != text[starts + step][:, None]
        fresh = cost + differs
        fresh[:, :-1] = np.minimum(fresh[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(fresh - lanes, axis=1) + lanes
    fewest = cost.min(axis=1)
    good = np.flatnonzero(fewest <= edits)
    if not len(good):
        return None
    lane = cost[good].argmin(axis=1)
    ends = starts[good] + window + middle - reach + lane
    return max(0, int(ends.min()) - window), min(len(data), int(ends.max())), int(fewest.min())


def leaks_column(spark: SparkSession, texts: list[str | None]) -> Column:
    index = spark.sparkContext.broadcast(PassageIndex(texts))

    @F.pandas_udf(MATCH)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(index.value.search)

    return search


def benchmark_passes(benchmark: DataFrame) -> Iterator[pd.DataFrame]:
    """The benchmark (item_id, text) in parts of about PASS_BYTES, one per pass over the documents."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, ceil(total / PASS_BYTES))
    for part in range(parts):
        mine = F.pmod(F.xxhash64("text"), F.lit(parts)) == part
        yield benchmark.where(mine).groupBy("text").agg(F.min("item_id").alias("item_id")).toPandas()


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits): where documents hold benchmark passages.

    start and end are code points of the document.  Null and blank texts on
    either side never match; of repeated benchmark texts the smallest item_id
    is named; repeated documents are reported one by one.
    """
    found = None
    for part in benchmark_passes(benchmark):
        ids = F.array(*[F.lit(None if pd.isna(i) else int(i)).cast("long") for i in part["item_id"]])
        search = leaks_column(docs.sparkSession, part["text"].tolist())
        hits = docs.select("doc_id", F.explode(search("text")).alias("hit")).select(
            "doc_id", F.get(ids, F.col("hit.item")).alias("item_id"), "hit.start", "hit.end", "hit.edits"
        )
        found = hits if found is None else found.union(hits)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    for part in benchmark_passes(benchmark):
        rows = rows.where(F.size(leaks_column(docs.sparkSession, part["text"].tolist())("text")) == 0)
    return rows.select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return leaked_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
