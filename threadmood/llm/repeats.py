"""Remove passages that occur more than once anywhere in the corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere,
in the same or another text, is removed.  Every such window is compared, but
few have to travel:

1. Each window is named by the smallest hash of its ``ANCHOR``-byte strings.
   Equal windows have equal names; a window whose name occurs at one place in
   the corpus is unique and needs no more work.
2. The others travel in blocks of up to ``BLOCK`` windows at the same distance
   from their anchor: the hash of the first window, then one byte that leaves
   and one that enters for each further window.  The task that gets all blocks
   of an anchor rolls the hashes out and compares them.  Of equal blocks that a
   task finds by itself only one travels, so that a passage of a third of all
   texts reaches no task more often than there are packs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm.common import spread_hash, table

LENGTH = 400
ANCHOR = 32
#: Places for an anchor in a window.
WIDTH = LENGTH - ANCHOR + 1
BLOCK = 32
#: Bits of each lookup table: 16 MB, whatever the corpus.  A full table costs time, not results.
TABLE_BITS = 27
#: Text whose windows are compared in one task.
SHARD_BYTES = 4 << 20

#: Windows whose blocks a task gathers before it packs them.
GATHERED = 2_000_000

#: Columns of a pack of blocks, each the bytes of one array.
_PACKED = {
    "hashes": np.uint64, "places": np.int64, "starts": np.int32, "counts": np.int8,
    "leaving": np.uint8, "entering": np.uint8,
}
_CODES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """base^0 to base^(size - 1), modulo 2^64."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Windows:
    """The windows of one text of LENGTH bytes or more: their names, anchors and hashes."""

    def __init__(self, text: str):
        self.data = data = np.frombuffer(text.encode(), np.uint8)
        n = len(data)
        size = 1 << max(16, n.bit_length())  # few table sizes, so that they are shared
        self.undo = _powers(_INVERSE, size)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(_BASE, size)[:n], out=self.sums[1:])
        #: Hash of the ANCHOR bytes at each place, and the smallest one in each window.
        self.parts = (self.sums[ANCHOR:] - self.sums[:-ANCHOR]) * self.undo[: n - ANCHOR + 1] * _MIX
        self.parts ^= self.parts >> np.uint64(32)
        self.parts *= _MIX
        self.names = _sliding(np.minimum, self.parts, WIDTH, np.uint64(2**64 - 1))

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        return (self.sums[starts + LENGTH] - self.sums[starts]) * self.undo[starts]

    def anchors(self) -> np.ndarray:
        """Places whose string names some window."""
        edge = np.zeros(WIDTH - 1, np.uint64)
        highest = _sliding(np.maximum, np.concatenate((edge, self.names, edge)), WIDTH, np.uint64(0))
        return np.flatnonzero(highest == self.parts)

    def blocks(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks of windows whose names are in the bit table ``known``: key, first start, windows."""
        at = np.flatnonzero(_listed(known, self.names))
        if not len(at):
            return np.empty(0, np.uint64), at, at
        anchors = self.anchors()
        turn = np.searchsorted(anchors, at)
        while len(off := np.flatnonzero(self.parts[anchors[turn]] != self.names[at])):
            turn[off] += 1
        place = anchors[turn]
        part = (place - at) // BLOCK
        cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(place) != 0) | (np.diff(part) != 0)) + 1
        first = np.concatenate(([0], cut))
        keys = (self.names[at[first]] + part[first].astype(np.uint64) * _MIX) * _MIX
        return keys ^ (keys >> np.uint64(31)), at[first], np.diff(np.append(first, len(at)))


def _listed(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = (values >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _sliding(ufunc: np.ufunc, values: np.ndarray, width: int, fill: np.uint64) -> np.ndarray:
    """ufunc over every run of ``width`` values, in linear time."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, fill)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = ufunc.accumulate(blocks, axis=1).ravel()
    behind = ufunc.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return ufunc(behind[:n], ahead[width - 1 : width - 1 + n])


def _bit_table(values: DataFrame) -> Broadcast:
    """A broadcast table with one bit set per value (the column of longs ``value``)."""
    slot = F.shiftrightunsigned("value", 64 - TABLE_BITS)
    chunks = values.groupBy(F.shiftright(slot, 15).alias("chunk")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits")
    )
    bits = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for row in chunks.collect():  # 4 KB each, 16 MB at most
        bits[row["chunk"] << 12 : (row["chunk"] + 1) << 12] = np.frombuffer(row["bits"], np.uint8)
    return values.sparkSession.sparkContext.broadcast(bits)


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(place, first, last): starts of the windows that also start elsewhere.

    ``texts`` has place (identifies the row) and text (not null, LENGTH bytes or more).
    """

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [w.parts[w.anchors()] for w in map(Windows, batch["text"])]
            yield pd.DataFrame({"value": np.concatenate(found).view(np.int64)})

    names = texts.select("text").mapInPandas(anchors, "value long").groupBy("value").count()
    known = _bit_table(names.where("count > 1"))

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 64 + size // SHARD_BYTES

    def travelling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, held = [], 0
        for batch in batches:
            for place, text in zip(batch["place"], batch["text"], strict=True):
                windows = Windows(text)
                keys, first, count = windows.blocks(known.value)
                if len(keys):
                    further = _ranges(first, count - 1)
                    bytes_ = windows.data[further], windows.data[further + LENGTH]
                    found.append((keys, windows.hashes(first + count - 1), windows.hashes(first), np.full(len(keys), place), first, count, *bytes_))
                    held += count.sum()
                if held >= GATHERED:
                    yield packs_of(found, shards)
                    found, held = [], 0
        if found:
            yield packs_of(found, shards)

    packed = texts.select("place", "text").mapInPandas(travelling, "shard int, " + ", ".join(f"{c} binary" for c in _PACKED))
    return packed.groupBy("shard").applyInPandas(equal_windows, "place long, first int, last int")


def packs_of(found: list[tuple[np.ndarray, ...]], shards: int) -> pd.DataFrame:
    """Blocks packed by the shard that compares them.

    Blocks with the same first and last window are equal.  One of them
    travels; that all of them repeat is known, and goes with their places to
    any shard, without hashes.
    """
    keys, ends, *columns, leaving, entering = map(np.concatenate, zip(*found, strict=True))
    hashes, places, starts, counts = columns = [c.astype(kind) for c, kind in zip(columns, _PACKED.values(), strict=False)]
    whole = (hashes + ends * _MIX) * _MIX + counts.astype(np.uint64)
    _, one, group, size = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    rows = []
    for shard, at in _dealt(places.view(np.uint64), np.flatnonzero(size[group] > 1), shards):
        rows.append((shard, b"", *(c[at].tobytes() for c in columns[1:]), b"", b""))
    more = counts.astype(np.int64) - 1
    begins = np.cumsum(more) - more
    for shard, at in _dealt(keys, one, shards):
        moved = _ranges(begins[at], more[at])
        rows.append((shard, *(c[at].tobytes() for c in columns), leaving[moved].tobytes(), entering[moved].tobytes()))
    return pd.DataFrame(rows, columns=["shard", *_PACKED])


def _dealt(keys: np.ndarray, at: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places ``at``, by the shard of their keys."""
    shard = (keys[at] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        if len(part):
            yield int(shard[part[0]]), at[part]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as often as its count says."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def equal_windows(packs: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows in the blocks of one shard that occur more than once there or are known to."""
    sure = packs["hashes"].map(len) == 0
    places, starts, counts = (np.frombuffer(b"".join(packs.loc[sure, c]), _PACKED[c]) for c in ("places", "starts", "counts"))
    known = pd.DataFrame({"place": places, "first": starts, "last": starts + counts - 1})
    return pd.concat([known, _compared(packs[~sure])])


def _compared(packs: pd.DataFrame) -> pd.DataFrame:
    hashes, places, starts, counts, leaving, entering = (np.frombuffer(b"".join(packs[c]), kind) for c, kind in _PACKED.items())
    counts = counts.astype(np.int64)
    step = _ranges(np.zeros(len(counts), np.int64), counts)  # place of each window in its block
    powers = _powers(_BASE, 1 << 16)
    # A window's hash is a sum of code * base^i: drop the first byte, add one behind, divide by the base.
    change = np.zeros(len(step), np.uint64)
    later = step[step > 0]
    change[step > 0] = _CODES[entering] * powers[later - 1 + LENGTH] - _CODES[leaving] * powers[later - 1]
    rolled = np.cumsum(change, dtype=np.uint64)
    head = np.cumsum(counts) - counts
    rolled = (rolled + np.repeat(hashes - rolled[head], counts)) * _powers(_INVERSE, 1 << 16)[step]
    order = np.argsort(rolled)
    same = np.diff(rolled[order]) == 0
    again = np.zeros(len(order), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    block = np.repeat(np.arange(len(counts)), counts)
    opens = np.flatnonzero(again & ~(np.append(False, again[:-1]) & (step > 0)))
    closes = np.flatnonzero(again & ~(np.append(again[1:], False) & (np.append(step[1:], 0) > 0)))
    at = block[opens]
    return pd.DataFrame({"place": places[at], "first": starts[at] + step[opens], "last": starts[at] + step[closes]})


def kept_bytes(data: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the windows that start in ``runs``, and the number of removed stretches."""
    change = np.zeros(len(data) + 1, np.int64)
    for first, last in runs:
        change[first] += 1
        change[last + LENGTH] -= 1
    covered = np.cumsum(change[:-1]) > 0
    stretches = int(np.count_nonzero(np.diff(covered, prepend=False) & covered))
    return np.frombuffer(data, np.uint8)[~covered].tobytes(), stretches


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; kept is its remaining UTF-8 bytes.

    Null texts count as empty.  Texts under LENGTH bytes stay whole.  Repeated
    rows are documents of their own, so each of them repeats the other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), spread_hash("doc_id", "text").alias("place"))
    runs = repeated_runs(texts.where(F.octet_length("text") >= LENGTH))
    runs = runs.groupBy("place").agg(F.collect_set(F.struct("first", "last")).alias("runs"))

    @F.pandas_udf("struct<kept:binary,n_spans:long>")
    def keep(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [
            (t.encode(), 0) if r is None else kept_bytes(t.encode(), [(x["first"], x["last"]) for x in r])
            for t, r in zip(text, found, strict=True)
        ]
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    size = F.octet_length("text").cast("long")
    return (
        texts.join(runs, "place", "left")
        .select("doc_id", size.alias("n_bytes"), keep("text", "runs").alias("left"))
        .select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("left.kept")).alias("n_removed"), "left.n_spans", "left.kept")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages cost each document, and a digest of what is left of it."""
    found = without_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
