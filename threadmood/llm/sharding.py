"""Shard a corpus by balanced label propagation.

Documents with equal texts are linked.  Each starts in a shard given by a
hash.  In every round the linked documents of a text vote, and move together to
the shard that holds most of them among those with room; unlinked documents
then fill what is left.  A text is cut only where no shard has room for all of
it, and the row counts of any two shards differ by one at most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.llm.common import running_total, spread_hash, stored, table

PIECE_BITS = 8
#: A text with more than this part (one in LARGE) of a shard's rows is placed before the others.
LARGE = 8


def _pick(values: Sequence[float], index: Column) -> Column:
    """The entry of a short driver-side list (one value per shard) at ``index``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _unit(*cols: Column | str) -> Column:
    return spread_hash(*cols) / F.lit(float(2**63))


def _described(docs: DataFrame) -> DataFrame:
    """Columns the placement needs: link (text hash), place (row hash) and piece."""
    place = spread_hash(F.lit("shard"), "doc_id", "text")
    return docs.select(
        "*",
        F.xxhash64("text", F.length("text")).alias("link"),
        place.alias("place"),
        F.shiftright(place, 63 - PIECE_BITS).cast("int").alias("piece"),
    )


def _pack(texts: dict[int, list[tuple[int, int]]], room: list[int]) -> list[tuple[int, int, int]]:
    """(link, piece, home) for texts given by their pieces (rows, piece), largest text first.

    A text goes to the fullest shard that holds it whole; one that fits nowhere
    fills the emptiest shards one after the other.  ``room`` is updated.
    """
    placed = []
    for link, pieces in sorted(texts.items(), key=lambda text: (-sum(n for n, _ in text[1]), text[0])):
        copies = sum(n for n, _ in pieces)
        home = min((s for s in range(len(room)) if room[s] >= copies), key=room.__getitem__, default=room.index(max(room)))
        for n, piece in sorted(pieces, reverse=True):
            if room[home] < n:
                home = room.index(max(room))
            room[home] -= n
            placed.append((link, piece, home))
    return placed


def propagate(rows: DataFrame, quotas: list[int], rounds: int) -> tuple[DataFrame, list[int]]:
    """Shard per (link, piece) of the linked documents, and their rows per shard.

    A text's documents are moved in up to 2^PIECE_BITS pieces, so one text may
    hold any part of the corpus.  Large texts are placed first.  The others
    vote among the shards with room for them and settle as far as it reaches;
    those still waiting after the last round are laid end to end in the room left.
    """
    spark, shards, room = rows.sparkSession, len(quotas), list(quotas)
    pieces = rows.groupBy("link", "piece").agg(F.count("*").alias("n"))
    totals = pieces.groupBy("link").agg(F.sum("n").alias("copies")).where("copies > 1")
    start = F.pmod(F.xxhash64("link", "piece"), F.lit(shards)).cast("int")
    state = stored(pieces.join(totals, "link").withColumn("shard", start), "shard-state")

    def by_text(found: DataFrame) -> dict[int, list[tuple[int, int]]]:
        texts = defaultdict(list)
        for r in found.select("link", "piece", "n").collect():
            texts[r["link"]].append((r["n"], r["piece"]))
        return texts

    large = F.col("copies") * (LARGE * shards) > sum(quotas)  # true of fewer than LARGE * shards texts
    placed = _pack(by_text(state.where(large)), room)
    waiting, settled = state.where(~large), []

    def settle(homes: DataFrame) -> None:
        nonlocal waiting
        homes = stored(homes.select("link", "copies", "home"), "shard-homes")
        for r in homes.groupBy("home").agg(F.sum("copies").alias("n")).collect():  # one row per shard
            room[r["home"]] -= r["n"]
        settled.append(homes)
        waiting = waiting.join(homes, "link", "left_anti")

    order = spread_hash(F.lit("settle"), "link")
    for _ in range(rounds):
        if waiting.isEmpty():
            break
        votes = waiting.groupBy("link", F.col("shard").alias("home")).agg(F.sum("n").alias("votes"), F.first("copies").alias("copies"))
        best = Window.partitionBy("link").orderBy(F.desc("votes"), F.xxhash64("link", "home"))
        wishes = (
            votes.where(_pick(room, F.col("home")) >= F.col("copies"))
            .withColumn("rank", F.row_number().over(best))
            .where("rank = 1")
            .withColumn("order", order)
        )
        settle(running_total(wishes, "home", "order", "copies", "end").where(F.col("end") <= _pick(room, F.col("home"))))
    if not waiting.isEmpty():
        ends = list(accumulate(max(0, r) for r in room))
        left = waiting.groupBy("link").agg(F.first("copies").alias("copies")).withColumns({"order": order, "all": F.lit(0)})
        begin = F.col("end") - F.col("copies")
        home = F.size(F.filter(F.array(*[F.lit(e) for e in ends[:-1]]), lambda end: end <= begin))
        laid = running_total(left, "all", "order", "copies", "end").withColumn("home", home)
        settle(laid.where(F.col("end") <= _pick(ends, F.col("home"))))
        placed += _pack(by_text(waiting), room)  # texts across the end of a shard, fewer than there are shards
    homes = spark.createDataFrame(placed, "link long, piece int, home int")
    for part in settled:
        homes = homes.union(state.join(part.select("link", "home"), "link").select("link", "piece", "home"))
    return stored(homes, "shard-placed"), [q - r for q, r in zip(quotas, room, strict=True)]


def shard(docs: DataFrame, shards: int = 24, rounds: int = 4, carry: Sequence[str] | None = None) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (0, 1, ... within the shard) to documents.

    Needs doc_id and text, either of which may be null; null texts are linked
    with each other.  The columns in ``carry`` (default: all) are returned
    whatever their names, but shard and slot are replaced.  Row counts of the shards differ
    by one at most, for repeated rows and a single huge text too.
    """
    narrow = stored(_described(docs.select("doc_id", "text")).drop("doc_id", "text"), "shard-rows")
    n_rows = narrow.count()
    quotas = [n_rows // shards + (s < n_rows % shards) for s in range(shards)]
    homes, load = propagate(narrow, quotas, rounds)

    free = [max(0, q - has) for q, has in zip(quotas, load, strict=True)]
    ends = [sum(free[: s + 1]) / max(1, sum(free)) for s in range(shards)]
    filler = F.size(F.filter(F.array(*[F.lit(e) for e in ends[:-1]]), lambda end: end <= _unit("place", F.lit("fill"))))
    kept = [F.col("`" + c.replace("`", "``") + "`") for c in carry or docs.columns if c.lower() not in ("shard", "slot")]
    # Rows of one spot are copies and lie side by side, so only narrow rows are put in order.
    spot = F.shiftright("place", 1).alias("spot")
    spots = (
        narrow.join(homes, ["link", "piece"], "left")
        .select(spot, F.struct(F.col("home").isNull().alias("single"), F.coalesce("home", filler).alias("first")).alias("to"))
        .groupBy("spot")
        .agg(F.min("to").alias("to"), F.count("*").alias("copies"))
    )
    # Linked documents come first in their shard, so that what exceeds a quota is unlinked.
    turn = F.col("spot") + F.when(F.col("to.single"), F.lit(2**62)).otherwise(F.lit(0))
    spots = stored(spots.select("spot", "copies", "to.first", turn.alias("turn")), "shard-spots")
    counts = [0] * shards
    for r in spots.groupBy("first").agg(F.sum("copies").alias("n")).collect():  # one row per shard
        counts[r["first"]] = r["n"]

    # Rows beyond a quota are numbered over all shards and fill the free slots in turn.
    over = [max(0, c - q) for c, q in zip(counts, quotas, strict=True)]
    under = [max(0, q - c) for c, q in zip(counts, quotas, strict=True)]
    over_start = [sum(over[:s]) for s in range(shards)]
    under_end = [sum(under[: s + 1]) for s in range(shards)]
    starts = running_total(spots, "first", "turn", "copies", "end").select("spot", "first", (F.col("end") - F.col("copies")).alias("start"))
    copy = F.row_number().over(Window.partitionBy("spot").orderBy("spot")) - 1
    rows = _described(docs.select("doc_id", "text", F.struct(*kept).alias("row"))).select("row", spot)
    numbered = rows.withColumn("copy", copy).join(starts, "spot").withColumn("number", F.col("start") + F.col("copy"))
    excess = F.col("number") - _pick(quotas, F.col("first"))
    spare = excess + _pick(over_start, F.col("first"))
    refuge = F.size(F.filter(F.array(*[F.lit(e) for e in under_end[:-1]]), lambda end: end <= F.col("spare")))
    opening = [c - (e - u) for c, e, u in zip(counts, under_end, under, strict=True)]
    return (
        numbered.withColumn("spare", F.when(excess >= 0, spare))
        .withColumn("shard", F.when(F.col("spare").isNull(), F.col("first")).otherwise(refuge).cast("int"))
        .withColumn(
            "slot",
            F.when(F.col("spare").isNull(), F.col("number"))
            .otherwise(F.col("spare") + _pick(opening, F.col("shard")))
            .cast("long"),
        )
        .select("row.*", "shard", "slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; its size is its UTF-8 bytes plus 8."""
    docs = table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    described = docs.select("doc_id", "text", size.alias("size"), crc.alias("text_crc32"))
    return shard(described, carry=["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32",
        F.lit("rows").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
