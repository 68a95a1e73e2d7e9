"""Count the tokens of every text without encoding texts.

A pre-token is a run of text between ASCII white space.  Tokenizers that drop
white space never merge across it, so a text has as many tokens as its
pre-tokens have pieces.  Pieces are counted once per distinct pre-token of the
whole table and joined to the pre-tokens of each document.  No ids are kept.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadmood.llm.common import stored, table

#: Pieces of the commonest pre-tokens, fewer than this, travel to the tasks; the others are joined.
COMMON = 100_000
#: Distinct pre-tokens that a task gathers before it passes them on.
GATHERED = 100_000
MAX_TOKENS = 2048


def special_strings(tokenizer: Tokenizer) -> re.Pattern | None:
    """A pattern of the strings that the tokenizer takes out of a text before all else."""
    found = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return re.compile("|".join(map(re.escape, found))) if found else None


def pre_tokens(text: str | None, special: re.Pattern | None) -> list[bytes]:
    """The pre-tokens of ``text``, with each special string as one of its own."""
    text = text or ""
    if special:
        text = special.sub(lambda found: f" {found[0]} ", text)
    return text.encode().split()


def _rows(seen: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()).cast(pa.string()), pa.array(seen.values(), pa.int64())], ["pre_token", "n"])


def common_pieces(counted: DataFrame) -> dict[bytes, int]:
    """Pieces of the pre-tokens above the lowest frequency that leaves fewer than COMMON of them."""
    above = F.sum("many").over(Window.orderBy(F.desc("n")))
    by_frequency = counted.groupBy("n").agg(F.count("*").alias("many")).select("n", above.alias("many"))
    lowest = by_frequency.where(F.col("many") < COMMON).agg(F.min("n")).first()[0]
    found = counted.where(F.col("n") >= F.lit(lowest)).select("pre_token", "pieces").toPandas()
    return {p.encode(): int(n) for p, n in zip(found["pre_token"], found["pieces"], strict=True)}


def piece_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(pre_token, n, pieces) for every distinct pre-token of ``docs``."""
    special = special_strings(Tokenizer.from_str(tokenizer_json))
    given = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(pre_tokens(text.as_py(), special))
                if len(seen) >= GATHERED:
                    yield _rows(seen)
                    seen.clear()
        yield _rows(seen)

    @F.arrow_udf("int")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(given.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            # One by one: a batch would start threads on every core of the machine.
            yield pa.array([len(tokenizer.encode(p.as_py(), add_special_tokens=False)) for p in batch], pa.int32())

    seen = docs.select("text").mapInArrow(gather, "pre_token string, n long")
    return seen.groupBy("pre_token").agg(F.sum("n").alias("n")).withColumn("pieces", pieces("pre_token"))


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``, which has doc_id and text.

    ``tokenizer_json`` is the content of a tokenizer file whose tokens hold no
    white space.  A null text counts as empty: 0 bytes and 0 tokens.  Repeated
    rows and ids, null ids too, each give a row of their own; other columns
    play no part.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if len(tokenizer.encode("a b", add_special_tokens=False)) != 2 or len(tokenizer.encode(" \n", add_special_tokens=False)):
        raise ValueError("the tokenizer has tokens for white space")
    spark, special = docs.sparkSession, special_strings(tokenizer)
    counted = stored(piece_counts(docs, tokenizer_json), "token-pieces")
    known = spark.sparkContext.broadcast(common_pieces(counted))

    @F.arrow_udf("known long, rare string")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = known.value
        for batch in batches:
            totals, rare = [], []
            for text in batch:
                found = pre_tokens(text.as_py(), special)
                totals.append(sum(pieces.get(p, 0) for p in found))
                rare.append(b" ".join(p for p in found if p not in pieces).decode() or None)
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(rare, pa.string())], ["known", "rare"])

    # Row numbers are written before they are used twice, so that a repeated task can't change them.
    rows = stored(
        docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), split("text").alias("found"))
        .select("doc_id", "n_bytes", "found.*", F.monotonically_increasing_id().alias("row")),
        "token-rows",
    )
    # A rare pre-token is at most one in COMMON of all, so the join has no hot key.
    joined = rows.select("row", F.explode(F.split("rare", " ")).alias("pre_token")).join(counted.select("pre_token", "pieces"), "pre_token")
    rest = joined.groupBy("row").agg(F.sum("pieces").alias("rest"))
    return rows.join(rest, "row", "left").select("doc_id", "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))


def counted_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of all documents, and whether they exceed the length of a training sequence."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counts = count_tokens(table(spark, data_dir, "documents"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
