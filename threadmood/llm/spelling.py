"""Group spelling variants: words that one edit turns into a far more frequent word.

Of two words one edit apart, either the first or the second half of one is
whole in the other.  So words are searched by a bidirectional FM-index scheme:
match either half exactly, then extend across the other half and allow one
error.  Words that share a half are indexed together, which keeps every index
small however large the vocabulary is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.common import spread_hash, stored

#: Runs of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A word is a variant of a near word that is at least so many times as frequent.
TIMES = 5
#: Words in one index, about.
INDEXED = 20_000


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every occurrence of a run of letters, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


class WordIndex:
    """Suffix ranks of delimited words, extended by the next letter of a word.

    The words are stored backwards, so the rows from ``low`` to ``high`` that
    begin with a reversed prefix are the words with that prefix.
    """

    def __init__(self, words: list[str]):
        codes = [np.frombuffer(w[::-1].encode("utf-32-le"), "<u4") for w in words]
        sizes = np.array([len(c) + 1 for c in codes])
        starts = np.cumsum(sizes) - sizes
        text = np.zeros(sizes.sum(), np.int64)
        text[np.delete(np.arange(len(text)), starts + sizes - 1)] = np.concatenate(codes)
        left = np.repeat(starts + sizes, sizes) - np.arange(len(text))  # symbols up to the word's delimiter
        rank, step = text, 1
        while step < sizes.max():
            ahead = np.where(left > step, rank[np.minimum(np.arange(len(text)) + step, len(text) - 1)] + 1, 0)
            rank = np.unique(rank * (ahead.max() + 1) + ahead, return_inverse=True)[1]
            step *= 2
        order = np.argsort(rank, kind="stable")
        before = text[order - 1]  # the letter that follows each prefix; 0 where a word ends
        rows = np.argsort(before, kind="stable")
        self.size, self.words = len(text), len(words)
        self.letters = np.unique(text)[1:]
        self.keys = before[rows] * self.size + rows
        self.ends = np.searchsorted(starts, order[rows[: len(words)]])

    def extend(self, letter, low, high):
        """The rows whose prefix goes on with ``letter``."""
        return np.searchsorted(self.keys, letter * self.size + low), np.searchsorted(self.keys, letter * self.size + high)


def one_edit_matches(index: WordIndex, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j): word i is one edit from indexed word j, and the edit lies behind the first exact[i] letters."""
    sizes = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    # Each state is a word and the rows that match it so far, without an error or with one.
    clean = np.stack([np.arange(len(words)), np.zeros(len(words), int), np.full(len(words), index.size)])
    clean[1:] = index.extend(0, *clean[1:])
    wrong = np.empty((3, 0), np.int64)
    found = []
    for at in range(sizes.max(initial=-1) + 1):
        later = []
        open_ = clean[:, exact[clean[0]] <= at]
        going = open_[:, sizes[open_[0]] > at]
        for letter in index.letters:
            low, high = index.extend(letter, *open_[1:])
            hit = low < high
            more = np.stack([open_[0], low, high])[:, hit]
            wrong = np.concatenate([wrong, more], axis=1)  # the other word has a letter more
            more = more[:, sizes[more[0]] > at]
            later.append(more[:, letters[starts[more[0]] + at] != letter])  # or another letter
        later.append(going)  # or a letter less
        done = sizes[wrong[0]] == at
        low, high = index.extend(0, *wrong[1:, done])
        for extra in range((high - low).max(initial=0)):
            hit = low + extra < high
            found.append(np.stack([wrong[0, done][hit], index.ends[(low + extra)[hit]]]))
        clean, wrong = (_matched(index, s[:, sizes[s[0]] > at], letters, starts + at) for s in (clean, wrong))
        wrong = np.unique(np.concatenate([wrong, *later], axis=1), axis=1)
    pairs = np.unique(np.concatenate([np.empty((2, 0), np.int64), *found], axis=1), axis=1)
    return pairs[0], pairs[1]


def _matched(index: WordIndex, states: np.ndarray, letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    low, high = index.extend(letters[at[states[0]]], *states[1:])
    return np.stack([states[0], low, high])[:, low < high]


def _near_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """(word, near, near_n) for the words of a block that ask, among those that answer."""
    answers, asks = block[~block["asks"]].drop_duplicates("word"), block[block["asks"]].drop_duplicates("word")
    if answers.empty or asks.empty:
        return pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"word": str, "near": str, "near_n": "int64"})
    index = WordIndex(answers["word"].tolist())
    i, j = one_edit_matches(index, asks["word"].tolist(), asks["half"].to_numpy())
    return pd.DataFrame({"word": asks["word"].to_numpy()[i], "near": answers["word"].to_numpy()[j], "near_n": answers["n"].to_numpy()[j]})


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words of ``counts`` (word, n) that are one edit apart, both ways.

    A word asks by one half, and answers by every beginning that can be the
    same half of a word one letter shorter, as long or one letter longer.
    Where more words share a half than one index should hold, they are dealt
    into slices, and each slice asks each slice.
    """
    size = F.length("word")
    halves = []
    for backwards in (False, True):
        def half(length: Column, backwards: bool = backwards) -> Column:
            shorter = F.floor(length / 2).cast("int")
            return length - shorter if backwards else shorter

        word = F.reverse("word") if backwards else F.col("word")
        starts = F.array_distinct(F.array(*[half(size + i) for i in (-1, 0, 1)]))
        halves.append(
            counts.select(word.alias("word"), "n", F.lit(backwards).alias("backwards"), half(size).alias("half"), F.explode(starts).alias("start"))
            .where(F.col("start") <= F.length("word"))
        )
    rows = halves[0].union(halves[1]).withColumn("key", spread_hash("backwards", F.expr("left(word, start)")))
    rows = stored(rows, "word-halves")
    hot = rows.groupBy("key").count().where(F.col("count") > INDEXED).select("key", F.ceil(F.col("count") / INDEXED).cast("int").alias("slices"))
    dealt = rows.join(hot, "key", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    n_blocks = dealt.agg(F.sum("slices")).first()[0] or 0
    n_blocks = max(1, n_blocks // INDEXED)
    own, every = F.pmod(spread_hash("word"), "slices").cast("int"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    columns = ["word", "n", "half", "backwards", "key"]
    answers = dealt.select(*columns, F.lit(False).alias("asks"), own.alias("answering"), every.alias("asking"))
    asks = dealt.where("half = start").select(*columns, F.lit(True).alias("asks"), every.alias("answering"), own.alias("asking"))
    dealt = answers.union(asks).withColumn("block", F.pmod(spread_hash("key", "answering", "asking"), F.lit(n_blocks)))
    pairs = dealt.groupBy("backwards", "block").applyInPandas(
        lambda key, block: _near_in_block(block).assign(backwards=bool(key[0])), "word string, near string, near_n long, backwards boolean"
    )
    turn = [F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return pairs.select(*turn, "near_n").distinct()


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root) for ``links`` (word, form): the end of each chain of forms, found by doubling."""
    roots = stored(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """Words with the more frequent word they are a variant of.

    ``words`` has a column word with one row per occurrence.  Words of at least
    MIN_LENGTH code points and MIN_COUNT occurrences are kept, others and nulls
    are not.  ``form`` is the most frequent near word (the first in code-point order of
    ties) if it is TIMES as frequent, else null; ``root`` is the end of the
    chain of forms.  Case and accents count.  An empty table gives no rows.
    """
    counts = words.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)
    counts = stored(counts, "word-counts")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = counts.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    is_form = F.col("form_n") >= TIMES * F.col("n")
    found = stored(near.select("word", "n", "n_near", F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "word-forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
