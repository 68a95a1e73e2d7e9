"""Long-format n-gram occurrences for term search and corpus counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.text import with_text_arrays


def comment_ngrams(comments: DataFrame, keys: tuple[str, ...] = ("id", "retrieved_on"), text_col: str = "body") -> DataFrame:
    """One row per n-gram occurrence: ``keys..., n, position, gram``.

    ``position`` is 1-based within its form.  All three forms are exploded
    in one generator over an array of structs, so each comment is cleaned
    once and read once.
    """
    arrays = with_text_arrays(comments.select(*keys, text_col), text_col)

    def tagged(arr: str, n: int):
        return F.transform(
            F.col(arr),
            lambda g, i: F.struct(F.lit(n).alias("n"), (i + 1).cast("int").alias("position"), g.alias("gram")),
        )

    grams = F.concat(tagged("unigram_terms", 1), tagged("bigram_terms", 2), tagged("trigram_terms", 3))
    return arrays.select(*keys, F.inline(grams))
