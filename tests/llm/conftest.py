"""Documents for the corpus operators: all texts here are made up."""

import random

import pytest


@pytest.fixture()
def prose():
    """A function that makes repeatable gibberish of so many words."""
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    return lambda n, seed=0: " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture()
def documents(spark, prose):
    """Documents with nulls, empty and repeated rows, one huge group of copies, and a clashing column."""
    rows = [(None, None, None, 0), (None, "", "s0", 0), (1, "", "s1", 0), (1, "", "s1", 0), (2, "one", None, 0)]
    rows += [(10 + i, prose(60, 7), "s0", 0) for i in range(40)]
    rows += [(100 + i, prose(5 + i, i), f"s{i % 4}", 0) for i in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard int").repartition(5)
