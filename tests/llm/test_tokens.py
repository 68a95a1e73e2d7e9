"""Token counts against the tokenizer library on whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from threadmood.llm import tokens


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_the_library(spark, data_root, prose, tokenizer_json, monkeypatch):
    monkeypatch.setattr(tokens, "COMMON", 50)  # most pre-tokens take the join
    monkeypatch.setattr(tokens, "GATHERED", 500)
    odd = [
        None, "", " \n", "it's<|endoftext|>we'll <|startoftext|><|endoftext|>", "e<|endoftext|>́ É", "a\x1cb\x85c　d\xa0e f", "x" * 5000,
        "-" * 3000 + "a1234", "İSTANBUL ΌΣΟΣ ß ﬁ", "한국어 中文字 ไทย", "🙂🙂 #tag", "\x00a\x00", prose(100_000, 1),
    ]
    docs = spark.createDataFrame([(i % 9, t) for i, t in enumerate(odd)], "doc_id long, text string")
    docs = docs.union(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text"))
    library = Tokenizer.from_str(tokenizer_json)
    want = sorted((r["doc_id"], len((r["text"] or "").encode()), len(library.encode(r["text"] or "", add_special_tokens=False))) for r in docs.collect())
    assert sorted(map(tuple, tokens.count_tokens(docs, tokenizer_json).collect())) == want


def test_empty_table_and_unfit_tokenizer(spark, documents, tokenizer_json):
    assert tokens.count_tokens(documents.limit(0), tokenizer_json).count() == 0
    assert tokens.count_tokens(documents, tokenizer_json).count() == documents.count()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError, match="white space"):
        tokens.count_tokens(documents, file.read())
