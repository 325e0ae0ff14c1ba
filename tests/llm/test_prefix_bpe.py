"""Ids and decoded texts against the tokenizers library."""

import itertools
import os

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from courtline.llm import prefix_bpe
from courtline.llm.prefix_bpe import encoded


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(df, vocabulary):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    for row in df.select("text", encoded(F.col("text"), vocabulary).alias("found")).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.found.ids, "<u4").tolist() == ids and row.found.n_tokens == len(ids)
        assert row.found.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_odd_texts(spark, vocabulary):
    texts = [None, "", "  ", "It's 2024, isn't it?", "<|startoftext|>Hello<|endoftext|> x", "ÉCOLE İstanbul ΣΊΣΥΦΟΣ ǅ",
             "é  ​  中文字 \U0001f600\U0001f1e9\U0001f1ea", "abcabcabc" * 300, "aaaa" * 500, "unbelievably unbelievable unbelief " * 5000,
             "a\x00b \x1f\x85 ß ﬁ ½ ٣", "http://example.org/?q=1&b=%20#x", "----____====" * 20]
    check(spark.createDataFrame([(t, "clash") for t in texts], "text string, found string"), vocabulary)


def test_given_documents(spark, data_root, vocabulary):
    check(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")), vocabulary)


def test_no_texts(spark, vocabulary):
    assert spark.createDataFrame([], "text string").select(encoded(F.col("text"), vocabulary)).collect() == []


def test_ascii_texts_are_split_like_others():
    characters = [chr(i) for i in range(128) if not chr(i).isupper()]
    text = " ".join(map("".join, itertools.product(characters, repeat=2))) + " ''s 'start 're've'm'll'd'l a'tb 12'34"
    assert prefix_bpe.ASCII_WORD.findall(text) == prefix_bpe.WORD.findall(text)


def test_known_words_are_not_encoded_again_when_the_memory_is_full(vocabulary, monkeypatch):
    monkeypatch.setattr(prefix_bpe, "WORDS_REMEMBERED", 6)
    with open(vocabulary, encoding="utf-8") as file:
        encoder = prefix_bpe.PrefixEncoder(file.read())
    fresh, encode = [], encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: (fresh.append(sorted(words)), encode(words)))
    first, _ = [list(encoder.encode_texts([text])) for text in ("winter harbour", "summer harbour winter")]
    assert fresh == [["harbour", "winter"], ["summer"]] and "harbour" in encoder.ids_of
    assert list(encoder.encode_texts(["winter harbour"])) == first
