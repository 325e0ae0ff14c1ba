"""Chunk fingerprints of texts, changed texts and odd texts."""

import random

import numpy as np

from pyspark.sql import functions as F

from courtline.llm.chunk_fingerprints import LEAST, MOST, chunk_ends, containment, fingerprint, gear_hashes


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


def likeness(spark, a, b):
    df = spark.createDataFrame([(a, b, "clash")], "a string, b string, fingerprint string")
    return df.select(containment(fingerprint(F.col("a")), fingerprint(F.col("b")))).first()[0]


def test_likeness_follows_the_common_share(spark):
    text, other = words(2000, 1), words(2000, 2)
    assert likeness(spark, text, text) == 1 and likeness(spark, text, other) < 0.05
    assert likeness(spark, text, "new beginning " + text) > 0.97
    third = len(text) // 3
    assert 0.6 < likeness(spark, text, text[:-third] + other[:third]) < 0.72
    assert likeness(spark, text[:third], text) > 0.95 and likeness(spark, text, text[:third]) < 0.4


def test_odd_texts(spark):
    assert likeness(spark, None, "") == 1 and likeness(spark, "", "a") == 0 and likeness(spark, "a", None) == 0
    assert likeness(spark, "a" * 1_000_000, "a" * 1_000_000) == 1
    assert spark.createDataFrame([], "a string").select(fingerprint(F.col("a"))).collect() == []


def test_chunks_cover_the_text_within_their_sizes():
    rng = np.random.default_rng(1)
    for data in [rng.integers(0, 256, n).astype(np.uint8) for n in (1, 7, 100, 5000)] + [np.zeros(1000, np.uint8)]:
        ends = chunk_ends(data)
        sizes = np.diff([0, *ends])
        assert ends[-1] == len(data) and (sizes[:-1] >= LEAST).all() and (sizes <= MOST).all()


def test_hashes_depend_on_the_last_32_bytes():
    rng = np.random.default_rng(2)
    data = rng.integers(0, 256, 200).astype(np.uint8)
    changed = data.copy()
    changed[:100] = 0
    assert (gear_hashes(data)[131:] == gear_hashes(changed)[131:]).all()
