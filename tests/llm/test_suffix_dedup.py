"""Removed bytes against a dictionary of every string of the given length."""

import os
import random

from pyspark.sql import functions as F

from courtline.llm.suffix_dedup import readable, without_repeats


def expected(texts, length):
    """(bytes removed, runs, bytes left) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = {}
    for text in data:
        for i in range(len(text) - length + 1):
            part = text[i:i + length]
            seen[part] = seen.get(part, 0) + 1
    out = []
    for text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def check(spark, texts, length):
    docs = spark.createDataFrame([(i, t, "clash", b"x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, row string, bytes binary")
    rows = without_repeats(docs, length=length).select("row.*", "cut").collect()
    found = {r.doc_id: (r.cut.n_removed, r.cut.n_spans, bytes(r.cut.kept)) for r in rows}
    assert len(rows) == len(texts) and found == dict(enumerate(expected(texts, length)))
    assert all(r.cut.n_bytes == len((texts[r.doc_id] or "").encode()) for r in rows)


def test_short_strings_of_few_letters(spark):
    rng = random.Random(1)
    for length in (5, 12, 33):
        texts = ["".join(rng.choices("ab", weights=(5, 1), k=rng.randrange(0, 160))) for _ in range(60)]
        check(spark, [*texts, None, "", texts[3], "a" * 300, "é" * 50], length)


def test_copied_passages_at_any_offset(spark):
    rng = random.Random(2)
    fresh = lambda n: "".join(rng.choices("abcdefghij klmnopé", k=n))
    passage = fresh(900)
    texts = [fresh(500) + passage[:n] + fresh(300) for n in (399, 400, 401, 650, 900)]
    texts += [passage[50:470], passage[:420] + fresh(20) + passage[:420], fresh(3000), "z" * 2000, "xy" * 700]
    check(spark, texts, 400)


def test_given_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    check(spark, [r.text for r in docs.collect()], 400)


def test_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "q" * 30 + "r"), (1, "q" * 30 + "r"), (None, "short"), (None, None)],
                                 "doc_id long, text string")
    cut = without_repeats(docs, length=31).select("cut.n_removed").collect()
    assert sorted(r.n_removed for r in cut) == [0, 0, 31, 31]
    assert without_repeats(docs.where("false")).collect() == []


def test_a_cut_through_a_character_leaves_readable_text(spark):
    df = spark.createDataFrame([("aé".encode()[:2] + b"b",), (None,)], "kept binary")
    assert [r[0] for r in df.select(readable(F.col("kept"))).collect()] == ["ab", ""]
