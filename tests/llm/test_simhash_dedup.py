"""Fingerprints and groups against a plain version over all pairs."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from courtline.llm import simhash_dedup
from courtline.llm.simhash_dedup import (close_fingerprints, close_pairs, hex_fingerprint, near_duplicate_documents,
                                         without_near_duplicates)
from tests.llm.brute import components


def plain_fingerprint(text, size=4):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected(rows, distance=4):
    prints = {i: plain_fingerprint(text) for i, text in rows}
    ids = sorted(prints)
    links = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1:] if (prints[a] ^ prints[b]).bit_count() <= distance]
    group = components(ids, links)
    return {i: (f"{prints[i]:016x}", group[i]) for i in ids}


def found(docs):
    rows = near_duplicate_documents(docs).withColumn("fingerprint", hex_fingerprint(F.col("fingerprint"))).collect()
    assert len(rows) == docs.count()
    return {r.doc_id: (r.fingerprint, r.component_id) for r in rows}


def test_made_up_texts_with_odd_rows(spark):
    base = " ".join(f"word{i * 7 % 91}" for i in range(400))
    rows = [(9, base), (3, base.replace("word14", "WORD14")), (5, base + " more"), (4, "x " * 300_000), (8, None), (7, ""),
            (6, " \t\r\n\x0b\x0c"), (1, "one two"), (2, "ONE\ttwo"), (10, "non breaking É é ß"), (11, "a b c d"),
            (12, "a b c d e")]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows],
                                 "doc_id long, text string, fingerprint string, id int")
    assert found(docs) == expected(rows)
    kept = {r.doc_id for r in without_near_duplicates(docs).collect()}
    assert kept == {c for _, c in expected(rows).values()}
    assert without_near_duplicates(docs).columns == docs.columns


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c d"), (None, "a b"), (None, "e f")],
                                 "doc_id long, text string")
    assert near_duplicate_documents(docs).count() == 5
    kept = sorted(((r.doc_id, r.text) for r in without_near_duplicates(docs).collect()), key=str)
    assert kept == [(1, "a b"), (1, "c d"), (None, "e f")]
    none = docs.where("false")
    assert near_duplicate_documents(none).count() == 0 and without_near_duplicates(none).count() == 0


def made_up_fingerprints():
    rng = random.Random(11)
    values = {0, -1}
    for _ in range(40):
        value = rng.getrandbits(64) - (1 << 63)
        values.add(value)
        for n in (1, 2, 3, 4, 5, 6):
            flip = sum(1 << b for b in rng.sample(range(64), n))
            values.add(value ^ (flip - (1 << 64) if flip >> 63 else flip))
    return sorted(values)


def apart(a, b):
    return ((a ^ b) & (1 << 64) - 1).bit_count()


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_some_start_on_the_ring_finds_each_close_pair(distance):
    values = made_up_fingerprints()
    a, b = (np.array(v) for v in zip(*((a, b) for a in values for b in values if a < b)))
    found = set()
    for start in range(distance + 1):
        kept = close_pairs(a, b, np.full(len(a), start), distance)
        found |= set(zip(a[kept].tolist(), b[kept].tolist()))
    assert found == {(x, y) for x, y in zip(a.tolist(), b.tolist()) if apart(x, y) <= distance}


@pytest.mark.parametrize("distance,block", [(0, 1024), (1, 1024), (3, 2), (4, 3), (4, 1024), (6, 1024)])
def test_search_connects_every_close_pair(spark, monkeypatch, distance, block):
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)
    values = made_up_fingerprints()
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.node, r.root) for r in close_fingerprints(df, distance).collect()]
    wanted = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if apart(a, b) <= distance]
    assert components(values, links) == components(values, wanted)


def test_given_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    assert found(docs) == expected([(r.doc_id, r.text) for r in docs.collect()])
