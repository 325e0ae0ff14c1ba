"""Vector groups against all pairs compared one by one."""

import math
import os

import numpy as np

from courtline.llm import embedding_dedup
from courtline.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.brute import components

SCHEMA = "vec_id long, embedding array<float>, label string, id string, size int"


def usable(vector):
    return bool(vector) and all(v is not None and math.isfinite(v) for v in vector) and any(vector)


def expected(rows, threshold=0.93):
    links = []
    by_label = {}
    for vec_id, vector, label in rows:
        if label is not None and usable(vector):
            by_label.setdefault((label, len(vector)), []).append((vec_id, vector))
    for group in by_label.values():
        ids = [i for i, _ in group]
        x = np.array([v for _, v in group], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
        links += [(ids[i], ids[j]) for i, j in zip(a, b)]
    count = {}
    for pair in links:
        for end in pair:
            count[end] = count.get(end, 0) + 1
    group = components([r[0] for r in rows], links)
    return {i: (count.get(i, 0), group[i], group[i] == i) for i, _, _ in rows}


def found(df):
    rows = df.collect()
    out = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}
    assert len(out) == len(rows)
    return out


def test_made_up_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + rng.normal(size=24) * 0.22).tolist(), "ab"[i % 5 == 0]) for i in range(300)]
    rows += [(1000 + i, rows[7][1], rows[7][2]) for i in range(40)]
    rows += [(2000, None, "a"), (2001, [], "a"), (2002, [0.0] * 24, "a"), (2003, [1.0, None] * 12, "a"),
             (2004, [float("nan")] * 24, "a"), (2005, [float("inf")] * 24, "a"), (2006, rows[7][1], None),
             (2007, [1.0, 0.0], "a"), (2008, [3.0, 0.0], "a"), (2009, [1e-30] * 24, "a"), (2010, [1e30] * 24, "a")]
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert found(near_duplicate_vectors(df)) == expected(rows)


def test_given_vectors(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    assert found(near_duplicate_vectors(table)) == expected(rows)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bucket_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    rng = np.random.default_rng(8)
    centre = rng.normal(size=32)
    rows = [(i, (centre + rng.normal(size=32) * 0.25).astype(np.float32).tolist(), "a") for i in range(200)]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert found(near_duplicate_vectors(df, tables=16, probes=8)) == expected(rows)
