"""Hard negatives against a search over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import hard_negatives as module
from courtline.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label string, anchor string, vector int"


def expected(rows, every):
    usable = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in usable.items():
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(v, w)), i) for i, (_, w) in usable.items() if i != a)
        for p, positive in [s for s in scored if usable[s[1]][0] == label][:5]:
            fit = [s for s in scored if usable[s[1]][0] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out |= {(a, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(fit[:5])}
    return out


def found(spark, rows, every):
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    out = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % every == 0).collect()]
    assert len(set(out)) == len(out)
    return set(out)


@pytest.mark.parametrize("small", [False, True])
def test_made_up_vectors_with_odd_rows(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(module, "SHARD_VALUES", 700)
        monkeypatch.setattr(module, "STEP", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 12))
    rows = [(i, (centres[i % 9] + rng.normal(size=12) * 0.4).tolist(), "abc"[(i % 9 + (i % 7 == 0)) % 3]) for i in range(400)]
    rows += [(500 + i, rows[8][1], "abc"[i % 3]) for i in range(30)]
    rows += [(900, None, "a"), (904, [], "a"), (908, [0.0] * 12, "a"), (912, [1.0, None] * 6, "a"), (916, [float("nan")] * 12, "a"),
             (920, [float("-inf")] * 12, "a"), (924, rows[7][1], None), (928, rows[8][1][:5], "b")]
    assert found(spark, rows, 4) == expected(rows, 4)
    assert found(spark, rows + rows[:50], 4) == expected(rows, 4)


def test_no_rows_and_no_anchors(spark):
    assert found(spark, [], 4) == set()
    assert found(spark, [(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "b")], 4) == set()
    assert found(spark, [(4, [1.0, 2.0], "a"), (2, [1.0, 2.0], "b")], 4) == set()
