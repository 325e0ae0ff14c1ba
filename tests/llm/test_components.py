"""Connected components against a plain union-find."""

import random

from courtline.llm import components as C
from tests.llm.brute import components


def test_chains_stars_and_repeats(spark, monkeypatch):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(500, i) for i in range(501, 560)] + [(9, 9), (501, 500)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)] + [(-5, 2000), (2000, -7)]
    rng.shuffle(links)
    df = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = {r.node: r.component for r in C.connected_components(df).collect()}
    wanted = components({n for pair in links for n in pair}, links)
    assert found == {n: c for n, c in wanted.items() if n != c}


def test_no_links(spark):
    assert C.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
