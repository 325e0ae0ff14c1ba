"""Connected components of a link table, for links that outgrow one machine.

Each task first reduces its own links to a forest (union-find over a bounded
number of links), which shrinks dense groups to one link per node.  Rounds of
large-star and small-star steps then bring every node next to the smallest
node it can reach.  Minima are aggregated before the shuffle and joined back,
so a node with very many links never has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.shared import settled

LINKS_AT_ONCE = 1_000_000


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, root) for every node that links connect to a smaller one; ``root`` is the smallest it reaches."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[:len(a)], place[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def forest_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in forest(a, b)], names=["node", "root"])


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, count = [], 0
    for batch in batches:
        waiting.append([batch.column(c).to_numpy() for c in (0, 1)])
        count += batch.num_rows
        if count >= LINKS_AT_ONCE:
            yield forest_batch(*map(np.concatenate, zip(*waiting)))
            waiting, count = [], 0
    if waiting:
        yield forest_batch(*map(np.concatenate, zip(*waiting)))


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``links`` holds two bigint columns; direction, repeats and self links do
    not matter.  ``component`` is the smallest reachable node.  Nodes missing
    from the result are their own component; no links give an empty table.
    """
    a, b = links.columns
    stars = settled(links.select(F.col(a).alias("node"), F.col(b).alias("root"))
                    .where("node != root").mapInArrow(_forests, "node long, root long"))
    before = _state(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("nearest"))
        large = (both.join(nearest, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("nearest").alias("root")))
        lowest = large.groupBy("node").agg(F.min("root").alias("lowest"))
        small = (large.join(lowest, "node").where("root != lowest")
                 .select(F.col("root").alias("node"), F.col("lowest").alias("root"))
                 .union(lowest))
        stars = settled(small.distinct())
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars.select("node", F.col("root").alias("component"))
