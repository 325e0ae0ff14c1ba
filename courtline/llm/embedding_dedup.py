"""Near-duplicate vectors by cross-polytope hashing with verified links.

Vectors are rotated by signed fast Hadamard transforms.  A hash names the axis
that a rotated vector lies closest to, with its sign; two hashes make a
bucket.  Several tables with their own rotations, and further buckets close to
a vector's own one (multiprobe), make it very likely that two similar vectors
meet.  Every pair that meets is verified by its cosine, so no link is wrong.
Equal vectors are linked without a comparison: they are reduced to one first.
Large buckets are compared block by block, and a task passes on only the number
of links of each vector and the smallest one it reaches, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components, forest
from courtline.llm.shared import settled

ROTATIONS = 3
# Axes tried for each of the two hashes when looking for the closest buckets.
NEAR_AXES = 4
# Members of a bucket that are compared with another such block in one task, and rows of it at once.
BLOCK = 1024
ROWS_AT_ONCE = 128


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def _closest_axes(x: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the closest axes of each rotated row, best first, and what each loses to the best."""
    for sign in signs:
        x = hadamard(x * sign)
    size = np.abs(x)
    axes = np.argsort(-size, axis=1, kind="stable")[:, :NEAR_AXES]
    reach = np.take_along_axis(size, axes, 1)
    return 2 * axes + (np.take_along_axis(x, axes, 1) > 0), reach[:, :1] - reach


def buckets(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The own bucket of each row of ``x`` and its ``probes`` next closest ones."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), width))
    padded[:, : x.shape[1]] = x
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (2, ROTATIONS, width))
    (first, loss), (second, other_loss) = (_closest_axes(padded, s) for s in signs)
    codes = (first[:, :, None] * (2 * width) + second[:, None, :]).reshape(len(x), -1)
    total = (loss[:, :, None] ** 2 + other_loss[:, None, :] ** 2).reshape(len(x), -1)
    return np.take_along_axis(codes, np.argsort(total, axis=1, kind="stable")[:, : probes + 1], 1)


def _rows(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length, as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _directions(column: pa.Array) -> np.ndarray:
    """The vectors at length one; dividing by the largest component first keeps squares in range."""
    x = _rows(column)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hashed(tables: int, probes: int) -> Callable:
    """Adds ``found``: for each table the own bucket, then the closest others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                x = _directions(part.column("vector"))
                found = np.stack([buckets(x, t, probes) for t in range(tables)], axis=1)
                lists = pa.array(found.reshape(len(x), -1).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "found"])
    return run


def _met_before(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Whether two vectors meet in a table: the own bucket of one is among the buckets of the other."""
    return (p[:, :1] == q).any(axis=1) | (q[:, :1] == p).any(axis=1)


def _new_links(x: np.ndarray, found: np.ndarray, own: np.ndarray, a: np.ndarray, b: np.ndarray,
               table: int, bucket: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs between the members ``a`` and ``b`` of a bucket that meet in no earlier bucket."""
    close = (x[a] @ x[b].T >= threshold) & (own[a][:, None] | own[b])
    p, q = np.nonzero(close)
    p, q = a[p], b[q]
    for earlier in range(table):
        new = ~_met_before(found[p, earlier], found[q, earlier])
        p, q = p[new], q[new]
    # In one table a pair may meet in the own bucket of either; the smaller one counts.
    mine, other = found[p, table], found[q, table]
    last = np.iinfo(np.int64).max
    first = np.minimum(np.where((mine[:, :1] == other).any(axis=1), mine[:, 0], last),
                       np.where((other[:, :1] == mine).any(axis=1), other[:, 0], last))
    return p[first == bucket], q[first == bucket]


def _group_links(group: pa.RecordBatch, tables: int, threshold: float) -> pa.RecordBatch:
    """(id, links, root) of the members that are linked here; ``root`` is the smallest id they reach."""
    ids, own, copies, block = (group.column(c).to_numpy(zero_copy_only=False) for c in ("id", "own", "copies", "block"))
    x = _directions(group.column("vector"))
    found = group.column("found").flatten().to_numpy().reshape(len(ids), tables, -1)
    table, bucket, low, high = (group.column(c)[0].as_py() for c in ("table", "bucket", "low", "high"))
    first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
    links, pairs = np.zeros(len(ids), np.int64), []
    for start in range(0, len(first), ROWS_AT_ONCE):
        p, q = _new_links(x, found, own, first[start:start + ROWS_AT_ONCE], second, table, bucket, threshold)
        if low == high:
            p, q = p[p < q], q[p < q]
        p, q = p[ids[p] != ids[q]], q[ids[p] != ids[q]]
        np.add.at(links, p, copies[q])
        np.add.at(links, q, copies[p])
        pairs.append(forest(ids[p], ids[q]))
    node, root = forest(*map(np.concatenate, zip(*pairs))) if pairs else (ids[:0], ids[:0])
    linked = np.flatnonzero(links)
    reached = ids[linked]
    if len(node):
        place = np.minimum(np.searchsorted(node, reached), len(node) - 1)
        reached = np.where(node[place] == reached, root[place], reached)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids[linked], links[linked], reached)],
                                      names=["id", "links", "root"])


def _compared(keys: list[str], tables: int, threshold: float) -> Callable:
    """Compares the members of each group; the rows of a group follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pa.concat_batches([waiting, batch])
            new = np.zeros(max(0, len(rows) - 1), bool)
            for key in keys:
                column = rows.column(key)
                new |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(new) + 1).tolist()]
            found = [_group_links(rows.slice(a, b - a), tables, threshold) for a, b in zip(edges, edges[1:])]
            if found:
                yield pa.concat_batches(found)
            waiting = rows.slice(edges[-1])
        if waiting is not None and len(waiting):
            yield _group_links(waiting, tables, threshold)
    return run


def usable(vector: Column) -> Column:
    """The vector has a direction: finite components only, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", threshold: float = 0.93, tables: int = 8,
                           probes: int = 3) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of one label are linked if their cosine, in double precision,
    reaches ``threshold``.  ``component_id`` is the smallest id reachable over
    links, the vector's own included, and ``kept`` marks that vector.  Rows
    whose label is null, or whose vector is null, empty, zero or holds null or
    non-finite components, have no links and are kept.  Vectors of different
    lengths are not linked.  Other columns are ignored.  Ids should be unique:
    vectors that share one count as one in the groups.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector"))
    rows = rows.withColumn("linkable", F.col("label").isNotNull() & usable(F.col("vector")))
    # Copies of one vector are represented by the one with the smallest id.
    distinct = (rows.where("linkable").groupBy("label", "vector")
                .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("size", F.size("vector")))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    distinct = settled(distinct.mapInArrow(_hashed(tables, probes), f"{fields}, found array<long>"))

    placed = (distinct.select("id", "label", "size", F.posexplode("found").alias("place", "bucket"))
              .select("id", "label", "size", "bucket", F.floor(F.col("place") / (probes + 1)).alias("table"),
                      (F.col("place") % (probes + 1) == 0).alias("own")))
    bucket = ["label", "size", "table", "bucket"]
    shared = (placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("members"), F.count_if("own").alias("owners"))
              .where("members > 1 and owners > 0")
              .select(*bucket, F.ceil(F.col("members") / BLOCK).alias("blocks")))
    # A large bucket is cut into blocks; every two of them, and each with itself, make a group of bounded size.
    members = (placed.join(shared, bucket)
               .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select(*bucket, "id", "own", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high")))
    group = [*bucket, "low", "high"]
    links = settled(members.join(distinct.select("id", "vector", "copies", "found"), "id")
                    .repartition(*group).sortWithinPartitions(*group)
                    .mapInArrow(_compared(group, tables, threshold), "id long, links long, root long"))

    others = links.groupBy("id").agg(F.sum("links").alias("others"))
    groups = connected_components(links.select("id", "root")).withColumnRenamed("node", "id")
    known = (distinct.join(others, "id", "left").join(groups, "id", "left")
             .select(F.col("label"), F.col("vector"),
                     (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = rows.where("linkable").join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    single = rows.where("not linkable").select("id", F.lit(0).cast("long").alias("n_links"),
                                               F.col("id").alias("component_id"))
    return linked.union(single).select(F.col("id").alias(id_column), "n_links", "component_id",
                                       (F.col("id") == F.col("component_id")).alias("kept"))
