"""Hard negatives: rows of other labels that score almost as high as an anchor's own.

Anchors are grouped by direction.  For a whole group the candidates are sorted
once by the highest score that any of its anchors could reach with them, which
follows from the angles to the group's centre.  Each anchor walks down that
shared list and stops as soon as nothing further down can change its result, so
the result is exact.  Candidates are dealt out in shards of bounded size that
every anchor visits; the best of each shard are then merged.

Vectors are turned into integers first, so scores are exact and ties are real.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.shared import written

# Vector components of one shard, list entries per step of a walk, and anchors that walk together.
SHARD_VALUES = 2_000_000
STEP = 1024
TOGETHER = 512
# Anchors that the groups are fitted to, and the most groups.
SAMPLE = 4096
GROUPS = 64
WALKER = ["anchor", "positive", "label", "vector", "group", "angle", "low", "high"]


class Groups(NamedTuple):
    """Unit centres and the largest angle between each centre and an anchor of its group."""
    centres: np.ndarray
    radius: np.ndarray


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(size > 0, size, 1)


def _centres(x: np.ndarray, most: int) -> np.ndarray:
    """Directions that the vectors gather around, by a few rounds of reassignment."""
    x = _unit(x)
    centres = x[:max(1, min(most, len(x) // 32))]
    for _ in range(8):
        nearest = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(np.abs(sums).max(axis=1, keepdims=True) > 0, _unit(sums), centres)
    return centres


def _grouped(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Adds the ``group`` with the nearest centre and the ``angle`` to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _unit(_matrix(batch.column("vector"), centres.shape[1])) @ centres.T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near.argmax(axis=1), pa.int32()),
                 pa.array(np.arccos(np.clip(near.max(axis=1), -1, 1)) if len(near) else [], pa.float64())],
                names=[*batch.schema.names, "group", "angle"])
    return anchors.mapInArrow(run, "anchor long, label long, vector array<double>, group int, angle double")


class Shard:
    """Candidates in memory, and the order in which the anchors of one group visit them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        first = np.unique(ids, return_index=True)[1]
        self.ids, self.labels, self.x = ids[first], labels[first], x[first]
        self.size = np.linalg.norm(self.x, axis=1)
        self.group = None

    def sort_for(self, group: int, groups: Groups) -> None:
        if group != self.group:
            cosine = self.x @ groups.centres[group] / np.where(self.size > 0, self.size, 1)
            # The small angle covers what rounding may add.
            apart = np.maximum(0, np.arccos(np.clip(cosine, -1, 1)) - groups.radius[group] - 1e-6)
            reach = self.size * np.cos(apart)
            self.order = np.argsort(-reach, kind="stable")
            self.reach, self.group = reach[self.order], group

    def walk(self, anchors: np.ndarray, labels: np.ndarray, x: np.ndarray, low: np.ndarray, high: np.ndarray,
             same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(walker, candidate, score) of the ``k`` best candidates with a score from ``low`` to ``high``."""
        size = np.linalg.norm(x, axis=1)
        worst = np.full(len(x), -np.inf)
        best = np.empty((3, 0), np.int64)
        for start in range(0, len(self.order), STEP):
            most = size * self.reach[start] * (1 + 1e-9) + 1e-3
            left = np.flatnonzero((worst <= most) & (low <= most))
            if not len(left):
                break
            rows = self.order[start:start + STEP]
            scores = x[left] @ self.x[rows].T
            fits = ((labels[left, None] == self.labels[rows]) == same_label) & (anchors[left, None] != self.ids[rows])
            fits &= (scores >= np.maximum(low, worst)[left, None]) & (scores <= high[left, None])
            i, j = np.nonzero(fits)
            if len(i):
                new = np.stack([left[i], self.ids[rows[j]], scores[i, j].astype(np.int64)])
                best = np.concatenate([best, new], axis=1)
                best = best[:, np.lexsort((best[1], -best[2], best[0]))]
                starts = np.searchsorted(best[0], best[0])
                place = np.arange(best.shape[1]) - starts
                worst[best[0][place == k - 1]] = best[2][place == k - 1]
                best = best[:, place < k]
        return best[0], best[1], best[2]


def _walks(groups: Groups, same_label: bool, k: int) -> Callable:
    """Runs over shards: first the candidates of each, then the walkers, group by group."""
    width = groups.centres.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard, waiting = None, None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "walks", "group")]).astype(np.int64)
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
                if low == high:
                    continue
                number, walks, group = keys[:, low]
                part = batch.slice(low, high - low)
                ids, labels = (part.column(c).to_numpy() for c in ("anchor", "label"))
                if number != current:
                    current, shard, waiting = number, None, []
                if not walks:
                    waiting.append((ids, labels, _matrix(part.column("vector"), width)))
                    continue
                if shard is None:
                    shard = Shard(*map(np.concatenate, zip(*waiting))) if waiting else None
                    waiting = []
                if shard is None:
                    continue
                shard.sort_for(group, groups)
                for at in range(0, len(ids), TOGETHER):
                    few = part.slice(at, TOGETHER)
                    least, most = (few.column(c).to_numpy() for c in ("low", "high"))
                    walker, row, score = shard.walk(
                        few.column("anchor").to_numpy(), few.column("label").to_numpy(), _matrix(few.column("vector"), width),
                        least, most, same_label, k)
                    chosen = few.select(["anchor", "positive"]).take(pa.array(walker))
                    yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(row), pa.array(score)],
                                                     names=["anchor", "positive", "row", "score"])
    return run


def _best(rows: DataFrame, walkers: DataFrame, groups: Groups, shards: int, same_label: bool, k: int) -> DataFrame:
    """(anchor, positive, row, score, rank) of the ``k`` best rows of each walker."""
    candidates = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("walks"),
        F.col("id").alias("anchor"), F.col("id").alias("positive"), "label", "vector",
        F.lit(0).alias("group"), *[F.lit(0.0).alias(c) for c in ("angle", "low", "high")])
    visits = walkers.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("walks"), *WALKER)
    met = (candidates.union(visits).repartitionById(shards, "shard")
           .sortWithinPartitions("shard", "walks", "group", "anchor", "label", "vector")
           .mapInArrow(_walks(groups, same_label, k), "anchor long, positive long, row long, score long"))
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "row")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition
    on them.  The score of two rows is the inner product of their embeddings, each
    component taken as ``floor(scale * x)``.  An anchor's positives are the best
    ``positives`` other rows of its label.  For each of them the best ``negatives``
    rows of other labels are returned whose score is at most the positive's and at
    least ``percent`` percent of it.  Smaller ids come first among equal scores.

    Rows with a null id or label, or an embedding that is null, empty or holds a
    null or non-finite component, take no part.  Shorter vectors end with zeros.
    Repeated ids count once.  Components too large for exact sums are cut to the
    largest exact size (2**23 for 64 components).  No anchors give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    width, count = usable.agg(F.max(F.size("embedding")), F.count(F.lit(1))).first()
    none = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                 "positive_score long, negative_score long")
    if not count:
        return none
    limit = float(int((2 ** 53 / width) ** 0.5))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-limit), F.least(
        F.lit(limit), F.floor(x.cast("double") * scale).cast("double"))))
    table = written(usable.select(F.col("vec_id").cast("long").alias("id"), F.xxhash64("label").alias("label"),
                                  whole.alias("vector"), is_anchor.alias("is_anchor")), "vectors")
    anchors = (table.where("is_anchor").groupBy(F.col("id").alias("anchor"))
               .agg(F.min(F.struct("label", "vector")).alias("v")).select("anchor", "v.*"))
    sample = anchors.orderBy(F.xxhash64("anchor"), "anchor").limit(SAMPLE).select("vector").toArrow()["vector"]
    if not len(sample):
        return none
    anchors = written(_grouped(anchors, _centres(_matrix(sample, width), GROUPS)), "anchors")
    centres = _centres(_matrix(sample, width), GROUPS)
    radius = np.zeros(len(centres))
    for row in anchors.groupBy("group").agg(F.max("angle").alias("radius")).collect():
        radius[row.group] = row.radius
    groups = Groups(centres, radius)

    shards = -(-count * width // SHARD_VALUES)
    far = F.lit(float("inf"))
    near = written(_best(table, anchors.withColumns({"positive": F.col("anchor"), "low": -far, "high": far}),
                         groups, shards, True, positives), "positives")
    pairs = near.select("anchor", F.col("row").alias("positive"), F.col("score").alias("positive_score"))
    # Nothing lies between a share of a negative score and the score itself.
    seekers = pairs.where("positive_score >= 0").join(anchors, "anchor").withColumns({
        "low": F.ceil(F.col("positive_score") * percent / 100).cast("double"), "high": F.col("positive_score").cast("double")})
    found = _best(table, seekers, groups, shards, False, negatives)
    return found.join(pairs, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("row").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
