"""Prefix trie of conversations, built by halving its depth again and again.

Conversations with the same first turns share trie nodes, so work on those turns
can be done once.  The recursion follows van Emde Boas: sequences are cut at half
their depth and the cut prefixes get names, which gives an upper trie and a
forest of lower tries below its named leaves.  All of them are cut in half
together, until every depth has its names.  Totals of subtrees are then grafted
upward: first within tries of one turn, then of two, four and so on.

All steps are joins and sums over rows of one turn each, so neither a long
conversation nor a common first turn has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.shared import written

# Neighbouring ids that are joined into one text before a node's ids are hashed.
IDS_AT_ONCE = 10_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the number of the partition, and counts the turns of each conversation in it."""
    part, current, count = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        places = []
        for conv_id in batch.column("conv_id").to_pylist():
            count = count + 1 if conv_id == current else 1
            current = conv_id
            places.append(count)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * len(places), pa.int32()), pa.array(places, pa.int64())],
                                         names=["conv_id", "role", "text", "part", "place"])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) with the turns of each conversation numbered from 1.

    They are ordered by ``turn`` (null first), then role and text, which a null
    leaves empty.  Rows without a conv_id are left out.
    """
    full = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role", "text"]
    placed = written(full.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text")
                     .mapInArrow(_counted, "conv_id long, role string, text string, part int, place long"), "turns")
    # A conversation that goes on in a later partition counts on from there; few do.
    parts = placed.groupBy("conv_id", "part").agg(F.max("place").alias("turns"))
    split = parts.groupBy("conv_id").count().where("count > 1").select("conv_id")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.join(split, "conv_id", "left_semi")
              .select("conv_id", "part", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("before")))
    return placed.join(before, ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("turn"), "role", "text")


def _digest(*texts) -> F.Column:
    return F.unhex(F.md5(F.concat(*texts)))


def _blocks(single: DataFrame, levels: int) -> list[DataFrame]:
    """(conv_id, block, content) of all whole blocks of one turn, of two, of four and so on."""
    found = [single]
    for _ in range(1, levels):
        halves = found[-1].groupBy("conv_id", F.floor(F.col("block") / 2).alias("block")).agg(
            F.max(F.when(F.col("block") % 2 == 0, F.col("content"))).alias("first"),
            F.max(F.when(F.col("block") % 2 == 1, F.col("content"))).alias("second"))
        found.append(written(halves.where("first is not null and second is not null")
                             .select("conv_id", "block", _digest("first", "second").alias("content")), "blocks"))
    return found


def _named_prefixes(conversations: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """(conv_id, depth, node): ``node`` is the smallest conversation with the same first ``depth`` turns."""
    smallest = conversations.agg(F.min("conv_id").alias("node"))
    named = [written(conversations.crossJoin(F.broadcast(smallest)).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), "node"), "prefixes")]
    for level in reversed(range(len(blocks))):
        half = 1 << level
        upper = reduce(DataFrame.union, named).withColumn("block", (F.col("depth") / half).cast("long"))
        cut = upper.join(blocks[level], ["conv_id", "block"])
        names = cut.groupBy("node", "depth", "content").agg(F.min("conv_id").alias("name"))
        named.append(written(cut.join(names, ["node", "depth", "content"]).select(
            "conv_id", (F.col("depth") + half).alias("depth"), F.col("name").alias("node")), "prefixes"))
    return reduce(DataFrame.union, named)


def _grafted(totals: DataFrame, prefixes: DataFrame, levels: int) -> DataFrame:
    """``totals`` (conv_id, depth and sums of each node) with the sums of whole subtrees."""
    sums = totals.columns[2:]
    for level in range(levels):
        half = 1 << level
        tall = half * 2
        trie = F.floor(F.col("depth") / tall).alias("trie")
        roots = totals.where(F.col("depth") % tall == half).select("conv_id", trie, *sums)
        above = prefixes.where(F.col("depth") % tall < half).select("conv_id", trie, "depth", "node")
        grafts = above.join(roots, ["conv_id", "trie"]).select(F.col("node").alias("conv_id"), "depth", *sums)
        totals = written(totals.union(grafts).groupBy("conv_id", "depth").agg(*[F.sum(c).alias(c) for c in sums]),
                         "subtrees")
    return totals


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined texts of each node; they come in order, node by node."""
    node, sha = None, None
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (conv_id, depth) == node:
                sha.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((*node, sha.hexdigest()))
            node, sha = (conv_id, depth), hashlib.sha256(ids.encode())
        yield _hash_batch(done)
    if node is not None:
        yield _hash_batch([(*node, sha.hexdigest())])


def _hash_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      names=["conv_id", "depth", "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) of the nodes at which conversations end."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    runs = (last.groupBy("last.node", "last.depth", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("run"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (runs.repartition("node", "depth").sortWithinPartitions("node", "depth", "run")
            .select("node", "depth", "ids").mapInArrow(_hashed_lists, "conv_id long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` is what ``ordered_turns`` returns; ``conversations`` lists every
    conv_id, also those without turns.  A node is named by its depth and by
    ``conv_id``, the smallest conversation that starts with it.  Returned are the
    ``parent_conv_id``, the numbers of conversations, children and leaves below
    (a leaf counts itself), the characters saved in the subtree if each node's
    last text is handled once (``saved_tokens``), and ``ends_sha256``, the hash of the
    ascending ids of the conversations that end there, joined by commas.

    No conversations give no rows; repeated ids count once.
    """
    conversations = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    content = _digest(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))
    single = written(turns.select("conv_id", (F.col("turn") - 1).alias("block"), content.alias("content"),
                                  F.length("text").alias("length")), "single-turns")
    levels = (single.agg(F.max("block") + 1).first()[0] or 0).bit_length()
    blocks = _blocks(single.drop("length"), levels) if levels else []
    prefixes = _named_prefixes(conversations, blocks)
    key = ["conv_id", "depth"]
    members = prefixes.groupBy(F.col("node").alias("conv_id"), "depth").agg(F.count(F.lit(1)).alias("n_convs"))
    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    lengths = single.select("conv_id", (F.col("block") + 1).alias("depth"), "length")
    nodes = written(members.join(above, key, "left").join(lengths, key, "left"), "nodes")
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = written(nodes.join(children, key, "left").join(_ends(prefixes), key, "left")
                    .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "nodes")
    own = nodes.select(*key, (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.coalesce("length", F.lit(0))).alias("saved_tokens"))
    return nodes.join(_grafted(own, prefixes, levels), key).select(
        *key, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
