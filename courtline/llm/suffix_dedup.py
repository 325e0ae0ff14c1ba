"""Removal of byte strings that occur more than once, by bucket-pointer refinement.

A suffix array sorted to a depth of ``length`` bytes puts equal strings of that
length into one bucket.  Only buckets with two or more members matter here, so
buckets are refined step by step and dropped as soon as one member is left:

1. Initial buckets hold the positions that share a short string.  Only anchor
   positions take part; every full-length string contains one, and equal
   strings contain it at the same place.
2. Buckets with several members are sorted by the identifiers at the later
   offsets that make up the anchor's surroundings.  Members with equal
   surroundings repeat in full.
3. What is left lies at the edges of repeated passages.  There neighbouring
   starts form runs, sorted by the refined identifier of the bytes that all
   strings of a run share.  Only in buckets with several members is each single
   start told apart, by the few bytes before and after the shared ones.

Identifiers come from the text alone, so shuffles carry identifiers and
positions, and the text itself moves only to the documents' final join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.byte_buckets import Depths, anchors, pieces, refine, refined_ids
from courtline.llm.shared import written

CUT = "struct<n_bytes long, n_removed long, n_spans long, kept binary>"


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_py() or b"", np.uint8)


def _signed(ids: np.ndarray) -> np.ndarray:
    return ids.astype(np.uint64).view(np.int64)


def _anchor_rows(depths: Depths) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, parts = [], []
            for i, text in enumerate(batch.column("bytes")):
                for start, piece in pieces(_bytes(text), depths):
                    found = anchors(piece, depths)
                    row.append(np.full(len(found.at), i))
                    parts.append((found.first + start, found.last + start, found.at + start,
                                  _signed(found.bucket), _signed(found.around)))
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(np.concatenate(row))),
                     *(c.cast(pa.int32()) for c in columns[:3]), *columns[3:]],
                    names=["doc", "first", "last", "at", "bucket", "around"])
    return run


def _start_rows(depths: Depths) -> Callable:
    """Runs of neighbouring starts, each with the identifier of the bytes that all its strings share.

    Start ``base - place`` lies in a run for every ``place`` from ``low`` to
    ``high``.  Its string is the last ``place`` bytes of ``before``, the shared
    bytes, and the first bytes of ``after``.
    """
    run_length = depths.run
    shared = depths.length - run_length + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, found = [], []
            for i, (text, asked) in enumerate(zip(batch.column("bytes"), batch.column("asked"))):
                data = text.as_py() or b""
                for ask in asked.as_py():
                    first, last, at = ask["first"], ask["last"], ask["at"]
                    _, whole = refined_ids(np.frombuffer(data, np.uint8)[first: last + depths.length], depths)
                    number = np.arange((at - last) // run_length, (at - first) // run_length + 1)
                    base = at - number * run_length
                    ids = refine(whole[base - first], whole[base - first + shared - depths.whole])
                    keys = _signed(refine(ids, number.astype(np.uint64)))
                    low, high = np.maximum(0, base - last), np.minimum(run_length - 1, base - first)
                    for key, b, lo, hi in zip(keys.tolist(), base.tolist(), low.tolist(), high.tolist()):
                        row.append(i)
                        found.append((key, b, lo, hi, data[b - hi: b],
                                      data[b + shared: b - lo + depths.length]))
            if found:
                types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(zip(*found), types))],
                    names=["doc", "key", "base", "low", "high", "before", "after"])
    return run


def _key(id_column: str, text_column: str) -> Column:
    """Tells documents apart even where ids are null or repeated; equal rows are cut alike."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("copy"))


def repeated_starts(docs: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    """(doc, spans): starts of strings of ``length`` bytes that also start elsewhere, as ranges."""
    depths = Depths(length)
    texts = docs.select(_key(id_column, text_column).alias("doc"), F.col(text_column).cast("binary").alias("bytes"))
    doc = texts.schema["doc"].dataType.simpleString()
    found = written(texts.where(F.length("bytes") >= length).mapInArrow(
        _anchor_rows(depths), f"doc {doc}, first int, last int, at int, bucket long, around long"), "anchors")

    # As a table of its own it leaves Spark free to split the bucket of a very common passage in the join.
    buckets = written(found.groupBy("bucket")
                      .agg(F.count(F.lit(1)).alias("members"), (F.min("around") != F.max("around")).alias("mixed"))
                      .where("members > 1").select("bucket", "mixed"), "bucket-sizes")
    shared = written(found.join(buckets, "bucket"), "buckets")

    mixed = shared.where("mixed")
    refined = (mixed.groupBy("bucket", "around")
               .agg(F.count(F.lit(1)).alias("members"), F.min(F.struct("doc", "first")).alias("chosen")))
    told = mixed.join(refined, ["bucket", "around"])
    settled_starts = (shared.where("not mixed").select("doc", "first", "last")
                      .union(told.where("members > 1").select("doc", "first", "last")))

    # One member stands for all with the same surroundings; the others need no second look.
    asked = (told.where((F.col("members") == 1) | (F.col("chosen") == F.struct("doc", "first")))
             .groupBy("doc").agg(F.collect_list(F.struct("bucket", "first", "last", "at")).alias("asked")))
    runs = (texts.join(asked, "doc").mapInArrow(
        _start_rows(depths),
        f"doc {doc}, key long, base int, low int, high int, before binary, after binary").repartition("key"))
    # A run whose shared bytes occur once holds no repeat; in the others each start is told apart.
    place, before, after = F.col("place"), F.col("before"), F.col("after")
    rest = F.xxhash64(F.substring(before, F.length(before) - place + 1, place),
                      F.substring(after, F.lit(1), F.lit(depths.run - 1) - place))
    edges = (runs.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("members > 1")
             .select("doc", "key", "base", "before", "after", F.explode(F.sequence("low", "high")).alias("place"))
             .select("doc", "key", "base", "place", rest.alias("rest"))
             .withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("key", "place", "rest")))
             .where("members > 1")
             .groupBy("key", "doc", "base").agg(F.collect_list(F.col("base") - place).alias("starts"))
             .select("doc", F.explode(_ranges(F.col("starts"))).alias("range"))
             .select("doc", "range.first", "range.last"))
    return (settled_starts.union(edges).groupBy("doc")
            .agg(F.collect_list(F.struct("first", "last")).alias("spans")))


def _ranges(starts: Column) -> Column:
    """Neighbouring starts as (first, last) ranges."""
    @F.arrow_udf("array<struct<first int, last int>>")
    def of(lists: pa.Array) -> pa.Array:
        out = []
        for found in lists:
            start = np.sort(found.values.to_numpy())
            breaks = np.flatnonzero(np.diff(start) > 1)
            out.append([{"first": a, "last": b} for a, b in
                        zip(start[np.r_[0, breaks + 1]].tolist(), start[np.r_[breaks, len(start) - 1]].tolist())])
        return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))

    return of(starts)


def _cut(length: int, text: Column, spans: Column) -> Column:
    @F.arrow_udf(CUT)
    def of(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, ranges):
            data = text.as_py() or b""
            if not found.is_valid:
                rows.append((len(data), 0, 0, data))
                continue
            first = found.values.field("first").to_numpy()
            order = np.argsort(first, kind="stable")
            first = first[order]
            end = np.maximum.accumulate(found.values.field("last").to_numpy()[order].astype(np.int64) + length)
            new = np.r_[True, first[1:] > end[:-1]]
            starts, ends = first[new].tolist(), end[np.r_[new[1:], True]].tolist()
            kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
            rows.append((len(data), len(data) - len(kept), len(starts), kept))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            names=["n_bytes", "n_removed", "n_spans", "kept"])

    return of(text, spans)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    length: int = 400) -> DataFrame:
    """(row, cut) for every document.

    ``row`` is the input row with all its columns.  ``cut`` holds ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept``: the UTF-8 bytes of the text
    without any byte that a string of ``length`` bytes covers which also
    starts elsewhere, in this document or another.  All strings are judged on
    the input.  A cut may fall inside a character.  Null texts count as empty;
    shorter texts stay whole; equal rows are each other's repeats.
    """
    spans = repeated_starts(docs, id_column, text_column, length).withColumnRenamed("doc", "cut_doc")
    rows = docs.select(F.struct("*").alias("row"), _key(id_column, text_column).alias("doc"))
    joined = rows.join(spans, rows["doc"] == spans["cut_doc"], "left")
    text = F.col("row")[text_column].cast("binary")
    return joined.select("row", _cut(length, text, F.col("spans")).alias("cut"))


def readable(kept: Column) -> Column:
    """The kept bytes as text, without the halves of characters that a cut went through."""
    @F.arrow_udf("string")
    def of(values: pa.Array) -> pa.Array:
        return pa.array([(v.as_py() or b"").decode("utf-8", "ignore") for v in values], pa.string())

    return of(kept)
