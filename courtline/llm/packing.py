"""Packing of documents into token sequences of one length with little padding.

Documents longer than a sequence are cut into full sequences and a last piece.
The lengths of the last pieces form a histogram, and a cutting-stock plan says
which lengths share a sequence.  Lengths are planned in steps of a few tokens;
short pieces of one length first form bundles that fill whole steps, so they
waste nothing.  The plan depends on the histogram alone, so its size does not
grow with the corpus; pieces find their place by their rank among the pieces of
their length.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.cutting_stock import cut
from courtline.llm.shared import written

# The text pieces that a byte-level vocabulary merges within.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Lengths are planned in steps of so many tokens.
STEP = 8
RANKED_TOGETHER = 250_000
BLANKS = re.compile(r"\s+")
# The fast encoder cannot split texts with longer runs of blanks.
BLANKS_AT_ONCE = 100_000
PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def byte_level_encoding(vocabulary: str) -> tiktoken.Encoding:
    """A fast encoder for the text of a ``tokenizers`` byte-level BPE file.

    Such files write bytes as printable characters: visible Latin-1 characters
    stand for themselves and the others for the characters from U+0100 on.
    """
    saved = json.loads(vocabulary)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in saved["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Token ids of a text, with special tokens written in it read as such."""
    fast, exact = byte_level_encoding(vocabulary), None

    def ids(text: str) -> list[int]:
        nonlocal exact
        if len(text) <= BLANKS_AT_ONCE or all(m.end() - m.start() <= BLANKS_AT_ONCE for m in BLANKS.finditer(text)):
            return fast.encode(text, allowed_special="all")
        exact = exact or tokenizers.Tokenizer.from_str(vocabulary)
        return exact.encode(text, add_special_tokens=False).ids

    return ids


def _pieces(vocabulary: str, room: int, end_id: int, keep_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in batches:
            row, found, kept = [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), room):
                    piece = ids[start:start + room]
                    row.append(i)
                    found.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    if keep_ids:
                        kept.append(piece.astype(np.int32))
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 4
            names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
            arrays = [batch.column("id").take(pa.array(row, pa.int64())), *columns]
            if keep_ids:
                names, arrays = [*names, "ids"], [*arrays, pa.array(kept, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    return run


def _bundle(length: int, room: int) -> int:
    """How many pieces of one length are planned as one, so that they fill whole steps."""
    pieces = STEP // math.gcd(length, STEP)
    return pieces if pieces * length <= room // STEP * STEP else 1


def _sequences(counts: dict[int, int], room: int) -> dict[int, np.ndarray]:
    """Where the pieces of each length go, as runs of ranks.

    A run is (first rank, pieces in a bundle, first sequence, bundles per
    sequence, bundles that the first sequence already has).
    """
    parts = []
    for length, count in sorted(counts.items()):
        together = _bundle(length, room)
        whole = count // together * together
        parts += [(length, 0, together, whole // together), (length, whole, 1, count - whole)]
    parts = [(-(-length * together // STEP), length, first, together, n) for length, first, together, n in parts if n]
    demand = np.zeros(-(-room // STEP), int)
    for size, *_, n in parts:
        demand[size - 1] += n
    patterns, times = cut(demand, len(demand))
    first_sequence = np.r_[0, np.cumsum(times)[:-1]]
    places = {length: [] for length in counts}
    for size in {p[0] for p in parts}:
        using = np.flatnonzero(patterns[:, size - 1])
        each = patterns[using, size - 1]
        starts = np.r_[0, np.cumsum(each * times[using])]
        taken = 0
        for _, length, first, together, n in (p for p in parts if p[0] == size):
            # The bundles of this length continue where those of the length before ended.
            pattern = int(np.searchsorted(starts, taken, "right")) - 1
            end = taken + n
            while taken < end:
                within = taken - starts[pattern]
                sequence, used = first_sequence[using[pattern]] + within // each[pattern], within % each[pattern]
                places[length].append((first, together, sequence, each[pattern], used))
                first += together * int(min(end, starts[pattern + 1]) - taken)
                taken, pattern = min(end, starts[pattern + 1]), pattern + 1
    return {length: np.array(sorted(runs), np.int64) for length, runs in places.items()}


def _sequence(places: dict[int, np.ndarray], length: Column, rank: Column) -> Column:
    @F.arrow_udf("long")
    def of(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        out = np.zeros(len(length), np.int64)
        for n in np.unique(length).tolist():
            mine = length == n
            runs = places[n]
            first, together, sequence, each, used = runs[np.searchsorted(runs[:, 0], rank[mine], "right") - 1].T
            out[mine] = sequence + ((rank[mine] - first) // together + used) // each
        return pa.array(out)

    return of(length, rank)


def packed(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text",
           room: int = 2048, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its sequence and its place there.

    A document is the token ids of its text and ``end_id``; null texts count as
    empty.  Columns: the id, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset``; with ``keep_ids`` also
    ``ids``.  Pieces fill a sequence from offset 0 without gaps, up to ``room``.
    ``vocabulary_file`` is a byte-level BPE file of the ``tokenizers`` library.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {PIECE}" + ", ids array<int>" * keep_ids
    pieces = written(texts.mapInArrow(_pieces(vocabulary, room, end_id, keep_ids), schema), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}

    # Ranks count within blocks of bounded size, so a very common length is ranked by many tasks.
    blocks = 1 + sum(counts.values()) // RANKED_TOGETHER
    order = ["id", "start", "ids_crc32"]
    spread = pieces.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (spread.groupBy("length", "block").count()
               .select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "block").orderBy(*order)
    ranked = (spread.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["length", "block"])
              .withColumn("rank", F.col("before") + F.col("place")))
    placed = ranked.withColumn("sequence_id", _sequence(_sequences(counts, room), F.col("length"), F.col("rank")))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"), *["ids"] * keep_ids)
