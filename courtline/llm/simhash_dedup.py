"""Near-duplicate documents by SimHash fingerprints and a pigeonring search.

A fingerprint bit is set if more than half of a document's shingle hashes have
it set.  Two fingerprints are linked if they differ in few bits.  The search
cuts the 64 bits into a ring of segments, one more than the allowed distance.
Going round the ring, two close fingerprints must have a segment from which
every chain of consecutive segments stays within its share of the distance:
no difference in the first segment, at most one bit in the first two, and so
on.  The first two segments are the join key, so the number of candidates
follows the number of links; the longer chains prune them before the distance
of the whole fingerprints counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components, forest_batch
from courtline.llm.shared import settled

BITS = 64
HASH_SEED = 42
# Upper-case ASCII letters map to lower case, all other bytes to themselves.
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHINGLES_AT_ONCE = 1 << 16
# Fingerprints that are compared with another such block at once.
BLOCK = 1024


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint as an unsigned integer; a text without words gives zero."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        end = min(n, start + SHINGLES_AT_ONCE)
        shingles = map(b" ".join, (words[i:i + shingle_words] for i in range(start, end)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", end - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a text column, as a bigint with the same 64 bits."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _ring(max_distance: int) -> list[list[int]]:
    """The bit positions of each segment."""
    return [part.tolist() for part in np.array_split(np.arange(BITS), max_distance + 1)]


def _mask(bits: list[int]) -> int:
    return _signed(sum(1 << b for b in bits))


def close_pairs(a: np.ndarray, b: np.ndarray, start: np.ndarray, max_distance: int) -> np.ndarray:
    """Which pairs of fingerprints are close, judged from the segment ``start`` of each pair.

    Every chain of segments from ``start`` must stay within its share of the
    distance.  The last chain is the whole ring, which makes it the full check.
    """
    ring, left = _ring(max_distance), np.arange(len(a))
    difference = a ^ b
    for length in range(1, len(ring) + 1):
        chains = [_mask([bit for k in range(length) for bit in ring[(s + k) % len(ring)]]) for s in range(len(ring))]
        share = length * max_distance // len(ring)
        within = np.bitwise_count((difference[left] & np.array(chains)[start[left]]).view(np.uint64)) <= share
        left = left[within]
    return left


def _verified(max_distance: int) -> Callable:
    """Links between the fingerprints of two blocks, as a forest: a dense group leaves one link for each member."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = batch.column("start").to_numpy()
            a, b = (batch.column(c) for c in ("a", "b"))
            first_a, first_b = (c.offsets.to_numpy() for c in (a, b))
            a, b = (c.values.to_numpy() for c in (a, b))
            width = np.diff(first_b)
            pairs = np.r_[0, np.cumsum(np.diff(first_a).astype(np.int64) * width)]
            row = 0
            while row < len(start):
                end = max(row + 1, int(np.searchsorted(pairs, pairs[row] + BLOCK ** 2, "right")) - 1)
                of = np.repeat(np.arange(row, end), np.diff(pairs[row:end + 1]))
                at = np.arange(pairs[row], pairs[end]) - pairs[of]
                left, right = a[first_a[of] + at // width[of]], b[first_b[of] + at % width[of]]
                found = close_pairs(left, right, start[of], max_distance)
                yield forest_batch(left[found], right[found])
                row = end
    return run


def close_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (node, root) that connect all ``fingerprint`` values which differ in at most ``max_distance`` bits.

    Fingerprints with one join key travel in blocks of bounded size, and blocks
    are compared with each other.  So a large group of close fingerprints
    spreads over many tasks and is never written out pair by pair.
    """
    ring = _ring(max_distance)
    share = 2 * max_distance // len(ring)
    keys, flips = [], []
    for start in range(len(ring)):
        second = ring[(start + 1) % len(ring)] if len(ring) > 1 else []
        mask = F.lit(_mask(ring[start] + second))
        keys.append(F.struct(F.lit(start).alias("start"), F.col("fingerprint").bitwiseAND(mask).alias("key")))
        flips.append(F.array(*(F.lit(_mask(list(bits))) for k in range(share + 1) for bits in combinations(second, k))))
    # Neighbours in this order share a key; a key with many fingerprints lies in several partitions.
    order = ["start", "key", "fingerprint"]
    placed = (fingerprints.select("fingerprint", F.inline(F.array(*keys)))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("block", F.floor(F.monotonically_increasing_id() / BLOCK)))
    blocks = settled(placed.groupBy("start", "key", "block").agg(F.collect_list("fingerprint").alias("members")))
    visits = (blocks.select("start", F.col("key").alias("own_key"), F.col("block").alias("a_block"), F.col("members").alias("a"),
                            F.explode(F.get(F.array(*flips), F.col("start"))).alias("flip"))
              .withColumn("key", F.col("own_key").bitwiseXOR(F.col("flip")))
              .where("key >= own_key"))
    pairs = (visits.join(blocks.withColumnRenamed("members", "b"), ["start", "key"])
             .where("key > own_key or a_block < block or (a_block = block and size(a) > 1)"))
    return (pairs.repartition("start", "own_key", "key", "a_block", "block").select("start", "a", "b")
            .mapInArrow(_verified(max_distance), "node long, root long"))


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle_words: int, max_distance: int) -> DataFrame:
    """(document, fingerprint, chosen): each document and the one that stands for its group."""
    # The checksum tells documents apart whose ids are null or repeated; a null id is chosen last.
    document = F.struct(F.col(id_column).isNull().alias("nameless"), F.col(id_column).alias("id"),
                        F.xxhash64(text_column).alias("copy"))
    own = settled(docs.select(document.alias("document"),
                              fingerprint(F.col(text_column), shingle_words).alias("fingerprint")))
    distinct = settled(own.groupBy("fingerprint").agg(F.min("document").alias("first")))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), max_distance))
    # Components are named by their smallest fingerprint first, then by their smallest document.
    named = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("chosen"))
    return own.join(named.join(smallest, "component").select("fingerprint", "chosen"), "fingerprint")


def near_duplicate_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  Documents with equal fingerprints are linked.  Null, empty
    and blank texts have fingerprint zero and are linked like any other.
    Repeated ids keep their rows.  Other columns of the input are ignored; an
    empty table gives an empty table.
    """
    found = _grouped(docs, id_column, text_column, shingle_words, max_distance)
    return found.select(F.col("document.id").alias(id_column), "fingerprint", F.col("chosen.id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents with all their columns, but only one of each group: the one with the smallest id.

    Rows that repeat both id and text count as one document.
    """
    found = _grouped(docs, id_column, text_column, shingle_words, max_distance)
    kept = found.where("document = chosen").select("document.id", "document.copy").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("copy"))
    same = rows["id"].eqNullSafe(kept["id"]) & (rows["copy"] == kept["copy"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "copy"]).select("row.*")


def hex_fingerprint(value: Column) -> Column:
    """Sixteen lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
