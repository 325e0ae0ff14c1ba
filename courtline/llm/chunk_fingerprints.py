"""Document fingerprints from content-defined chunks.

A gear hash rolls over the bytes of a text and sets a boundary where its upper
bits are zero.  Normalised chunking asks for more zero bits before the usual
chunk size and fewer after it, which keeps sizes close together.  Boundaries
depend on nearby bytes only, so an insertion changes the chunks around it and
leaves the others.  The fingerprint is the set of chunk digests with their
lengths; the share of bytes in common chunks measures how much of a text is
contained in another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST, USUAL, MOST = 8, 16, 96
# Zero bits asked for before and after the usual size.
HARD_BITS, EASY_BITS = 5, 4
GEAR = np.random.default_rng(20240611).integers(0, 1 << 32, 256, dtype=np.uint32)
# Eight hexadecimal digits of the digest and two of the length.
ENTRY = 10


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte; it holds the last 32 bytes."""
    hashes = GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        hashes[reach:] += hashes[:-reach] << np.uint32(reach)
    return hashes


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of a text end."""
    hashes = gear_hashes(data)
    easy = np.flatnonzero(hashes < np.uint32(1 << (32 - EASY_BITS)))
    hard = (hashes[easy] < np.uint32(1 << (32 - HARD_BITS))).tolist()
    ends, start, size = [], 0, len(data)
    for end, is_hard in zip((easy + 1).tolist(), hard):
        while end - start > MOST:
            start += MOST
            ends.append(start)
        length = end - start
        if length >= USUAL or (is_hard and length >= LEAST):
            ends.append(end)
            start = end
    while size - start > MOST:
        start += MOST
        ends.append(start)
    if start < size:
        ends.append(size)
    return ends


def chunk_set(text: str | None) -> dict[int, int]:
    """Length of each distinct chunk by digest."""
    data = (text or "").encode("utf-8", "surrogatepass")
    ends = chunk_ends(np.frombuffer(data, np.uint8)) if data else []
    return {xxhash.xxh32_intdigest(data[a:b]): b - a for a, b in zip([0, *ends], ends)}


def _entries(fingerprint: str) -> dict[str, int]:
    return {fingerprint[i:i + ENTRY]: int(fingerprint[i + ENTRY - 2:i + ENTRY], 16)
            for i in range(0, len(fingerprint), ENTRY)}


def contained(fingerprint: str, other: str) -> float:
    """Share of the first text's chunk bytes that the other text holds as well."""
    if fingerprint == other:
        return 1.0
    own, others = _entries(fingerprint), _entries(other)
    whole = sum(own.values())
    return sum(own[c] for c in own.keys() & others.keys()) / whole if whole else 0.0


def fingerprint(text: Column) -> Column:
    """The distinct chunks of a text as one string, in the order of their digests.

    Each chunk takes eight hexadecimal digits of its digest and two of its
    length.  Equal texts have equal fingerprints; null and empty texts have an
    empty one.
    """
    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            chunks = chunk_set(text.as_py())
            rows.append("".join([f"{digest:08x}{chunks[digest]:02x}" for digest in sorted(chunks)]))
        return pa.array(rows, pa.string())

    return of(text)


def containment(own: Column, other: Column) -> Column:
    """How much of the text behind the first fingerprint lies in the second one's, from 0 to 1.

    Two empty texts are alike; an empty text and another one are not.
    """
    @F.arrow_udf("double")
    def of(owns: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([contained(a.as_py() or "", b.as_py() or "") for a, b in zip(owns, others)], pa.float64())

    return of(own, other)
