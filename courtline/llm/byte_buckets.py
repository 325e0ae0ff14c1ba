"""Bucket identifiers of substrings, refined from the identifiers at later offsets.

A bucket holds the text positions that start with the same string of some
depth.  The identifier of a bucket of depth ``2d`` is made from two identifiers
of depth ``d``: the one at the position and the one ``d`` bytes later, so each
refinement reuses the previous one and a depth of 256 takes eight steps.
Identifiers depend on the bytes alone, so equal strings share a bucket in
every task without any exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MASK = (1 << 64) - 1
LEFT, RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
SHIFT = np.uint64(31)
BYTE_IDS = np.random.default_rng(20240607).integers(0, MASK, 256, dtype=np.uint64, endpoint=True)


def refine(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of the buckets told apart by two earlier identifiers each."""
    ids = first * LEFT
    ids += later * RIGHT
    ids ^= ids >> SHIFT
    ids *= LEFT
    ids ^= ids >> SHIFT
    return ids


@dataclass(frozen=True)
class Depths:
    """Depths for repeats of ``length`` bytes: initial buckets, largest doubling, anchor window."""

    length: int

    @property
    def gram(self) -> int:
        """Depth of the initial buckets: a power of two of at most a quarter of the length."""
        return 1 << max(0, (self.length // 4).bit_length() - 1)

    @property
    def whole(self) -> int:
        """The largest power of two within the length."""
        return 1 << (self.length.bit_length() - 1)

    @property
    def window(self) -> int:
        """Number of initial buckets that start and end inside one string of the full length."""
        return self.length - self.gram + 1

    @property
    def run(self) -> int:
        """Number of neighbouring starts that travel together; what their strings share has the largest depth."""
        return min(32, self.length - self.whole + 1)


def refined_ids(data: np.ndarray, depths: Depths) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers at depth ``gram`` and at depth ``whole`` for every position that has them."""
    ids, depth, gram_ids = BYTE_IDS[data], 1, None
    while True:
        if depth == depths.gram:
            gram_ids = ids
        if depth == depths.whole:
            return gram_ids, ids
        ids = refine(ids[:-depth], ids[depth:])
        depth *= 2


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Minimum of every run of ``window`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // window) * window, MASK, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - window + 1], ahead[window - 1: n])


# Texts are worked through in pieces of so many positions, which bounds the memory of a very long one.
PIECE = 1 << 20
PLACE_BITS = np.uint64(21)


@dataclass(frozen=True)
class Anchors:
    """Parallel arrays, one element per anchor.

    ``at`` is its position, ``first`` to ``last`` are the starts of the
    full-length strings that choose it, ``bucket`` is its initial bucket and
    ``around`` tells apart the bytes that those strings cover together.
    """

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    bucket: np.ndarray
    around: np.ndarray


def anchors(data: np.ndarray, depths: Depths) -> Anchors:
    """Choose, for every full-length string of a piece, the place in it with the smallest initial bucket.

    The choice depends on the string alone, so equal strings choose the same
    place in themselves.  Neighbouring strings mostly share an anchor, which
    leaves about two anchors per window length.
    """
    gram_ids, whole_ids = refined_ids(data, depths)
    ranked = (gram_ids >> PLACE_BITS << PLACE_BITS) | np.arange(len(gram_ids), dtype=np.uint64)
    chosen = window_minima(ranked, depths.window) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:] - 1, len(chosen) - 1]
    at = chosen[first].astype(np.int64)
    around = refine((at - first).astype(np.uint64), (last - first).astype(np.uint64))
    end = last + depths.length - depths.whole
    for k in range(-(-(depths.length + depths.window) // depths.whole)):
        around = refine(around, whole_ids[np.minimum(first + k * depths.whole, end)])
    return Anchors(at, first, last, gram_ids[at], around)


def pieces(data: np.ndarray, depths: Depths) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping pieces with their offsets; every full-length string starts in exactly one."""
    for start in range(0, len(data) - depths.length + 1, PIECE):
        yield start, data[start: start + PIECE + depths.length - 1]
