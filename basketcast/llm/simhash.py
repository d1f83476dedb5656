"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing" (2012).
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np

from basketcast.llm.ragged import RaggedArray

N_BLOCKS = 4
# Sized so that a chunk's cumulative votes fit in the CPU cache.
HASHES_PER_CHUNK = 2048

_BLOCK_VALUES = np.arange(1 << 16, dtype=np.uint16)
_SIGNS = (
    2
    * np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    - 1
)
# Lookup table of each byte value's eight per-bit votes (+1 or -1), packed into int64s as 16- or 32-bit counters.
_VOTES = {
    bits: (_SIGNS.reshape(256, -1, 64 // bits) << np.arange(0, 64, bits)).sum(axis=2)
    for bits in (16, 32)
}


class CumulativeVotes:
    """Prefix sums of weighted per-bit votes over a hash sequence, so any window's fingerprint takes one comparison.

    Counters start at the midpoint of their range and are wide enough never to overflow or underflow, so several can
    be summed as one packed integer.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        bits = 16 if weights.sum() < 1 << 15 else 32
        self._before = np.empty((len(hashes) + 1, 64), f"u{bits // 8}")
        self._before[0] = 1 << (bits - 1)
        packed = self._before.view(np.int64)
        np.multiply(
            _VOTES[bits].take(hashes.view(np.uint8), axis=0).reshape(-1, bits),
            weights[:, None],
            packed[1:],
        )
        np.cumsum(packed, axis=0, out=packed)

    def fingerprints(self, width: int) -> np.ndarray:
        """Return the fingerprint of every window of ``width`` hashes, setting each bit by weighted majority vote."""
        return np.packbits(
            (self._before[width:] > self._before[:-width]).ravel(), bitorder="little"
        ).view(np.uint64)


def sliding_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, widths: Collection[int]
) -> dict[int, np.ndarray]:
    """Compute sliding-window fingerprints for each width, reusing the cumulative votes across widths."""
    fingerprints = {
        width: np.empty(max(len(hashes) - width + 1, 0), np.uint64) for width in widths
    }
    max_width = max(widths, default=0)
    step = max(HASHES_PER_CHUNK, 2 * max_width)
    for start in range(0, len(hashes), step):
        chunk = slice(start, start + step + max_width)
        votes = CumulativeVotes(hashes[chunk], weights[chunk])
        for width in widths:
            fingerprints[width][start : start + step] = votes.fingerprints(width)[:step]
    return fingerprints


class HammingIndex:
    """Finds every indexed fingerprint within ``radius`` bits of a query.

    By the pigeonhole principle, a matching pair differs by at most ``radius // 4`` bits in at least one of its four
    16-bit blocks. Each block has a table that indexes a fingerprint under every key within that distance, so a query
    needs four lookups.

    Most queries are pruned early because their per-block minimum distances already sum to more than the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = _BLOCK_VALUES[
            np.bitwise_count(_BLOCK_VALUES) <= radius // N_BLOCKS
        ]
        self._nearest = [
            _min_hamming_distances(block) for block in _split_into_blocks(fingerprints)
        ]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                RaggedArray.from_lengths(
                    entries, np.bincount(keys, minlength=len(_BLOCK_VALUES))
                )
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all distinct pairs within the radius."""
        distances = [
            nearest.take(block)
            for nearest, block in zip(self._nearest, _split_into_blocks(queries))
        ]
        unpruned_indices = np.flatnonzero(sum(distances) <= self._radius)
        pairs = []
        for block, distance, table in zip(
            _split_into_blocks(queries), distances, self._tables
        ):
            hit_indices = unpruned_indices[
                distance[unpruned_indices] <= self._radius // N_BLOCKS
            ]
            candidates = table.take(block[hit_indices])
            query_indices = np.repeat(hit_indices, candidates.lengths)
            is_match = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidates.values]
                )
                <= self._radius
            )
            pairs.append(
                query_indices[is_match] * len(self._fingerprints)
                + candidates.values[is_match]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T


def _min_hamming_distances(blocks: np.ndarray) -> np.ndarray:
    """Compute the minimum Hamming distance from every 16-bit value to any of ``blocks``, in one pass per bit."""
    distances = np.full(len(_BLOCK_VALUES), 16, np.uint8)
    distances[blocks] = 0
    for bit in range(16):
        distances = np.minimum(distances, distances[_BLOCK_VALUES ^ (1 << bit)] + 1)
    return distances
