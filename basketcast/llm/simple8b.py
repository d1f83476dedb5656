"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how many equal-width values are packed into the remaining 60. Ids are encoded in
blocks and no word crosses a block boundary, so blocks can be packed in lockstep and unpacked independently.

A single large id would widen every slot in its word. To avoid this, a slot stores either ``id + 1`` or the escape
code 0, and each block's escaped ids are packed separately as ``id - ESCAPE_THRESHOLD``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from basketcast.llm.ragged import RaggedArray, lengths_to_offsets

BLOCK_IDS = 1024
# Ids at or above this threshold do not fit in a 15-bit slot (four slots per word).
ESCAPE_THRESHOLD = (1 << 15) - 1

# Values per word and bits per value for each selector. Zero-width selectors encode runs of 1s.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SELECTOR_SHIFT = np.uint64(60)
# Entry n is the densest selector that packs at most n values.
_SELECTOR_BY_COUNT = np.searchsorted(-COUNTS, -np.arange(COUNTS[0] + 1)).astype(
    np.uint8
)


@dataclass(frozen=True)
class PackedIds:
    """Token ids packed into 64-bit words. Both fields have one row per block, so offsets mark block boundaries."""

    slots: RaggedArray
    escapes: RaggedArray

    @classmethod
    def encode(cls, ids: np.ndarray) -> PackedIds:
        """Encode unsigned 32-bit ids."""
        bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
        escape_idx = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
        slots = ids + np.uint32(1)
        slots[escape_idx] = 0
        escapes = RaggedArray(
            ids[escape_idx] - np.uint32(ESCAPE_THRESHOLD),
            np.searchsorted(escape_idx, bounds),
        )
        return cls(pack(RaggedArray(slots, bounds)), pack(escapes))

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``, unpacking only the blocks that contain them."""
        block_range = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        slots = unpack(self.slots.between(*block_range).values)
        ids = slots - np.uint32(1)
        ids[slots == 0] = unpack(self.escapes.between(*block_range).values) + np.uint32(
            ESCAPE_THRESHOLD
        )
        return ids[start % BLOCK_IDS :][: stop - start]


def pack(rows: RaggedArray) -> RaggedArray:
    """Pack each row of 32-bit values into words, greedily fitting as many values as possible into each word."""
    selectors = _choose_selectors(rows.values)
    is_word_start = np.zeros(len(rows.values), bool)
    cursors = rows.offsets[:-1]
    ends = rows.offsets[1:]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        word_selectors = np.maximum(
            selectors[cursors],
            _SELECTOR_BY_COUNT[np.minimum(ends - cursors, COUNTS[0])],
        )
        selectors[cursors], is_word_start[cursors] = word_selectors, True
        cursors = cursors + COUNTS[word_selectors]

    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector, word_idx in _group_by_selector(selectors):
        word_starts = starts[word_idx]
        bits = words[word_idx]
        for slot in range(COUNTS[selector]):
            bits |= rows.values[slot:].take(word_starts).astype(np.uint64) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[word_idx] = bits
    return RaggedArray(words, np.searchsorted(starts, rows.offsets))


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack words into their values, vectorising over all words that share a selector."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS.take(selectors))
    values = np.ones(offsets[-1], np.uint32)
    for selector, word_idx in _group_by_selector(selectors):
        word_starts = offsets[word_idx]
        bits = words[word_idx]
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for slot in range(COUNTS[selector]):
            values[slot:][word_starts] = (
                bits >> np.uint64(slot * WIDTHS[selector]) & mask
            ).astype(np.uint32)
    return values


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping unused and zero-width selectors."""
    used_selectors = np.flatnonzero(
        (np.bincount(selectors, minlength=len(COUNTS)) > 0) & (WIDTHS > 0)
    )
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in used_selectors.tolist()
    ]


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        fits = values < (1 << width) if width else values == 1
        window_size = 1
        while window_size < count:
            step = min(window_size, count - window_size)
            fits = fits[:-step] & fits[step:]
            window_size = window_size + step
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
