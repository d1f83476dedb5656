"""Variable-length rows stored as flat NumPy values and offsets, matching Arrow's string and list layout."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0 and end at ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> RaggedArray:
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def from_texts(cls, texts: pa.Array) -> RaggedArray:
        """Wrap the bytes of an Arrow string or binary array without copying. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary())
        texts = texts.fill_null(b"") if texts.null_count else texts
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def totals(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values``, which must align with ``self.values``, by row. Empty rows yield 0."""
        totals = np.zeros(
            len(self), np.float64 if values.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = reducer.reduceat(
            values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        return RaggedArray.from_lengths(self.values[mask], self.totals(mask))

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray.from_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def between(self, start: int, stop: int) -> RaggedArray:
        """Return the rows in ``[start, stop)`` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def padded(self, pad_widths: np.ndarray | int, fill_value: int = 0) -> RaggedArray:
        """Right-pad each row with ``pad_widths`` copies of ``fill_value``."""
        values = np.insert(
            self.values, np.repeat(self.offsets[1:], pad_widths), fill_value
        )
        return RaggedArray.from_lengths(values, self.lengths + pad_widths)

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def batches(self, max_values: int) -> Iterator[RaggedArray]:
        """Yield batches of whole rows with at most ``max_values`` values. An oversized row gets its own batch."""
        start = 0
        while start < len(self):
            stop = max(
                start + 1,
                np.searchsorted(self.offsets, self.offsets[start] + max_values, "right")
                - 1,
            )
            yield self.between(start, stop)
            start = stop

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_binaries(self) -> pa.LargeBinaryArray:
        """Return each row's bytes as an Arrow binary value, without copying."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_value_counts(rows: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct values in ascending order, and their counts within that row."""
    sorted_rows = rows.with_values(rows.values.copy())
    for row in sorted_rows:
        row.sort()
    is_run_start = np.ones(len(rows.values) + 1, bool)
    is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_run_start[rows.offsets] = True
    return sorted_rows.where(is_run_start[:-1]), np.diff(np.flatnonzero(is_run_start))
