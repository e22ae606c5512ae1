"""NumPy utilities used within a task: ragged arrays and stateless pseudorandom hashing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the bijective SplitMix64 mixing function."""
    keys = keys + GOLDEN_GAMMA
    keys ^= keys >> 30
    keys *= _MIX_FIRST
    keys ^= keys >> 27
    keys *= _MIX_SECOND
    keys ^= keys >> 31
    return keys


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build one row of bytes per string or binary value. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.empty(0, np.uint8), lengths_to_offsets([]))
        _, offset_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def expand(self, lookup_table: RaggedArray) -> RaggedArray:
        """Replace each value with the entire row at that index in `lookup_table`."""
        gathered = lookup_table.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_boundary = np.ones(len(values) + 1, bool)
        np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(
            values[boundaries[:-1]], np.searchsorted(boundaries, self.offsets)
        ), np.diff(boundaries)

    def reduce(self, ufunc: np.ufunc, fill_value: object) -> np.ndarray:
        """Reduce each row with `ufunc`, using `fill_value` for empty rows."""
        nonempty_rows = np.flatnonzero(self.lengths)
        result = np.full(len(self), fill_value, self.values.dtype)
        result[nonempty_rows] = ufunc.reduceat(self.values, self.offsets[nonempty_rows])
        return result

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each row as the raw bytes of its values."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data_buffer]
        )
