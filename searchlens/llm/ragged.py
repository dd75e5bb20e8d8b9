"""Variable-length lists backed by two flat numpy arrays, for vectorised processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build the lists ``start, start + 1, ...`` with the given lengths."""
        offsets = lengths_to_offsets(lengths)
        return cls(
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
        )

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
    ) -> "Ragged":
        """View a string or binary column as lists of ``dtype`` values. Nulls become empty lists."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(array):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> "Ragged":
        """View a numeric list column as a ragged array. The column must not contain nulls."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().to_numpy()),
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        byte_offsets = pa.py_buffer(
            self.offsets.astype(np.int64) * self.values.itemsize
        )
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, byte_offsets, data_buffer]
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def look_up(self, table: np.ndarray) -> "Ragged":
        """Replace each value with ``table[value]``."""
        return Ragged(table[self.values], self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at the given indices."""
        return Ragged.ranges(self.offsets[indices], self.lengths[indices]).look_up(
            self.values
        )

    def expand(self, table: "Ragged") -> "Ragged":
        """Flat-map each list, replacing each value with the elements of ``table[value]``."""
        parts = table.take(self.values)
        return Ragged(parts.values, parts.offsets[self.offsets])

    def filter(self, mask: np.ndarray) -> "Ragged":
        """Keep the values where ``mask`` is true."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each list."""
        is_nonempty = self.lengths > 0
        totals = np.zeros(len(self), self.values.dtype)
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return totals

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = Ragged(self.values.copy(), self.offsets)
        for values in sorted_lists:
            values.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.offsets] = True
        return sorted_lists.filter(is_first[:-1])


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
    )
