"""Ragged arrays: variable-length rows in one flat NumPy array, used to process batches in tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> "Ragged":
        """Split ``values`` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray], dtype: type) -> "Ragged":
        """Concatenate separate rows into a ragged array."""
        return cls.from_sizes(
            np.concatenate([np.empty(0, dtype), *rows]), list(map(len, rows))
        )

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "Ragged":
        """Convert Arrow strings to rows of bytes, or Arrow lists to rows of items.

        Null rows become empty, and null list items are dropped.
        """
        if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
            items = column.flatten()
            sizes = column.value_lengths().fill_null(0).to_numpy()
            if items.null_count:
                sizes = cls.from_sizes(np.asarray(items.is_valid()), sizes).sums()
            return cls.from_sizes(items.drop_null().to_numpy(), sizes)
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return self.bounds[1:] - self.bounds[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self) -> np.ndarray:
        """Sum each row of integers or booleans."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.values)])[self.bounds]
        return prefix_sums[1:] - prefix_sums[:-1]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return Ragged.from_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def padded(self, width: int, fill_value: int) -> np.ndarray:
        """Return a dense matrix with each row truncated or padded to ``width``."""
        sizes = np.minimum(self.sizes, width)
        matrix = np.full((len(self), width), fill_value, self.values.dtype)
        matrix[np.arange(width) < sizes[:, None]] = self.values[
            concat_ranges(self.bounds[:-1], sizes)
        ]
        return matrix

    def slices(self, max_values: int) -> Iterator["Ragged"]:
        """Yield slices of whole rows with up to ``max_values`` values; a longer row is its own slice."""
        start_row = 0
        while start_row < len(self):
            offset = self.bounds[start_row]
            stop_row = max(
                start_row + 1,
                np.searchsorted(self.bounds, offset + max_values, "right") - 1,
            )
            bounds = self.bounds[start_row : stop_row + 1]
            yield Ragged(self.values[offset : bounds[-1]], bounds - offset)
            start_row = stop_row

    def to_lists(self) -> pa.Array:
        """Convert to Arrow lists, reinterpreting uint64 as int64 since Spark has no unsigned types."""
        signed = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return to_list_array(self.bounds, signed)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> list[str]:
        """Decode each row as UTF-8, replacing malformed sequences with U+FFFD."""
        return [str(row, "utf-8", "replace") for row in self]


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values that begin at ``starts[i]`` and advance by ``step``."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets * step, counts) + np.arange(counts.sum()) * step


def to_list_array(bounds: np.ndarray, items) -> pa.Array:
    """Build an Arrow list array from row offsets and flat items."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def to_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
