"""NumPy and Arrow helpers for code that runs on executors."""

import ctypes
import platform
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split the values into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: object = np.uint8
    ) -> "Ragged":
        """Build a ragged array by viewing a string or binary column's bytes as `dtype`."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        return gather_slices(
            self.values, starts, self.offsets[row_indices + 1] - starts
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row, given one integer weight per value."""
        return np.diff(
            np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])[self.offsets]
        )

    def to_binary(self) -> pa.Array:
        """Pack the rows as raw bytes, which Spark transfers without per-element processing."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Ragged:
    """Gather the slices with the given starts and lengths into a ragged array."""
    offsets = Ragged.of_lengths(values, lengths).offsets
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return Ragged(values[indices], offsets)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view with one `dtype` element starting at each byte offset."""
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=(1,))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def find_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each node's component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]


def batch_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive items into slices that exceed `limit` by at most their last item."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def release_memory() -> None:
    """Release freed memory to the OS.

    An idle worker would otherwise retain it, which counts against the executor's memory limit.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by a column's byte size to bound the size of arrays derived from them."""
    for batch in batches:
        for row_slice in batch_by_size(Ragged.of_binary(batch[column]).lengths):
            yield batch[row_slice]
        release_memory()
