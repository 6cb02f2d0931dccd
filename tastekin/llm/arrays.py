"""Ragged array helpers for Spark tasks. Arrays are flat ``values`` plus row start ``offsets``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike

#: Spark type of the column returned by :func:`pack_counts`.
PACKED_COUNTS_SCHEMA = "struct<small:binary,large:binary>"
_OVERFLOW_MARKER = 255


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_binary(values: np.ndarray, offsets: ArrayLike) -> pa.Array:
    """Encode rows as binary, which Spark copies in bulk, whereas arrays are copied per element."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column created by :func:`to_binary` into values and offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack_counts(counts: np.ndarray, offsets: ArrayLike) -> pa.StructArray:
    """Pack rows of counts into one byte per count, storing the few that overflow separately."""
    byte_values = np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8)
    byte_values[counts < 0] = _OVERFLOW_MARKER
    overflow_idx = np.flatnonzero(byte_values == _OVERFLOW_MARKER)
    fields = [
        to_binary(byte_values, offsets),
        to_binary(
            counts[overflow_idx].astype(np.int64),
            np.searchsorted(overflow_idx, offsets),
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["small", "large"])


def unpack_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack the counts of all rows into one flat array."""
    counts = from_binary(pc.struct_field(column, "small"), np.uint8)[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = from_binary(
        pc.struct_field(column, "large"), np.int64
    )[0]
    return counts


def slice_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into even slices, each at most one row over ``max_bytes``."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy() + 1)
    splits = np.linspace(0, offsets[-1], offsets[-1] // max_bytes + 2)
    return (
        slice(*bounds)
        for bounds in pairwise(np.unique(np.searchsorted(offsets, splits)).tolist())
    )


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort 64-bit hashes in ascending order and return them with their original indices.

    Indices are packed into the low bits before a direct sort, which is several times faster than
    an argsort or a hash table. Hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    indices = packed.view(np.int64)
    sorted_hashes = hashes.take(indices)
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return sorted_hashes, indices
    corrected_order = np.argsort(sorted_hashes, kind="stable")
    return sorted_hashes[corrected_order], indices[corrected_order]


def factorise(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode hashes, returning their codes and the sorted distinct values."""
    sorted_hashes, indices = sort_hashes(hashes)
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    codes = np.empty(len(hashes), np.int32)
    codes[indices] = np.cumsum(is_new, dtype=np.int32) - 1
    return codes, sorted_hashes[is_new]
