"""Ragged arrays as flat NumPy arrays with offsets, and vectorized conversion to and from Arrow."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

TOKEN_ID_DTYPE = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal ``columns``."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_group_start)


def assign_group_ids(*columns: np.ndarray) -> np.ndarray:
    """Return a zero-based group ID per row, grouping consecutive rows with equal ``columns``."""
    group_ids = np.zeros(len(columns[0]), np.int64)
    group_ids[find_group_starts(*columns)[1:]] = 1
    return group_ids.cumsum(out=group_ids)


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any ``[start, end)`` span."""
    depth = np.bincount(starts, minlength=size + 1)
    np.subtract.at(depth, ends, 1)
    return depth.cumsum(out=depth)[:-1] > 0


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array at ``offsets``, given in elements, not bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def unpack_integers(
    data: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Read a little-endian integer of 0 to 8 bytes at each of ``starts``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_view[starts] & _LOW_BYTE_MASKS[widths]
