"""Helpers for accessing variable-length Arrow arrays as a flat values buffer plus offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Token ids are passed between operators as binary values holding packed integers of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")


def get_offsets(array: pa.Array) -> np.ndarray:
    """Return zero-based offsets of a string, binary or list array, ending with the total length."""
    offsets = _offsets(array)
    return offsets - offsets[0]


def get_values_and_offsets(
    array: pa.Array, dtype: np.dtype = np.dtype("u1")
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of a string or binary array that has no nulls."""
    offsets = _offsets(array)
    values = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ]
    return values.view(dtype), (offsets - offsets[0]) // dtype.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``values`` at ``offsets``, without copying the values."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices with up to ``size`` bytes or elements of ``column``, plus at most one row."""
    for batch in batches:
        if batch.num_rows:
            split_points = (
                np.flatnonzero(np.diff(get_offsets(batch[column])[:-1] // size)) + 1
            )
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


def _offsets(array: pa.Array) -> np.ndarray:
    if len(array) == 0:
        return np.zeros(1, np.int32)
    offset_dtype = (
        np.int64 if array.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        array.buffers()[1], offset_dtype, array.offset + len(array) + 1
    )
    return offsets[array.offset :]
