"""Vectorised packing and unpacking of numeric arrays as Arrow binary values."""

import numpy as np
import pyarrow as pa


def run_bounds(labels: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal, non-negative ``labels``, plus the end offset."""
    return np.flatnonzero(np.diff(labels, prepend=-1, append=-2))


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``bounds`` into one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_binary(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack binary ``values`` into one flat array of ``dtype``, skipping nulls."""
    values = values.drop_null().cast(pa.large_binary())
    if not len(values):
        return np.empty(0, dtype)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:end], dtype)
