"""Extract words as Arrow arrays, for operators that need exact rather than hashed comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from earshot.llm.words import sizes_to_offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``data``, split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_runs(
    data: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and bytes of each run selected by ``mask``, split at row ``offsets``."""
    is_continuation = np.zeros(len(data) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=is_continuation[1:-1])
    is_continuation[offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    lengths = np.flatnonzero(mask & ~is_continuation[1:]) + 1 - starts
    runs_per_row = np.diff(np.searchsorted(starts, offsets))
    rows = np.repeat(np.arange(len(runs_per_row)), runs_per_row)
    return rows, to_binary_array(data[mask], sizes_to_offsets(lengths))
