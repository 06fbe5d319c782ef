"""Ragged array helpers: variable-length lists stored as a flat array plus list sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def offsets(sizes) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) for each start and size."""
    bounds = offsets(sizes)
    indices = np.repeat(starts - bounds[:-1], sizes)
    indices += np.arange(bounds[-1])
    return indices


def as_bytes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Convert each list to a `bytes` object, so selected lists can be joined as whole chunks."""
    data = values.tobytes()
    byte_offsets = (offsets(sizes) * values.itemsize).tolist()
    return np.fromiter(
        (data[start:end] for start, end in pairwise(byte_offsets)), object, len(sizes)
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def to_list_column(values, sizes) -> pa.ListArray:
    """Build an Arrow list column from flat values and list sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def one_list(values) -> pa.ListArray:
    """Wrap the values in a single-row Arrow list column."""
    return to_list_column(values, [len(values)])
