"""Conversions between Arrow list arrays and NumPy, and indexing helpers for flattened lists."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(vectors).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row; the inverse of `to_matrix`."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened values."""
    return np.cumsum(lengths) - lengths


def list_element_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened value's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - list_offsets(lengths)[parent_indices],
    )


def run_start_indices(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start.nonzero()[0]


def index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based index within its run of equal values."""
    return list_element_indices(
        np.diff(np.r_[run_start_indices(sorted_values), len(sorted_values)])
    )[1]


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices, each exceeding `budget` by less than the cost of its last item."""
    boundaries = np.r_[run_start_indices(list_offsets(costs) // budget), len(costs)]
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to its indices, with both keys and indices in ascending order."""
    order = np.argsort(values, kind="stable")
    starts = run_start_indices(values[order])
    return dict(zip(values[order[starts]].tolist(), np.split(order, starts[1:])))


def search_sorted(sorted_values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Run `searchsorted` with the lookups in ascending order, which is much faster."""
    order = np.argsort(ids)
    indices = np.empty(len(ids), np.intp)
    indices[order] = sorted_values.searchsorted(ids[order])
    return indices
