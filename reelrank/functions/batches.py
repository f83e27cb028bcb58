"""Helpers for grouping and resizing streams of Arrow record batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa

from reelrank.functions.arrays import run_start_indices

Batches = Iterator[pa.RecordBatch]


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Batches]]:
    """Lazily group batches by a sorted integer column, yielding (key value, batches) pairs."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [*run_start_indices(batch[key].to_numpy()), len(batch)]
        )
    )
    return groupby(runs, lambda run: run[key][0].as_py())


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_rows: int) -> Batches:
    """Combine batches so that all but the last have at least `min_rows` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def estimate_max_rows(batch: pa.RecordBatch, num_bytes: int) -> int:
    """Estimate how many rows fit in `num_bytes` from the batch's average row size (minimum 1)."""
    return max(num_bytes * len(batch) // max(batch.nbytes, 1), 1)
