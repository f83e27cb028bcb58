"""Exact nearest-neighbour search using a block matrix join on int8-quantised vectors.

A vector x is represented as scale * code + residual. The scaled product of two codes estimates the
inner product, and by Cauchy-Schwarz the error is at most
|residual of q| * |x| + |estimate of q| * |residual of x|. A pair is a candidate if its upper bound
reaches the score that k other pairs are guaranteed to achieve. Only candidates are rescored in
double precision and pushed to the query's top-k heap, and no true neighbour is missed.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from reelrank.llm.vector_grid import (
    BLOCK_BYTES,
    QUERIES_PER_TILE,
    ROWS_PER_TILE,
    Matches,
    filter_finite_vectors,
    kth_largest,
    search_in_blocks,
    tile_slices,
)

_MAX_CODE = 127
# Added to every residual, relative to the vector's norm, to cover floating-point rounding.
_ROUNDING_TOLERANCE = 1e-6
_VALUES_PER_STEP = 1 << 20


class QuantizedVectors(NamedTuple):
    """Vectors as int8 codes, with each vector's scale, norm and residual norm (`errors`)."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantizedVectors:
        """Quantise non-zero vectors."""
        vectors = vectors.astype(np.float64)
        scales = np.abs(vectors).max(axis=1) / _MAX_CODE
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled)
        norms = scales * np.linalg.norm(scaled, axis=1)
        errors = (
            scales * np.linalg.norm(scaled - codes, axis=1)
            + _ROUNDING_TOLERANCE * norms
        )
        return cls(codes.astype(np.int8), scales, norms, errors)


def compute_score_bounds(
    queries: QuantizedVectors, rows: QuantizedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product of every query with every row."""
    # NumPy has no fast integer matmul, but floats are exact while the sums fit in the mantissa.
    dtype = np.float32 if queries.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
    estimates = (queries.codes.astype(dtype) @ rows.codes.astype(dtype).T) * rows.scales
    estimates *= queries.scales[:, None]
    max_error = np.c_[queries.errors, queries.norms + queries.errors] @ [
        rows.norms,
        rows.errors,
    ]
    return estimates - max_error, estimates + max_error


def _recompute(
    queries: np.ndarray, rows: np.ndarray, query: np.ndarray, row: np.ndarray
) -> Matches:
    """Compute each pair's inner product, summing left to right so equal vectors tie exactly."""
    scores = np.empty(len(query))
    for batch in tile_slices(len(query), max(_VALUES_PER_STEP // rows.shape[1], 1)):
        terms = np.multiply(queries[query[batch]], rows[row[batch]], dtype=np.float64)
        scores[batch] = terms.cumsum(axis=1)[:, -1]
    return Matches(query, row, scores)


def search_shard(queries: np.ndarray, rows: np.ndarray, k: int) -> Matches:
    """Return each query's top `k` matches in `rows` by inner product."""
    row_tiles = [
        (tile.start, QuantizedVectors.of(rows[tile]))
        for tile in tile_slices(len(rows), ROWS_PER_TILE)
    ]
    matches = []
    for query_slice in tile_slices(len(queries), QUERIES_PER_TILE):
        query_tile = queries[query_slice]
        quantized_queries = QuantizedVectors.of(query_tile)
        # Each min-heap's root is its worst entry: the lowest score, then the highest row index.
        heaps = [[(-np.inf, 0)] * min(k, len(rows)) for _ in query_tile]
        for row_offset, row_tile in row_tiles:
            lower, upper = compute_score_bounds(quantized_queries, row_tile)
            thresholds = [heap[0][0] for heap in heaps]
            if row_offset == 0 and lower.shape[1] >= k:
                thresholds = kth_largest(lower, k)
            query, row = np.nonzero(upper >= np.asarray(thresholds)[:, None])
            candidates = _recompute(query_tile, rows, query, row + row_offset).best(k)
            for query, row, score in zip(*(column.tolist() for column in candidates)):
                heapq.heappushpop(heaps[query], (score, -row))
        scores, negated_rows = np.array(heaps).reshape(-1, 2).T
        query_indices = query_slice.start + np.arange(len(scores)) // len(heaps[0])
        matches.append(Matches(query_indices, -negated_rows.astype(np.int64), scores))
    return Matches.join(matches)


def quantized_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's `k` nearest rows by inner product: query_id, rank (from 1), vec_id, score.

    Both tables must have vec_id and embedding. With `exclude_self`, a query never matches the row
    with the same id. Scores are computed from the original vectors in double precision. Ties go to
    the smaller vec_id, and a query with fewer than `k` candidates returns all of them.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Ids
    are deduplicated, keeping the first vector in array sort order. Shorter vectors are zero-padded.
    Other columns are ignored, and the result is empty if either table is empty.
    """
    queries, rows = (
        filter_finite_vectors(df).where("exists(embedding, x -> x != 0)")
        for df in (queries, rows)
    )
    return search_in_blocks(
        queries, rows, k, search_shard, "double", exclude_self, block_bytes
    )
