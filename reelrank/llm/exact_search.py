"""Exact top-k inner product search using tiled matrix multiplication and per-tile selection."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from reelrank.llm.vector_grid import (
    BLOCK_BYTES,
    QUERIES_PER_TILE,
    ROWS_PER_TILE,
    Matches,
    filter_finite_vectors,
    has_integer_vectors,
    kth_largest,
    search_in_blocks,
    tile_slices,
)

_MAX_SCORE = 2**63 - 1


def _select_exact_dtype(queries: np.ndarray, rows: np.ndarray) -> type:
    """Return the fastest dtype that computes integer inner products without rounding."""
    bound = np.linalg.norm(queries, axis=1).max() * np.linalg.norm(rows, axis=1).max()
    return np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else object


def search_shard(queries: np.ndarray, rows: np.ndarray, k: int) -> Matches:
    """Return the `k` largest inner products with `rows` for each query."""
    is_integer = queries.dtype.kind == rows.dtype.kind == "i"
    compute_dtype = _select_exact_dtype(queries, rows) if is_integer else np.float64
    queries = queries.astype(compute_dtype)
    rows = rows.astype(compute_dtype)
    results = []
    for query_slice in tile_slices(len(queries), QUERIES_PER_TILE):
        tile_matches = []
        for row_slice in tile_slices(len(rows), ROWS_PER_TILE):
            tile = queries[query_slice] @ rows[row_slice].T
            if compute_dtype is object:
                if abs(tile).max() > _MAX_SCORE:
                    raise OverflowError(
                        "an inner product passes 64 bits; search as doubles"
                    )
                tile = tile.astype(np.int64)
            query_idx, row_idx = np.nonzero(tile >= kth_largest(tile, k)[:, None])
            scores = tile[query_idx, row_idx].astype(
                np.int64 if is_integer else np.float64
            )
            candidates = Matches(
                query_idx + query_slice.start, row_idx + row_slice.start, scores
            )
            tile_matches.append(candidates.best(k))
        results.append(Matches.join(tile_matches).best(k))
    return Matches.join(results)


def exact_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    exclude_own: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top `k` rows by inner product: query_id, rank (1-based), vec_id, score.

    Both inputs need vec_id and embedding columns. With `exclude_own`, a query never matches the row
    with the same id. Ties are broken by ascending vec_id, and a query with fewer than `k`
    candidates returns all of them.

    If both inputs hold integer vectors, scores are exact bigints and overflow raises an error.
    Otherwise scores are doubles.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Duplicate ids
    keep the vector that sorts first in array order. Shorter vectors are zero-padded. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    queries = filter_finite_vectors(queries)
    rows = filter_finite_vectors(rows)
    is_integer = has_integer_vectors(queries) and has_integer_vectors(rows)
    score_type = "bigint" if is_integer else "double"
    return search_in_blocks(
        queries, rows, k, search_shard, score_type, exclude_own, block_bytes
    )
