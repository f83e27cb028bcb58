"""Exact top-k search between two tables of vectors, using blocked matrix multiplication.

Both tables are partitioned into blocks, and each grid cell multiplies one query block by one
target block. The score matrix never leaves its task; a cell returns at most `k` rows per query.
Large cells use the bounds from `score_bounds` to prune products that cannot reach the top `k`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, desc, expr

from reelrank.execution import MAX_TASKS, group_by_block, compute_num_tasks
from reelrank.functions.arrays import (
    flatten_lists,
    list_element_indices,
    list_lengths,
    index_within_run,
    group_indices_by_value,
    to_matrix,
)
from reelrank.operators.ordering import top_per_group
from reelrank.operators.score_bounds import Tiles
from reelrank.validation import require_at_least

VECTORS_PER_BLOCK = 100_000
_MIN_VECTORS_PER_BLOCK = 100
_SCORES_PER_CHUNK = 8_000_000
_RESCORED_PER_CHUNK = 4_000
_TARGETS_PER_GROUP = 64
# Minimum queries and targets per cell for bound-based pruning to be worth its overhead.
FEWEST_BOUNDED_QUERIES = 2_000
FEWEST_BOUNDED_TARGETS = 16_000
_SHORTLISTED_PER_MATCH = 12
_SHORTLISTED_PER_CHUNK = 3_000_000
_BOUNDED_QUERIES_PER_CHUNK = 25_000

# Row (query) and column (target) indices into a cell's score matrix.
MatrixIndices = tuple[np.ndarray, np.ndarray]
# Takes a cell's queries, targets, excluded indices and k; yields the candidates to score exactly.
CandidateFilter = Callable[
    [pa.Table, pa.Table, MatrixIndices, int], Iterator[MatrixIndices]
]

MATCH_SCHEMA = "query_id bigint, target_id bigint, score double"
_MATCH_COLUMNS = {
    "query_id": pa.int64(),
    "target_id": pa.int64(),
    "score": pa.float64(),
}


class Vectors(NamedTuple):
    """A DataFrame of `id` and `factors` (plus `bias` for targets), with its row count."""

    rows: DataFrame
    count: int


def find_top_k_matches(
    queries: Vectors,
    targets: Vectors,
    k: int,
    excluded: DataFrame | None = None,
    cosine: bool = False,
) -> DataFrame:
    """Return each query's top `k` targets as `query_id`, `rank`, `target_id` and `score`.

    The score is the target's bias plus the dot product (or cosine similarity), in double
    precision. Ties are broken by target id. `excluded` holds the (query id, target id) pairs to
    skip and may contain duplicates.
    """
    require_at_least(1, k=k)
    query_vectors = queries._replace(rows=queries.rows.select("id", "factors"))
    return match_within_cells(
        *partition_into_cells(query_vectors, targets, excluded), k, cosine
    )


def find_nearest_neighbors(vectors: Vectors, k: int) -> DataFrame:
    """Like `find_top_k_matches`, by cosine similarity within one table, excluding self-matches."""
    require_at_least(1, k=k)
    query_vectors = vectors._replace(rows=vectors.rows.select("id", "factors"))
    queries, targets, num_cells = partition_into_cells(query_vectors, vectors, None)
    queries = queries.withColumn("excluded", expr("array(bigint(id))"))
    return match_within_cells(queries, targets, num_cells, k, cosine=True)


def partition_into_cells(
    queries: Vectors, targets: Vectors, excluded: DataFrame | None
) -> tuple[DataFrame, DataFrame, int]:
    """Replicate both sides across a grid so that each query-target pair shares exactly one cell.

    Returns the queries and targets with a `cell` column, and the number of cells. Each query row
    also gets an `excluded` array of the target ids to skip in that cell.
    """
    cores = queries.rows.sparkSession.sparkContext.defaultParallelism
    num_rows = _num_blocks(queries.count, cores)
    num_cols = _num_blocks(targets.count, cores // num_rows)
    target_column_expr = f"pmod(hash(id), {num_cols})"

    explode_columns_expr = f"explode(sequence(0, {num_cols - 1})) AS column"
    left = queries.rows.selectExpr("*", explode_columns_expr)
    if excluded is None:
        left = left.withColumn("excluded", expr("cast(NULL AS array<bigint>)"))
    else:
        exclusions_df = (
            excluded.toDF("query_id", "id")
            .groupBy("query_id", expr(f"{target_column_expr} AS column"))
            .agg(collect_set("id"))
        )
        left = left.join(
            exclusions_df.toDF("id", "column", "excluded"), ["id", "column"], "left"
        )
    left = left.withColumn(
        "cell", expr(f"pmod(hash(id), {num_rows}) * {num_cols} + column")
    )
    # Targets are replicated to every grid row, so size the partition count for the exploded output.
    num_tasks = compute_num_tasks(
        left.sparkSession, targets.count * num_rows, 10 * VECTORS_PER_BLOCK
    )
    right = targets.rows.repartition(min(num_tasks, MAX_TASKS), "id").withColumn(
        "cell",
        expr(
            f"explode(sequence({target_column_expr}, {num_rows * num_cols - 1}, {num_cols}))"
        ),
    )
    return left, right, num_rows * num_cols


def match_within_cells(
    queries: DataFrame, targets: DataFrame, num_tasks: int, k: int, cosine: bool = False
) -> DataFrame:
    """Like `find_top_k_matches`, for rows that share a `cell`; queries need an `excluded` array."""

    def match_cogroup(cell_queries: pa.Table, cell_targets: pa.Table) -> pa.Table:
        return match_cell(cell_queries, cell_targets, k, cosine)

    # Rename to avoid ambiguous column references when both sides come from the same DataFrame.
    right = targets.withColumnsRenamed({"id": "target_id", "factors": "vector"})
    matches_df = (
        group_by_block(queries, "cell", num_tasks)
        .cogroup(group_by_block(right, "cell", num_tasks))
        .applyInArrow(match_cogroup, MATCH_SCHEMA)
    )
    return merge_cell_matches(matches_df, k)


def merge_cell_matches(matches_df: DataFrame, k: int) -> DataFrame:
    """Merge per-cell matches into each query's overall top `k`, adding `rank`."""
    top_k_df = top_per_group(matches_df, ["query_id"], [desc("score"), "target_id"], k)
    return top_k_df.select("query_id", "rank", "target_id", "score")


def _num_blocks(count: int, cores: int) -> int:
    """Return a block count that caps block size and uses idle cores if there are enough vectors."""
    usable_cores = min(cores, count // _MIN_VECTORS_PER_BLOCK)
    return max(1, usable_cores, math.ceil(count / VECTORS_PER_BLOCK))


def match_cell(
    queries: pa.Table,
    targets: pa.Table,
    k: int,
    cosine: bool = False,
    narrow: CandidateFilter | None = None,
) -> pa.Table:
    """Find a cell's top `k` per query: shortlist in single precision, then rescore exactly.

    Rescoring also gives identical vectors identical scores, which matrix multiplication does not
    guarantee, so ties are reliably broken by id. If `narrow` is given, only the candidate pairs
    it yields are scored.
    """
    if not len(queries) or not len(targets):
        return pa.schema(_MATCH_COLUMNS).empty_table()
    max_duplicates = k + list_lengths(queries["excluded"]).max()
    targets = _drop_excess_duplicates(targets.sort_by("target_id"), max_duplicates)
    query_ids = queries["id"].to_numpy()
    target_ids = targets["target_id"].to_numpy()
    left = to_matrix(queries["factors"]).astype(float)
    right = to_matrix(targets["vector"]).astype(float)
    bias = targets["bias"].to_numpy().astype(float)
    left_norm = _safe_norms(left) if cosine else np.ones(len(left))
    right_norm = _safe_norms(right) if cosine else np.ones(len(right))

    excluded = find_excluded_indices(queries["excluded"], target_ids)
    if narrow:
        shortlists = narrow(
            queries, targets.rename_columns({"vector": "factors"}), excluded, k
        )
    else:
        augmented_left = np.c_[left / left_norm[:, None], np.ones(len(left))]
        shortlists = _iter_shortlists(
            augmented_left, np.c_[right / right_norm[:, None], bias], excluded, k
        )

    matches = []
    for rows, columns in shortlists:
        dots = paired_dot_products(left, right, rows, columns)
        scores = bias[columns] + dots / (left_norm[rows] * right_norm[columns])
        order = np.lexsort((columns, -scores, rows))
        top_k = order[index_within_run(rows[order]) < k]
        matches.append(
            (query_ids[rows[top_k]], target_ids[columns[top_k]], scores[top_k])
        )
    return pa.table(list(map(np.concatenate, zip(*matches))), list(_MATCH_COLUMNS))


def find_excluded_indices(
    excluded: pa.ChunkedArray, target_ids: np.ndarray
) -> MatrixIndices:
    """Return the score matrix indices of the excluded ids present in the sorted `target_ids`."""
    ids = flatten_lists(excluded)
    rows = list_element_indices(list_lengths(excluded))[0]
    columns = np.searchsorted(target_ids, ids).clip(max=len(target_ids) - 1)
    is_target = target_ids[columns] == ids
    return rows[is_target], columns[is_target]


def _iter_shortlists(
    left: np.ndarray, right: np.ndarray, excluded: MatrixIndices, k: int
) -> Iterator[MatrixIndices]:
    """Yield candidate indices for each row's top `k` dot products, one chunk of rows at a time."""
    # Scale all norms to at most 1 so that one margin bounds the rounding error of every score.
    left = (left / _safe_norms(left)[:, None]).astype(np.float32)
    right = (right / _safe_norms(right).max()).astype(np.float32)
    margin = 2 * (left.shape[1] + 2) * np.finfo(np.float32).eps
    needs_full_scan = np.ones(len(left), bool)
    chunk_size = min(
        _SHORTLISTED_PER_CHUNK // (_SHORTLISTED_PER_MATCH * k),
        _BOUNDED_QUERIES_PER_CHUNK,
    )
    has_enough_queries = min(len(left), chunk_size) >= FEWEST_BOUNDED_QUERIES
    is_finite = np.isfinite(left).all() and np.isfinite(right).all()
    if has_enough_queries and len(right) >= FEWEST_BOUNDED_TARGETS and is_finite:
        tiles = Tiles(right, left[:: len(left) // FEWEST_BOUNDED_QUERIES], margin)
        for chunk_rows in np.array_split(
            np.arange(len(left)), math.ceil(len(left) / chunk_size)
        ):
            (rows, columns), needs_full_scan[chunk_rows] = _bounded_shortlists(
                left[chunk_rows],
                right,
                _subset_indices(chunk_rows, *excluded),
                k,
                margin,
                tiles,
            )
            yield chunk_rows[rows], columns

    scan_rows = np.flatnonzero(needs_full_scan)
    for start, scores in _iter_score_chunks(
        left[scan_rows], right, _subset_indices(scan_rows, *excluded), k
    ):
        group_maxima = scores.max(axis=1)
        thresholds = _compute_score_thresholds(group_maxima, k, margin)[:, None]
        rows, groups = np.nonzero(group_maxima >= thresholds)
        pair_idx, members = np.nonzero(scores[rows, :, groups] >= thresholds[rows])
        yield scan_rows[start + rows[pair_idx]], members * group_maxima.shape[
            1
        ] + groups[pair_idx]


def _bounded_shortlists(
    left: np.ndarray,
    right: np.ndarray,
    excluded: MatrixIndices,
    k: int,
    margin: float,
    tiles: Tiles,
) -> tuple[MatrixIndices, np.ndarray]:
    """Build shortlists, pruning tiles whose upper bound is below a row's score threshold.

    Each row's threshold comes from its nearest target group. Also returns a mask of the rows
    that need a full scan because too many tiles or scores reach their threshold.
    """
    thresholds = np.empty(len(left), np.float32)
    for group, query_idx in group_indices_by_value(tiles.nearest_group(left)).items():
        target_idx = tiles.groups[group]
        group_excluded = _subset_indices(
            target_idx, *_subset_indices(query_idx, *excluded)[::-1]
        )[::-1]
        for start, scores in _iter_score_chunks(
            left[query_idx], right[target_idx], group_excluded, k
        ):
            thresholds[query_idx[start:][: len(scores)]] = _compute_score_thresholds(
                scores.max(axis=1), k, margin
            )

    tile_masks = tiles.may_reach(left, thresholds)
    needs_full_scan = 4 * tile_masks.sum(axis=0, dtype=np.int32) > 3 * len(tile_masks)
    candidate_keys = []
    capacity = np.full(len(left), _SHORTLISTED_PER_MATCH * k)
    for members, query_mask in zip(tiles.members, tile_masks):
        query_idx = np.flatnonzero(query_mask & ~needs_full_scan)
        is_candidate = (
            np.matmul(right[members], left.take(query_idx, axis=0).T)
            >= thresholds[query_idx]
        )
        columns, positions = np.divmod(np.flatnonzero(is_candidate), len(query_idx))
        rows = query_idx[positions]
        np.subtract.at(capacity, rows, 1)
        needs_full_scan[rows] = capacity[rows] < 0
        candidate_keys.append(
            (rows * len(right) + members[columns])[~needs_full_scan[rows]]
        )
    keys = np.sort(np.concatenate(candidate_keys))
    keys = keys[
        ~np.isin(keys, excluded[0] * len(right) + excluded[1], assume_unique=True)
    ]
    return (
        np.divmod(keys[~needs_full_scan[keys // len(right)]], len(right)),
        needs_full_scan,
    )


def _subset_indices(
    selected_rows: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> MatrixIndices:
    """Filter indices to the sorted `selected_rows`, reindexing those rows from 0."""
    is_selected = np.isin(rows, selected_rows)
    return selected_rows.searchsorted(rows[is_selected]), columns[is_selected]


def _iter_score_chunks(
    left: np.ndarray, right: np.ndarray, excluded: MatrixIndices, k: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's start row and its scores, shaped (row, group member, column group)."""
    group_size = max(1, min(_TARGETS_PER_GROUP, len(right) // (8 * k)))
    padded = np.pad(right, ((0, -len(right) % group_size), (0, 0)))

    chunk_size = max(1, _SCORES_PER_CHUNK // len(padded))
    score_buffer = np.empty((min(chunk_size, len(left)), len(padded)), np.float32)
    excluded_rows, excluded_columns = excluded
    for start in range(0, len(left), chunk_size):
        block = left[start : start + chunk_size]
        scores = np.matmul(block, padded.T, out=score_buffer[: len(block)])
        scores[:, len(right) :] = -np.inf
        in_chunk = slice(*np.searchsorted(excluded_rows, (start, start + chunk_size)))
        scores[excluded_rows[in_chunk] - start, excluded_columns[in_chunk]] = -np.inf
        yield start, scores.reshape(len(scores), group_size, -1)


def _compute_score_thresholds(
    group_maxima: np.ndarray, k: int, margin: float
) -> np.ndarray:
    """Return a finite lower bound on each row's top `k` finite scores that few other scores reach.

    The k-th largest column group maximum cannot exceed the k-th largest score, and is far
    cheaper to compute.
    """
    kth = max(0, group_maxima.shape[1] - k)
    return np.maximum(
        np.partition(group_maxima, kth)[:, kth] - margin, np.finfo(np.float32).min
    )


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the double-precision dot product of each `left[rows[i]]` and `right[columns[i]]`."""
    dots = np.empty(len(rows))
    for start in range(0, len(rows), _RESCORED_PER_CHUNK):
        chunk = slice(start, start + _RESCORED_PER_CHUNK)
        dots[chunk] = np.einsum(
            "ij,ij->i", left[rows[chunk]], right[columns[chunk]], dtype=float
        )
    return dots


def _drop_excess_duplicates(targets: pa.Table, max_duplicates: int) -> pa.Table:
    """Keep the first `max_duplicates` targets per (vector, bias); the rest can never win a tie."""
    values = np.c_[to_matrix(targets["vector"]), targets["bias"].to_numpy()]
    group_ids = np.unique(
        values.view(f"V{values[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    return targets.take(
        np.sort(order[index_within_run(group_ids[order]) < max_duplicates])
    )


def _safe_norms(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return np.where(norms > 0, norms, 1.0)
