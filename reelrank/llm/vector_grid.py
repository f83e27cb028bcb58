"""Blocked top-k search of a table of queries against a table of vectors.

Queries are hash-partitioned into blocks and the searched rows into shards, both of bounded size,
and each (block, shard) cell is searched in a task. Nothing is broadcast and pairs are never
materialized as rows: a task returns one top-k list per query, and the lists are tree-aggregated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from reelrank.execution import group_by_block
from reelrank.functions.arrays import (
    flatten_lists,
    list_element_indices,
    list_lengths,
    list_offsets,
    index_within_run,
    to_list_array,
)
from reelrank.llm.batches import to_struct_array
from reelrank.validation import require_at_least, require_columns

BLOCK_BYTES = 32 << 20
MERGE_FAN_IN = 32
QUERIES_PER_TILE = 128
ROWS_PER_TILE = 4096


class Matches(NamedTuple):
    """Scored (query, row) pairs, stored as indices into the query and row matrices."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray

    @classmethod
    def join(cls, parts: list[Matches]) -> Matches:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indexer: np.ndarray) -> Matches:
        return Matches(*(column[indexer] for column in self))

    def best(self, k: int) -> Matches:
        """Return each query's top `k` matches by descending score, breaking ties by row index."""
        order = np.lexsort((self.rows, -self.scores, self.queries))
        return self.take(order[index_within_run(self.queries[order]) < k])


# Takes a query matrix, a row matrix and k, and returns at least the top k matches per query.
ShardSearchFn = Callable[[np.ndarray, np.ndarray, int], Matches]


def tile_slices(count: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of length `size` that cover `count` elements."""
    return (slice(start, start + size) for start in range(0, count, size))


def kth_largest(tile: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th largest value without sorting, or its minimum if it has fewer."""
    kth = max(tile.shape[1] - k, 0)
    return np.partition(tile, kth, axis=1)[:, kth]


def _duplicate_group_ids(matrix: np.ndarray) -> np.ndarray:
    """Return a zero-based group id for each row, shared only by exact duplicates."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    vectors = pa.Array.from_buffers(pa.binary(matrix[0].nbytes), len(matrix), buffers)
    return np.asarray(vectors.dictionary_encode().indices)


def search_deduplicated(
    search_shard: ShardSearchFn, queries: np.ndarray, rows: np.ndarray, k: int
) -> Matches:
    """Run `search_shard` on deduplicated inputs, so duplicate vectors do not increase its cost.

    Duplicates have equal scores, so no bound can prune them. However, ties go to the earlier row,
    so only a vector's first `k` copies can reach the top k, and identical queries share a result.
    """
    row_groups = _duplicate_group_ids(rows)
    order = np.argsort(row_groups, kind="stable")
    candidate_idx = np.sort(order[index_within_run(row_groups[order]) < k])
    query_groups = _duplicate_group_ids(queries)
    unique_idx = np.unique(query_groups, return_index=True)[1]
    matches = search_shard(queries[unique_idx], rows[candidate_idx], k).best(k)

    match_counts = np.bincount(matches.queries, minlength=len(unique_idx))
    query_idx, positions = list_element_indices(match_counts[query_groups])
    expanded = matches.take(
        list_offsets(match_counts)[query_groups[query_idx]] + positions
    )
    return Matches(query_idx, candidate_idx[expanded.rows], expanded.scores)


def has_integer_vectors(df: DataFrame) -> bool:
    """Return whether the `embedding` column has an integer element type."""
    return isinstance(df.schema["embedding"].dataType.elementType, IntegralType)


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select (vec_id, embedding) where both are non-null and no component is null or non-finite."""
    require_columns(df, ["vec_id", "embedding"], "a table of vectors")
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    valid_df = df.where(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_df.select(col("vec_id").cast("bigint"), "embedding")


def _to_matrix(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = flatten_lists(table["embedding"])
    matrix = np.zeros((len(table), dimensions), values.dtype)
    matrix[np.arange(dimensions) < list_lengths(table["embedding"])[:, None]] = values
    return table["vec_id"].to_numpy(), matrix


def _merge_top_k(top_k_df: DataFrame, num_shards: int, k: int) -> DataFrame:
    """Tree-aggregate each query's top-k lists into one, merging up to MERGE_FAN_IN at a time."""
    merge_expr = expr(
        f"slice(sort_array(flatten(collect_list(best)), false), 1, {k}) AS best"
    )
    while num_shards > 1:
        top_k_df = top_k_df.groupBy(
            "query_id", expr(f"shard div {MERGE_FAN_IN} AS shard")
        ).agg(merge_expr)
        num_shards = math.ceil(num_shards / MERGE_FAN_IN)
    return top_k_df


def search_in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    search_shard: ShardSearchFn,
    score_type: str,
    exclude_self: bool,
    block_bytes: int,
) -> DataFrame:
    """Return each query's top `k` rows as query_id, rank (1-based), vec_id and score.

    Both inputs must come from `filter_finite_vectors`. Each is deduplicated by id, keeping the
    vector that sorts first, and shorter vectors are zero-padded.
    """
    require_at_least(1, k=k, block_bytes=block_bytes)
    sizes_df = queries.selectExpr("true AS asks", "size(embedding) AS size").union(
        rows.selectExpr("false", "size(embedding)")
    )
    stats = sizes_df.selectExpr(
        "count_if(asks)", "count_if(NOT asks)", "max(size)"
    ).first()
    num_queries, num_rows, dimensions = (value or 1 for value in stats)
    num_blocks = math.ceil(num_queries * 8 * (dimensions + 3 * k) / block_bytes)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(
        max(num_rows * 8 * dimensions / block_bytes, parallelism / num_blocks)
    )

    def group_by_cell(
        df: DataFrame, parts: int, num_replicas: int, cell_expr: str
    ) -> GroupedData:
        deduplicated = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        replicated = deduplicated.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {parts}) AS part",
            f"explode(sequence(0L, {num_replicas - 1})) AS copy",
        )
        cells = replicated.selectExpr(
            f"int({cell_expr}) AS cell", "vec_id", "embedding"
        )
        return group_by_block(cells, "cell", num_blocks * num_shards)

    # Store the id's bitwise NOT so one descending sort orders by score, then by ascending id.
    entry_type = f"struct<score: {score_type}, flip: bigint>"
    output_schema = f"query_id bigint, shard bigint, best array<{entry_type}>"
    empty_result = to_arrow_schema(StructType.fromDDL(output_schema)).empty_table()

    def search_cell(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return empty_result
        query_ids, query_matrix = _to_matrix(block, dimensions)
        row_ids, row_matrix = _to_matrix(shard, dimensions)
        matches = search_deduplicated(
            search_shard, query_matrix, row_matrix, k + exclude_self
        )
        if exclude_self:
            matches = matches.take(query_ids[matches.queries] != row_ids[matches.rows])
        matches = matches.best(k)
        entries = to_struct_array(score=matches.scores, flip=~row_ids[matches.rows])
        top_k = to_list_array(
            entries, np.bincount(matches.queries, minlength=len(block))
        )
        shard_ids = np.full(len(block), key[0].as_py() % num_shards)
        return pa.table({"query_id": query_ids, "shard": shard_ids, "best": top_k})

    query_cells = group_by_cell(
        queries, num_blocks, num_shards, f"part * {num_shards} + copy"
    )
    row_cells = group_by_cell(
        rows, num_shards, num_blocks, f"copy * {num_shards} + part"
    )
    shard_top_k = query_cells.cogroup(row_cells).applyInArrow(
        search_cell, output_schema
    )
    ranked = _merge_top_k(shard_top_k, num_shards, k).select(
        "query_id", posexplode("best")
    )
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "~col.flip AS vec_id", "col.score"
    )
