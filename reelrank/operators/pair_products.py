"""Dot products of user-movie pairs when neither factor table is small enough to broadcast.

Two joins would shuffle one side's vector with every pair. Instead, pairs are hash-partitioned
into grid cells. Each cell's task spills one grid column of movie vectors to local disk, then
streams its users in small blocks, each followed by its pairs. A task holds only one block of
user vectors and one page of movie vectors in memory, regardless of model size, and the replication
factor of a vector does not grow with the number of pairs. If many users have no pairs they are
filtered out, and the cheapest grid for the remaining users has more, smaller columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from reelrank.execution import MAX_TASKS, run_concurrently, fill_null_arrays
from reelrank.functions.arrays import (
    index_within_run,
    search_sorted,
    to_list_array,
    to_matrix,
)
from reelrank.functions.batches import (
    Batches,
    group_batches_by_key,
    coalesce_batches,
    estimate_max_rows,
)
from reelrank.functions.spilling import SpilledMatrix, create_spill_file
from reelrank.operators.joins import broadcast_if_small, find_hot_keys
from reelrank.operators.nearest import Vectors, paired_dot_products
from reelrank.sources.storage import is_stored, materialize

# Per-task limits on the number of factor values: movies on disk and users in memory.
VALUES_PER_COLUMN = 64 << 20
VALUES_PER_BLOCK = 2 << 20
PAIRS_AT_ONCE = 1 << 16
# Batch enough pairs that a scan of a spilled grid column reads at most this many movies per pair.
_MOVIES_READ_PER_PAIR = 8
# Pairs are shuffled as short lists, which are far smaller and cheaper to sort than one row per pair.
# Spark passes a task thousands of lists per batch, so wider pair rows get shorter lists.
_PAIRS_PER_LIST, _BYTES_PER_LIST = 128, 768
# Filtering to users with pairs shuffles all users once, which only pays off below this fraction.
_MAX_SELECTED_USER_FRACTION = 0.6
# A *part* is one grid column of movies and one block of users. Its rows arrive in this order.
_KINDS = _MOVIES, _USERS, _PAIRS = range(3)
_OUTPUT_COLUMNS = ("_user_bias", "_movie_bias", "_product")

BatchFilter = Callable[[pa.RecordBatch], pa.RecordBatch]
_StackFn = Callable[[Iterable[np.ndarray]], np.ndarray | SpilledMatrix]


def attach_products(
    pairs: DataFrame,
    users: Vectors,
    movies: Vectors,
    rank: int,
    batch_filter: BatchFilter | None = None,
) -> DataFrame:
    """Add `_user_bias`, `_movie_bias` and the dot product `_product`, null for unknown ids.

    If `batch_filter` is given, it is applied to each result batch before the task returns it.
    """
    spark = pairs.sparkSession
    stored_df = pairs if is_stored(pairs) else materialize(pairs, "pairs-to-score")
    num_pairs, num_active_users = stored_df.selectExpr(
        "count(*)", "approx_count_distinct(user_id)"
    ).first()
    all_users = users
    if num_active_users < _MAX_SELECTED_USER_FRACTION * users.count:
        active_ids_df = broadcast_if_small(
            stored_df.selectExpr("user_id AS id").distinct(), num_active_users
        )
        users = Vectors(
            users.rows.join(active_ids_df, "id", "left_semi"), num_active_users
        )
    grid = _Grid.of(
        users.count * rank, movies.count * rank, spark.sparkContext.defaultParallelism
    )
    num_blocks = grid.height * grid.depth
    depth = grid.depth
    hot_users, hot_movies = run_concurrently(
        spark,
        lambda: find_hot_keys(stored_df, "user_id", grid.height),
        lambda: find_hot_keys(stored_df, "item_id", grid.width),
    )

    def build_salt_count_expr(
        key: str, hot_keys: dict[str, int], num_salts: int
    ) -> str:
        return f"if({' OR '.join(f'{key} <=> {id_}' for id_ in hot_keys) or 'false'}, {num_salts}, 1)"

    # Salt hot users across all grid rows and hot movies across all grid columns to avoid skew.
    # The `_user_lane` and `_movie_lane` columns hold the salt.
    user_salt_count = build_salt_count_expr("user_id", hot_users, grid.height)
    movie_salt_count = build_salt_count_expr("item_id", hot_movies, grid.width)
    block_expr = f"pmod(hash(bigint(user_id)) + {depth}L * _user_lane, {num_blocks})"
    column_start_expr = f"pmod(hash(bigint(item_id)) + bigint(_movie_lane), {grid.width}) * {num_blocks}"
    assigned_df = stored_df.selectExpr(
        "*",
        f"pmod(hash(_metadata.row_index, item_id), {user_salt_count}) AS _user_lane",
        f"pmod(hash(user_id, _metadata.row_index), {movie_salt_count}) AS _movie_lane",
    ).select(*pairs.columns, expr(f"{column_start_expr} + {block_expr} AS _part"))

    def select_referenced_vectors(
        vectors: Vectors, key: str, part_expr: str
    ) -> DataFrame:
        ids = assigned_df.selectExpr(f"{part_expr} AS _part", f"{key} AS id").distinct()
        return ids.join(vectors.rows.hint("merge"), "id")

    # Joining to find the cells that need a vector beats full replication only if there are few pairs.
    if num_pairs < users.count * (grid.width - 1):
        user_vectors_df = select_referenced_vectors(all_users, "user_id", "_part")
    else:
        parts = f"sequence({block_expr}, {grid.width * num_blocks - 1}, {num_blocks})"
        user_vectors_df = _replicate_vectors(
            users, "user_id", "_user_lane", user_salt_count, parts
        )
    if num_pairs < movies.count * (grid.height - 1):
        movie_vectors_df = select_referenced_vectors(
            movies, "item_id", f"_part - _part % {depth}"
        )
    else:
        parts = f"sequence({column_start_expr}, {column_start_expr} + {num_blocks - 1}, {depth})"
        movie_vectors_df = _replicate_vectors(
            movies, "item_id", "_movie_lane", movie_salt_count, parts
        )

    array_cols = (array(name).alias(name) for name in pairs.columns)
    packed_df = assigned_df.mapInArrow(
        _pack, assigned_df.select(*array_cols, "_part").schema
    )
    combined_df = _with_step(packed_df, _PAIRS)
    for vectors_df, kind in (movie_vectors_df, _MOVIES), (user_vectors_df, _USERS):
        vectors_df = vectors_df.selectExpr(
            "_part", "bigint(id) AS _id", "bias AS _bias", "factors AS _vector"
        )
        combined_df = combined_df.unionByName(
            _with_step(vectors_df, kind), allowMissingColumns=True
        )
    cell_id = expr(f"int(_step div {len(_KINDS) * depth})")
    partitioned_df = combined_df.repartitionById(
        min(grid.height * grid.width, MAX_TASKS), cell_id
    )
    output_schema = stored_df.selectExpr(
        "*", *(f"double(NULL) AS {name}" for name in _OUTPUT_COLUMNS)
    ).schema
    multiply = partial(_multiply, pairs.columns, depth, batch_filter)
    return fill_null_arrays(partitioned_df.sortWithinPartitions("_step")).mapInArrow(
        multiply, output_schema
    )


class _Grid(NamedTuple):
    """A grid of `height` user rows by `width` movie columns, with `depth` user blocks per row."""

    height: int
    width: int
    depth: int

    @classmethod
    def of(cls, num_user_values: int, num_movie_values: int, cores: int) -> _Grid:
        """Minimize replication at about one cell per core, adding columns if they get too large."""
        optimal_width = min(
            math.ceil(
                math.sqrt(cores * (num_movie_values + 1) / (num_user_values + 1))
            ),
            cores,
        )
        min_width = max(optimal_width, math.ceil(num_movie_values / VALUES_PER_COLUMN))
        height = max(cores // min_width, 1)
        depth = max(math.ceil(num_user_values / height / VALUES_PER_BLOCK), 1)
        return cls(height, max(min_width, cores // height), depth)


def _replicate_vectors(
    vectors: Vectors, key: str, salt_col: str, salt_count: str, parts: str
) -> DataFrame:
    keyed_df = vectors.rows.where("id IS NOT NULL").selectExpr("*", f"id AS {key}")
    salted_df = keyed_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS {salt_col}"
    )
    return salted_df.selectExpr("*", f"explode({parts}) AS _part")


def _with_step(rows: DataFrame, kind: int) -> DataFrame:
    return rows.selectExpr("*", f"_part * {len(_KINDS)} + {kind} AS _step").drop(
        "_part"
    )


def _pack(batches: Batches) -> Batches:
    for batch in coalesce_batches(batches, PAIRS_AT_ONCE):
        batch = batch.sort_by("_part")
        parts = batch["_part"].to_numpy()
        max_length = min(_PAIRS_PER_LIST, estimate_max_rows(batch, _BYTES_PER_LIST))
        starts = np.flatnonzero(index_within_run(parts) % max_length == 0)
        lengths = np.diff(starts, append=len(batch))
        list_arrays = (to_list_array(values, lengths) for values in batch.columns[:-1])
        yield pa.record_batch([*list_arrays, parts[starts]], batch.column_names)


def _multiply(
    columns: list[str], depth: int, batch_filter: BatchFilter | None, rows: Batches
) -> Batches:
    lookups: dict[int, _VectorLookup] = {}
    with create_spill_file() as spill_file:
        for step, step_batches in group_batches_by_key(rows, "_step"):
            movie_step = step - step % (len(_KINDS) * depth) + _MOVIES
            user_step = step - step % len(_KINDS) + _USERS
            stack_fns = {
                user_step: _stack_in_memory,
                movie_step: partial(SpilledMatrix, spill_file),
            }
            lookups = {
                key: lookups.get(key) or _VectorLookup([], stack_fns[key])
                for key in stack_fns
            }
            if step in lookups:
                lookups[step] = _VectorLookup(step_batches, stack_fns[step])
                continue
            batch_size = max(
                PAIRS_AT_ONCE // 2,
                len(lookups[movie_step].factors) // _MOVIES_READ_PER_PAIR,
            )
            for pairs in coalesce_batches(_unpack(step_batches, columns), batch_size):
                scored = _with_products(pairs, lookups[user_step], lookups[movie_step])
                yield batch_filter(scored) if batch_filter else scored


def _unpack(batches: Batches, columns: list[str]) -> Batches:
    chunk_size = max(PAIRS_AT_ONCE // _PAIRS_PER_LIST // 2, 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.select(columns).slice(start, chunk_size)
            yield pa.record_batch(
                [values.flatten() for values in chunk.columns], columns
            )


def _stack_in_memory(matrices: Iterable[np.ndarray]) -> np.ndarray:
    buffer = bytearray()
    dtype = np.float32
    num_rows = 0
    for matrix in matrices:
        buffer.extend(matrix.ravel().data)
        dtype = matrix.dtype
        num_rows = num_rows + len(matrix)
    return np.frombuffer(buffer, dtype).reshape(num_rows or 1, -1)


class _VectorLookup:
    """Vectors indexed by id. `stack_fn` copies them so that the source batches can be freed."""

    def __init__(self, batches: Iterable[pa.RecordBatch], stack_fn: _StackFn) -> None:
        ids = bytearray()
        biases = [pa.array([], pa.float64())]

        def iter_matrices() -> Iterator[np.ndarray]:
            for batch in batches:
                ids.extend(batch["_id"].to_numpy().data)
                biases.append(pa.concat_arrays([batch["_bias"].cast(pa.float64())]))
                yield to_matrix(batch["_vector"])

        self.factors = stack_fn(iter_matrices())
        self.biases = pa.concat_arrays(biases)
        self._ids = np.frombuffer(ids, np.int64)
        self._rows = self._ids.argsort(kind="stable")
        self._ids.sort()

    def rows_of(self, ids: pa.Array) -> pa.Array:
        """Return the row index of each id, or null if the id is unknown."""
        if not len(self._ids):
            return pa.nulls(len(ids), pa.int64())
        lookup_ids = ids.cast(pa.int64()).fill_null(0).to_numpy()
        positions = search_sorted(self._ids, lookup_ids).clip(max=len(self._ids) - 1)
        is_unknown = (self._ids[positions] != lookup_ids) | np.asarray(ids.is_null())
        return pa.array(self._rows[positions], mask=is_unknown)


def _with_products(
    pairs: pa.RecordBatch, users: _VectorLookup, movies: _VectorLookup
) -> pa.RecordBatch:
    row_indices = user_rows, movie_rows = users.rows_of(
        pairs["user_id"]
    ), movies.rows_of(pairs["item_id"])
    is_known = np.all([rows.is_valid() for rows in row_indices], axis=0)
    products = np.zeros(len(pairs))
    user_idx, movie_idx = (rows.filter(is_known).to_numpy() for rows in row_indices)
    known_positions = np.flatnonzero(is_known)
    for page, pair_idx, page_rows in movies.factors.pages(movie_idx):
        products[known_positions[pair_idx]] = paired_dot_products(
            users.factors, page, user_idx[pair_idx], page_rows
        )
    biases = users.biases.take(user_rows), movies.biases.take(movie_rows)
    new_columns = *biases, pa.array(products, mask=~is_known)
    return pa.record_batch(
        [*pairs.columns, *new_columns], [*pairs.column_names, *_OUTPUT_COLUMNS]
    )
