"""Pairwise set comparison: a cheap, lossless bitmap filter and exact intersection sizes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelrank.execution import group_by_block, compute_num_tasks
from reelrank.functions.arrays import flatten_lists, list_element_indices, list_lengths
from reelrank.llm.batches import map_column, to_struct_array
from reelrank.operators.joins import prepare_lookup, broadcast_if_small

BITMAP_COLUMNS = [f"bits{index}" for index in range(8)]
SHINGLES_PER_CELL = 2_000_000
PAIRS_PER_CELL = 500_000


def build_bitmaps(sets: DataFrame) -> DataFrame:
    """Build an XOR bitmap per `set_id` in BITMAP_COLUMNS, toggling one bit per shingle.

    Shared shingles toggle the same bits, so the Hamming distance between two bitmaps is a lower
    bound on the size of the sets' symmetric difference (Sandes et al., 2020).
    """
    num_bits = 64 * len(BITMAP_COLUMNS)

    def compute_bitmaps(shingles: pa.Array) -> pa.Array:
        bit_indices = (
            list_element_indices(list_lengths(shingles))[0] * num_bits
            + flatten_lists(shingles) % num_bits
        )
        is_set = np.bincount(bit_indices, minlength=len(shingles) * num_bits) % 2 == 1
        packed = np.packbits(is_set).view(np.int64).reshape(len(shingles), -1)
        return to_struct_array(**dict(zip(BITMAP_COLUMNS, packed.T)))

    schema = ", ".join(f"{name} bigint" for name in BITMAP_COLUMNS)
    bitmap = map_column(compute_bitmaps, col("shingles"), schema).alias("bitmap")
    return sets.select("set_id", bitmap).select("set_id", "bitmap.*")


def with_overlap_sizes(
    pairs: DataFrame, num_pairs: int, sets: DataFrame, num_sets: int, mean_size: float
) -> DataFrame:
    """Add the `intersection` and `union` sizes of sets `a` and `b` to materialized pairs.

    Pairs are hash-partitioned into a grid by their two set ids. Each cell receives a set only once,
    however many of its pairs reference it. Each set's `shingles` must be sorted.
    """
    sets_per_cell = math.ceil(SHINGLES_PER_CELL / mean_size)
    n_rows = compute_num_tasks(
        pairs.sparkSession, min(num_pairs, num_sets), sets_per_cell
    )
    row_pairs = max(num_pairs / n_rows, 1)
    n_cols = math.ceil(
        max(min(row_pairs, num_sets) / sets_per_cell, row_pairs / PAIRS_PER_CELL)
    )
    base_cell = f"pmod(xxhash64(a), {n_rows}) * {n_cols} + pmod(xxhash64(b), {n_cols})"
    keyed = pairs.withColumn("home", expr(base_cell))
    # Mitigate skew: salt the pairs of an overloaded cell across the following cells.
    spreads = keyed.groupBy("home").agg(
        expr(f"ceil(count(*) / {2 * row_pairs / n_cols}) spread")
    )
    with_spread = keyed.join(broadcast_if_small(spreads, n_rows * n_cols), "home")
    cell = f"int((home + pmod(hash(a, b), spread)) % {n_rows * n_cols}) AS cell"
    cell_ids = with_spread.selectExpr(cell, "explode(array(a, b)) AS set_id").distinct()
    sides = (
        with_spread.selectExpr(*pairs.columns, cell),
        sets.select("set_id", "shingles").join(
            prepare_lookup(cell_ids, 2 * num_pairs), "set_id"
        ),
    )
    grouped_pairs, grouped_sets = (
        group_by_block(side, "cell", n_rows * n_cols) for side in sides
    )
    output_schema = f"{pairs.schema.toDDL()}, intersection bigint, union bigint"
    return grouped_pairs.cogroup(grouped_sets).applyInArrow(
        _intersect_cell, output_schema
    )


def _intersect_cell(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    shingles = np.split(
        flatten_lists(sets["shingles"]), np.cumsum(list_lengths(sets["shingles"]))
    )
    shingles_by_id = dict(zip(sets["set_id"].to_pylist(), shingles))
    sizes = []
    for a, b in zip(
        *(map(shingles_by_id.get, pairs[column].to_pylist()) for column in "ab")
    ):
        intersection = np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
        sizes.append((intersection, len(a) + len(b) - intersection))
    intersection, union = np.array(sizes, np.int64).reshape(-1, 2).T
    result = pairs.drop_columns("cell")
    return result.append_column("intersection", [intersection]).append_column(
        "union", [union]
    )
