"""Ranking, row numbering and row replication without moving a whole table to one partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from reelrank.sources.storage import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row number in these low bits, below the partition id.
_ROW_BITS = 33
COPIES_PER_CHUNK = 1024


def top_n(df: DataFrame, measure_col: str, tie_break_col: str, n: int) -> DataFrame:
    """Return the top `n` rows by `measure_col`, with a 1-based `rank`.

    Each partition emits only its local top `n`, and the final rows are ranked in a single array.
    """
    sort_keys = f"{measure_col} IS NULL, -{measure_col}, {tie_break_col}"
    top_df = df.orderBy(desc(measure_col), tie_break_col).limit(n)
    array_df = top_df.selectExpr(
        f"sort_array(collect_list(struct({sort_keys}, struct(*) AS row))) AS rows"
    )
    return array_df.selectExpr("posexplode(rows.row)").selectExpr(
        "col.*", "pos + 1L AS rank"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int | Column,
    name: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in column `name`.

    For a constant `k`, Spark also applies the group limit before the shuffle, so a hot key
    shuffles at most `k` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(name, row_number).where(col(name) <= k)
    return top_df.withColumn(name, expr(f"bigint({name})"))


class NumberedRows(NamedTuple):
    """A DataFrame with a consecutive 0-based `idx`, and the row count of each group."""

    rows: DataFrame
    sizes: Counter[Any]

    @property
    def size(self) -> int:
        return self.sizes.total()


def number_rows(df: DataFrame, order: SortOrder, by: str | None = None) -> NumberedRows:
    """Number rows by a total `order`, restarting for each value of the low-cardinality column `by`.

    The rows are range-sorted and materialized. A row's index is its position in its partition
    plus the sizes of all preceding partitions, so only those sizes are collected to the driver.
    """
    group_cols = [by] if by else []
    sorted_df = df.orderBy(*group_cols, *order).withColumn(
        "_serial", monotonically_increasing_id()
    )
    stored_df = materialize(sorted_df, "numbered")
    partition_expr = f"int(shiftright(_serial, {_ROW_BITS}))"
    counts_df = stored_df.groupBy(expr(partition_expr), *group_cols).agg(
        expr("count(*)"), F.min("_serial")
    )

    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, *group, size, _ in sorted(
        counts_df.collect(), key=lambda row: row[-1]
    ):
        partition_sizes[partition_id] += size
        group_sizes[group[0] if by else None] += size

    sizes = (
        partition_sizes[partition_id]
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=0))
    idx = expr(f"array({offsets})[{partition_expr}] + (_serial & {2**_ROW_BITS - 1})")
    if by:
        idx -= lookup_count(
            by, dict(zip(group_sizes, accumulate(group_sizes.values(), initial=0)))
        )
    return NumberedRows(stored_df.withColumn("idx", idx).drop("_serial"), group_sizes)


def lookup_count(column: str, counts: dict[Any, int]) -> Column:
    """Look up a column's value in a small dictionary of counts, defaulting to 0."""
    count_map = create_map(*(lit(x) for entry in counts.items() for x in entry))
    count = count_map[col(column)] if counts else lit(None)
    return coalesce(count, lit(0)).cast("bigint")


def split_into_chunks(counts_df: DataFrame) -> DataFrame:
    """Split rows with a large `copies` count into chunks, numbered by `piece`.

    Above about a million copies, both the chunk size and the chunk count grow as `sqrt(copies)`.
    """
    size_expr = f"greatest({COPIES_PER_CHUNK}, ceil(sqrt(copies)))"
    chunks_df = counts_df.withColumn(
        "piece", expr(f"explode(sequence(0, (copies - 1) div {size_expr}))")
    )
    return chunks_df.withColumn(
        "copies", expr(f"least({size_expr}, copies - piece * {size_expr})")
    )


def repeat_rows(counts_df: DataFrame, numbered_as: str | None = None) -> DataFrame:
    """Repeat each row `copies` times, first splitting large counts across tasks to avoid skew.

    If `numbered_as` is given, add a column of that name with a distinct id for each copy of a row.
    """
    small_df = counts_df.where(f"copies BETWEEN 1 AND {COPIES_PER_CHUNK}").withColumn(
        "piece", lit(0)
    )
    large_df = split_into_chunks(counts_df.where(f"copies > {COPIES_PER_CHUNK}"))
    cores = counts_df.sparkSession.sparkContext.defaultParallelism
    chunks_df = small_df.unionByName(large_df.repartition(cores, "piece"))
    repeated_df = chunks_df.withColumn(
        "_copy", expr("explode(sequence(1, int(copies)))")
    )
    if numbered_as:
        repeated_df = repeated_df.withColumn(
            numbered_as, expr("shiftleft(piece, 32) + _copy")
        )
    return repeated_df.drop("copies", "piece", "_copy")
