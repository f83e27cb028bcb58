"""Lookup joins that handle large lookup tables and skewed join keys.

Every broadcast is guarded by a size check based on `spark.sql.autoBroadcastJoinThreshold`, so
setting it to -1 disables broadcasts everywhere.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

# Spark's threshold applies to compressed file sizes, whereas the sizes here are in-memory sizes.
_MEMORY_PER_FILE_BYTE = 6
_NARROW_ROW_BYTES = 32
_MAX_HOT_KEYS = 200


def _threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def can_broadcast(
    df: DataFrame, num_rows: int, row_bytes: int = _NARROW_ROW_BYTES
) -> bool:
    """Return whether a table of `num_rows` rows is small enough to broadcast."""
    return num_rows * row_bytes <= _MEMORY_PER_FILE_BYTE * _threshold(df)


def can_broadcast_stored(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate allows a stored table to be broadcast."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= _threshold(
        df
    )


def broadcast_if_small(
    df: DataFrame, num_rows: int, row_bytes: int = _NARROW_ROW_BYTES
) -> DataFrame:
    """Hint a broadcast join for a table of known size, or a sort-merge join if it is too large.

    The explicit merge hint matters: Spark cannot estimate how much `explode` and Arrow functions
    multiply rows, and might otherwise broadcast the other, larger side.
    """
    return broadcast(df) if can_broadcast(df, num_rows, row_bytes) else df.hint("merge")


def null_safe_semi_join(df: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
    """Return the rows of `df` that match `keys` on all its columns, using null-safe equality."""
    aliased_keys = keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
    conditions = [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys.columns]
    return df.join(broadcast_if_small(aliased_keys, num_keys), conditions, "left_semi")


def prepare_lookup(aggregate: DataFrame, num_rows: int | None = None) -> DataFrame:
    """Prepare a per-key aggregate for a join with rows that may have a hot key.

    Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
    shuffle. An aggregate would keep its own partitioning and pin the hot key to one task, so it is
    rebalanced. If it is known to have few enough narrow rows, it is broadcast instead.
    """
    if num_rows is not None and can_broadcast(aggregate, num_rows):
        return broadcast(aggregate)
    return aggregate.hint("rebalance")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join `df` to `lookup` on an id, broadcasting a small lookup and otherwise salting hot keys.

    AQE detects skew from compressed sizes, so it misses the large numbers of duplicate rows that a
    raw log can contain. Instead, one pass over the join key finds the ids that would overload a
    partition. Their rows are spread across salt buckets, and their lookup rows replicated to each.
    """
    if (
        can_broadcast_stored(lookup)
        if lookup_rows is None
        else can_broadcast(lookup, lookup_rows)
    ):
        return df.join(broadcast(lookup), key, how)

    hot_keys = find_hot_keys(
        df, key, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    if not hot_keys:
        return df.join(lookup, key, how)
    cases = " ".join(
        f"WHEN {key} <=> {id_} THEN {num_salts}" for id_, num_salts in hot_keys.items()
    )
    num_salts_expr = f"CASE {cases} ELSE 1 END"
    salted_df = df.withColumn("_salt", expr(f"spark_partition_id() % {num_salts_expr}"))
    salted_lookup = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts_expr} - 1))")
    )
    return salted_df.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, key: str, num_partitions: int) -> dict[str, int]:
    """Map each hot key, as a SQL literal, to its number of salt buckets.

    A key is hot if it has more than half as many rows as an average partition.
    """
    top_k_expr = f"approx_top_k({key}, {_MAX_HOT_KEYS}, {50 * _MAX_HOT_KEYS})"
    total_rows, top_keys = df.selectExpr("count(*)", top_k_expr).first()
    salt_counts = {
        id_: math.ceil(2 * num_partitions * count / total_rows)
        for id_, count in top_keys
    }
    return {
        "NULL" if id_ is None else str(id_): n
        for id_, n in salt_counts.items()
        if n > 1
    }
