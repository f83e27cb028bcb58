"""Spark execution helpers for local DataFrames, partitioning and concurrent jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import array, coalesce
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_TASKS = 100_000


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local DataFrame, avoiding the Python tasks a parallelized list would start."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def compute_num_tasks(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Return the task count for about `work_per_task` each, at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
    )


def group_by_block(df: DataFrame, block_col: str, num_tasks: int) -> GroupedData:
    """Group by a zero-based block id, assigning blocks to partitions round-robin.

    Hash partitioning would give some tasks several blocks and leave others idle.
    """
    return df.repartitionById(min(num_tasks, MAX_TASKS), block_col).groupBy(block_col)


def fill_null_arrays(df: DataFrame) -> DataFrame:
    """Replace null arrays with empty ones; Spark's Arrow conversion is quadratic on null runs."""
    array_cols = (name for name, dtype in df.dtypes if dtype.startswith("array"))
    return df.withColumns({name: coalesce(name, array()) for name in array_cols})


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=min(len(jobs), 4)) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(job)) for job in jobs]
        return [future.result() for future in futures]
