"""Helpers for writing Parquet output and materializing intermediate tables in shared storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelrank.sources.filesystem import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_running_writes: Counter[SparkSession] = Counter()
_writes_lock = Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors; it must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="reelrank-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    folder = ManagedFolder(spark, get_shared_root(spark), prefix)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


@contextmanager
def removing_intermediates() -> Iterator[None]:
    """On exit, delete the block's `new_folder_path` folders, including via `run_concurrently`.

    Results read lazily from these folders, so write or collect them inside the block.
    """
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path under the shared folder and delete it on exit."""
    folder = ManagedFolder(spark, get_shared_root(spark), prefix)
    try:
        yield folder.path
    finally:
        folder.remove()


def mark_checkpoint(spark: SparkSession, rdd: RDD) -> Callable[[], None]:
    """Mark an RDD for checkpointing and return a callback that deletes the checkpoint.

    The next job writes it to the shared folder. Unlike a table, it preserves the partitioning.
    """
    sc = spark.sparkContext
    root = get_shared_root(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    rdd.checkpoint()
    cleaner, rdd_id = sc._jsc.sc().cleaner(), rdd.id()
    return lambda: (
        cleaner.get().doCleanCheckpoint(rdd_id) if cleaner.isDefined() else None
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any write runs, unless the session sets it explicitly."""
    with _writes_lock:
        manages_setting = (
            spark in _running_writes or spark.conf.get(CLEANUP_SETTING, None) is None
        )
        if manages_setting:
            spark.conf.set(CLEANUP_SETTING, "true")
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if manages_setting:
            with _writes_lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(CLEANUP_SETTING)


def write_parquet(table: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet to a path that does not exist yet, and clean up the query's shuffle files."""
    # Factor values rarely repeat, and attempting dictionary encoding doubles the write time.
    writer = table.write.option("parquet.enable.dictionary#factors.list.element", False)
    with freeing_shuffles(table.sparkSession):
        writer.parquet(path, partitionBy=partition_by)


def write_table(
    table: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a table with `write_parquet` and return a DataFrame that reads it back."""
    write_parquet(table, path, partition_by)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_with_metrics(
    table: DataFrame, path: str, partition_by: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `write_table`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    written_df = write_table(
        table.observe(observation, *metric_cols), path, partition_by
    )
    return written_df, observation.get


def materialize(table: DataFrame, prefix: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so it is computed only once.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return write_table(table, new_folder_path(table.sparkSession, prefix))


def is_stored(table: DataFrame) -> bool:
    """Return whether a table only projects or filters a Parquet scan, so needs no materializing."""
    plan = table._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def materialize_with_count(table: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    path = new_folder_path(table.sparkSession, prefix)
    written_df, metrics = write_with_metrics(table, path, rows=count("*"))
    return written_df, metrics["rows"]
