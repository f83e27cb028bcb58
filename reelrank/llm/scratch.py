"""Temporary storage for intermediate tables, scoped to the job that uses them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from reelrank.sources.storage import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class TableStore:
    """Writes tables under a new folder on shared storage, so they survive executor loss."""

    def __init__(self, folder: str) -> None:
        self._folder = folder

    def store(
        self, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Materialize a DataFrame as Parquet and free its shuffle files right after the write."""
        spark = df.sparkSession
        path = f"{self._folder}/{uuid.uuid4().hex}"
        is_conf_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        if is_conf_unset:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.options(**(options or {})).parquet(path)
        finally:
            if is_conf_unset:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        return spark.read.schema(df.schema).parquet(path)

    def store_counted(
        self, df: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like `store`, but also return the row count, limited to rows matching `where` if set."""
        observation = Observation()
        count = F.count("*") if where is None else count_if(where)
        return (
            self.store(df.observe(observation, count.alias("rows"))),
            observation.get["rows"],
        )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[TableStore]:
    """Yield a TableStore whose tables are deleted when the context exits."""
    with scratch_folder(spark, purpose) as folder:
        yield TableStore(folder)
