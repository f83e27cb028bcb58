"""Shared sources and exactly-once micro-batch handling for the streaming jobs.

Rows may arrive months late and must still be counted, so no job sets a watermark.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelrank.functions.batches import estimate_max_rows
from reelrank.sources.lines import name_lines
from reelrank.sources.storage import removing_intermediates
from reelrank.sources.versioned import AppendTable, KeyedTable, SnapshotTable

# Use RocksDB to keep unbounded state on disk. Values already set on the session take precedence.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()
_COPY_CHUNK_BYTES = 1 << 19


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under `folder` as a streaming DataFrame."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the text files under `folder` as a stream with `file_name` and `raw_line` columns."""
    return name_lines(_create_stream_reader(spark, files_per_batch).text(folder))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row per key for the lifetime of the stream.

    Streaming deduplication has no map-side step, so each task deduplicates its Arrow batches
    before the shuffle. Otherwise a row re-sent millions of times would skew a single task. Rows
    may contain large arrays, so retained rows are copied out of each batch in small chunks.
    """
    key_columns = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            indices = first_rows["_row_min"].to_numpy()
            chunk_size = estimate_max_rows(batch, _COPY_CHUNK_BYTES)
            for start in range(0, len(indices), chunk_size):
                yield batch.take(indices[start : start + chunk_size])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_columns
    )


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for unset config keys. A query copies the config on start."""
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for jobs that commit each micro-batch as a version of tables under `folder`.

    Versions are derived from the batch ID, and `output` is committed last. Replaying a batch
    after a restart is therefore idempotent: only the missing commits are written.
    """

    output: AppendTable | KeyedTable | SnapshotTable
    output_mode = "append"
    remembers_every_key = False

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` or with `availableNow` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process
        )
        with _with_default_conf(
            self.spark, _ROCKSDB_STATE_CONF if self.remembers_every_key else {}
        ):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def result(self) -> DataFrame:
        """Return the output as of the last committed batch."""
        return self.output.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in self.output.folders():
            # The output is already committed, but stateful operators must still process the batch.
            batch_df.write.format("noop").mode("append").save()
        else:
            with removing_intermediates():
                self._store(batch_df, version)

    @abstractmethod
    def _store(self, batch_df: DataFrame, version: int) -> None:
        """Commit one micro-batch. Versions start at 1; 0 is reserved for an initial table."""
