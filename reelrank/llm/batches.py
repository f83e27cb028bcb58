"""Helpers for applying Arrow UDFs to a column in batches of bounded byte size."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)

from reelrank.functions.arrays import slice_by_cost, list_lengths
from reelrank.validation import require_columns

SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 256
_BYTES_PER_ENTRY = 8
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text_column(df: DataFrame, column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    require_columns(df, [column], "the input")
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 4 MB, unless the session already sets a limit.

    Spark's default suits short rows; with documents it uses hundreds of megabytes per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `max_bytes` over a string or list array, never splitting a value."""
    if pa.types.is_nested(values.type):
        sizes = list_lengths(values) * _BYTES_PER_ENTRY
    else:
        sizes = np.asarray(pc.binary_length(values).fill_null(0), np.int64)
    return slice_by_cost(sizes + _BYTES_PER_ROW, max_bytes)


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about `max_bytes` of `text` per batch, never splitting a text."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], min(max_bytes, SLICE_BYTES)):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_column(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to `column` as an Arrow UDF; its output and input must have the same length."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, max_bytes):
                yield func(batch[row_slice])
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(column)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns of the same name.

    The fields are expanded with a generator so that a downstream filter does not recompute the
    struct.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    extended_df = df.withColumn(temp_col, struct)
    base_df = extended_df.drop(*extended_df.schema[temp_col].dataType.names)
    return base_df.select("*", inline(array(temp_col))).drop(temp_col)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()
