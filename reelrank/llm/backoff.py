"""Stupid backoff language model scoring (Brants et al., 2007) using counts, a join and a sum.

A word's score is count(context + word) / count(context) for the longest context it was seen with,
multiplied by `alpha` for each backoff step. Text is split on ASCII whitespace with A-Z lowercased,
and n-grams of all orders are keyed by a single 63-bit hash.

Documents are exploded into n-grams in *chunks* of a few megabytes. Each chunk emits each distinct
n-gram only once, so frequent n-grams do not cause skew. N-grams in the same hash bucket are
shuffled as one array, which takes about half the bytes of separate rows. The hash range is
processed in multiple passes to limit peak shuffle storage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from reelrank.execution import group_by_block, compute_num_tasks
from reelrank.functions.arrays import (
    flatten_lists,
    list_element_indices,
    list_lengths,
    run_start_indices,
    to_list_array,
)
from reelrank.llm.batches import (
    slice_by_bytes,
    sanitize_text_column,
    limit_arrow_batch_size,
)
from reelrank.llm.model_store import find_model
from reelrank.llm.scratch import TableStore, scratch_tables
from reelrank.llm.words import hash_strings, ngram_hashes, split_words, sum_per_list
from reelrank.sources.storage import materialize, new_folder_path, scratch_folder
from reelrank.sources.versioned import VersionedFolder
from reelrank.validation import require_at_least, require_columns

ALPHA = 0.4
NUM_PASSES = 3
CHUNK_BYTES = 5 << 20
NGRAMS_PER_BUCKET = 3_000_000
# Key of the zero-length n-gram, whose count is the total number of words.
EMPTY_NGRAM = 0
_BYTES_PER_WORD = 6
_CHUNK_INDEX_BITS = 33
# Keep row groups small: each chunk is one large row, and readers load a whole row group at once.
_CHUNK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, log10_score double"


@dataclass(frozen=True)
class NgramCounts:
    """Counts of hashed n-grams of up to `order` words; `table` has `size` (ngram, count) rows."""

    table: DataFrame
    size: int
    order: int
    total_words: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the counts as a new version under `path`, without a shuffle."""
        metadata = {
            "size": self.size,
            "order": self.order,
            "total_words": self.total_words,
        }
        with VersionedFolder(spark, path).new_version(
            kind="n-grams", **metadata
        ) as draft:
            self.table.write.parquet(draft.path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> NgramCounts:
        """Load a saved version of the counts, defaulting to the latest."""
        folder, metadata = find_model(spark, path, "n-grams", version)
        return cls(spark.read.parquet(folder), **metadata)


@dataclass(frozen=True)
class _BucketRange:
    """A range of `count` hash buckets starting at `first`, each spanning `width` keys."""

    first: int
    count: int
    width: int

    @property
    def keys(self) -> tuple[int, int]:
        return (
            self.first * self.width,
            min((self.first + self.count) * self.width, 2**63) - 1,
        )

    def explode(self, texts: pa.Array, order: int) -> pa.RecordBatch:
        """Return one row per `bucket` with the sorted distinct `ngrams` and their `counts`."""
        min_key, max_key = self.keys
        ngrams = _compute_ngram_keys(texts, order)[0]
        ngrams = np.sort(ngrams[(ngrams >= min_key) & (ngrams <= max_key)])
        run_starts = run_start_indices(ngrams)
        ngrams, counts = ngrams[run_starts], np.diff(
            np.r_[run_starts, len(ngrams)]
        ).astype(np.int32)
        buckets = (ngrams // self.width).astype(np.int32)
        bucket_starts = run_start_indices(buckets)
        lengths = np.diff(np.r_[bucket_starts, len(buckets)])
        arrays = {
            "ngrams": to_list_array(ngrams, lengths),
            "counts": to_list_array(counts, lengths),
        }
        return pa.record_batch({"bucket": buckets[bucket_starts], **arrays})


def _plan_passes(
    texts: DataFrame, order: int, passes: int, model_size: int = 0
) -> list[_BucketRange]:
    require_at_least(1, order=order, passes=passes)
    limit_arrow_batch_size(texts.sparkSession)
    total_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    estimated_ngrams = order * total_bytes / _BYTES_PER_WORD + model_size
    buckets_per_pass = max(
        compute_num_tasks(
            texts.sparkSession, estimated_ngrams / passes, NGRAMS_PER_BUCKET
        ),
        2,
    )
    width = -(-(2**63) // (buckets_per_pass * passes))
    return [
        _BucketRange(i * buckets_per_pass, buckets_per_pass, width)
        for i in range(passes)
    ]


def _compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys (unigrams in text order, then bigrams, etc.) and word counts per text."""
    words, lengths = split_words(pc.ascii_lower(texts))
    positions = list_element_indices(lengths)[1]
    by_order = enumerate(ngram_hashes(hash_strings(words), order))
    hashes = np.concatenate(
        [hashes[positions >= context_len] for context_len, hashes in by_order]
    )
    return (hashes >> 1).view(np.int64), lengths


def _explode_texts(
    part: _BucketRange, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], CHUNK_BYTES):
            exploded = part.explode(batch["text"][row_slice], order)
            yield exploded
            if part.first == 0:
                num_words = int(split_words(batch["text"][row_slice])[1].sum())
                yield pa.record_batch(
                    [[0], [[EMPTY_NGRAM]], [[num_words]]], schema=exploded.schema
                )


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 1,
    passes: int = NUM_PASSES,
    folder: str | None = None,
) -> NgramCounts:
    """Count n-grams of one to `order` words over the full `text` of every row.

    N-grams seen fewer than `min_count` times are dropped. N-grams never span rows, null text is
    treated as empty, and duplicate rows are counted each time. The output is range-partitioned by
    hash and written to `folder`, which defaults to a new directory in shared storage.
    """

    def aggregate_bucket(exploded: pa.Table) -> pa.Table:
        ngrams = flatten_lists(exploded["ngrams"])
        sort_order = np.argsort(ngrams)
        run_starts = run_start_indices(ngrams[sort_order])
        counts = np.add.reduceat(
            flatten_lists(exploded["counts"])[sort_order], run_starts, dtype=np.int64
        )
        is_frequent = counts >= min_count
        return pa.table(
            {
                "ngram": ngrams[sort_order[run_starts[is_frequent]]],
                "count": counts[is_frequent],
            }
        )

    texts = docs.select(sanitize_text_column(docs).alias("text"))
    table_store = TableStore(
        folder or new_folder_path(docs.sparkSession, "ngram-counts")
    )
    count_dfs = []
    total_rows = 0
    for part in _plan_passes(texts, order, passes):
        exploded = texts.mapInArrow(
            partial(_explode_texts, part, order),
            "bucket int, ngrams array<bigint>, counts array<int>",
        )
        by_bucket = group_by_block(exploded, "bucket", part.count)
        count_df, num_rows = table_store.store_counted(
            by_bucket.applyInArrow(aggregate_bucket, "ngram bigint, count bigint")
        )
        count_dfs.append(count_df)
        total_rows += num_rows
    total_words = (
        count_dfs[0].where(f"ngram = {EMPTY_NGRAM}").selectExpr("sum(count)").first()[0]
        or 0
    )
    return NgramCounts(
        reduce(DataFrame.union, count_dfs), total_rows, order, total_words
    )


def _serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize documents as compressed Arrow streams, half the shuffle size of plain rows."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], CHUNK_BYTES):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write(batch[row_slice])
            yield pa.record_batch({"docs": [sink.getvalue().to_pybytes()]})


def _deserialize_chunk(docs: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(docs.as_buffer()).read_next_batch()


def _join_counts(
    chunks: DataFrame, model: NgramCounts, part: _BucketRange
) -> DataFrame:
    """Look up the model's `counts` for the distinct n-grams of each chunk and bucket, in key order.

    The keys are not shuffled back. Their sum is returned as a checksum, used to verify that the
    counts match the chunk's n-grams.
    """
    order = model.order

    def explode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, docs in zip(batch["chunk"], batch["docs"]):
                exploded = part.explode(
                    _deserialize_chunk(docs)["text"], order
                ).drop_columns("counts")
                yield exploded.append_column(
                    "chunk", pa.repeat(chunk_id, len(exploded))
                )

    def join_bucket(exploded: pa.Table, model_counts: pa.Table) -> pa.Table:
        ngrams = pa.array(flatten_lists(exploded["ngrams"]), pa.int64())
        indices = pc.index_in(ngrams, model_counts["ngram"].combine_chunks())
        counts = model_counts["count"].combine_chunks().take(indices).fill_null(0)
        lengths = list_lengths(exploded["ngrams"])
        lookup_columns = to_list_array(counts, lengths), sum_per_list(
            ngrams.to_numpy(), lengths
        )
        columns = exploded["chunk"], exploded["bucket"], *lookup_columns
        return pa.table(columns, ["chunk", "bucket", "counts", "key_sum"])

    exploded = chunks.mapInArrow(
        explode_chunks, "bucket int, ngrams array<bigint>, chunk bigint"
    )
    model_counts = model.table.where(col("ngram").between(*part.keys))
    model_counts = model_counts.withColumn(
        "bucket", expr(f"int(ngram div {part.width})")
    )
    left, right = (
        group_by_block(df, "bucket", part.count) for df in (exploded, model_counts)
    )
    output_schema = "chunk bigint, bucket int, counts array<bigint>, key_sum bigint"
    return left.cogroup(right).applyInArrow(join_bucket, output_schema)


def _compute_log_scores(
    texts: pa.Array,
    joined: pa.Table,
    order: int,
    total_words: int,
    alpha: float,
    leave_out: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and log score from `_join_counts` output sorted by bucket."""
    ngrams, lengths = _compute_ngram_keys(texts, order)
    keys, key_indices = np.unique(ngrams, return_inverse=True)
    counts = flatten_lists(joined["counts"])
    bucket_sizes = list_lengths(joined["counts"])
    if len(counts) != len(keys) or any(
        sum_per_list(keys, bucket_sizes) != joined["key_sum"].to_numpy()
    ):
        raise RuntimeError(
            "the counts that came back are not those of this chunk's n-grams"
        )
    doc_indices, positions = list_element_indices(lengths)
    context_counts = np.maximum(total_words - leave_out * lengths[doc_indices], 0)
    scores = -np.log10(context_counts + 1.0)
    for context_len in range(order):
        has_ngram = positions >= context_len
        current_indices, key_indices = np.split(key_indices, [has_ngram.sum()])
        ngram_counts = np.zeros(len(positions), np.int64)
        ngram_counts[has_ngram] = counts[current_indices]
        if leave_out:
            in_model = ngram_counts > 0
            doc_ngram_keys = (
                doc_indices[in_model] * len(counts)
                + current_indices[in_model[has_ngram]]
            )
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            ngram_counts[in_model] -= in_doc_counts[inverse]
        is_known = (ngram_counts > 0) & (context_counts > 0)
        scores[has_ngram] += math.log10(alpha)
        scores[is_known] = np.log10(ngram_counts[is_known] / context_counts[is_known])
        context_counts = np.roll(ngram_counts, 1)
    return lengths, sum_per_list(scores, lengths)


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    alpha: float = ALPHA,
    leave_out: bool = False,
    passes: int = NUM_PASSES,
) -> DataFrame:
    """Score each row of `docs` (doc_id, text) with the n-gram model.

    Returns doc_id, n_words, log10_score, log10_per_word and perplexity. `log10_score` is summed
    over all words, with shorter contexts at the start of the text. An out-of-vocabulary word scores
    alpha / (total words + 1). Set `leave_out` when scoring the model's training data to subtract
    each row's own n-grams from the counts first.

    Text that is null or has no words gets a score of 0 and null per-word metrics. Null and
    duplicate ids are kept, other columns are ignored, and empty input produces empty output.
    """
    require_columns(docs, ["doc_id", "text"], "docs")
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, got {alpha}")
    scoring_args = model.order, model.total_words, alpha, leave_out

    def score_chunk(chunk: pa.Table, joined: pa.Table) -> pa.Table:
        chunk_docs = _deserialize_chunk(chunk["docs"][0])
        lengths, scores = _compute_log_scores(
            chunk_docs["text"], joined.sort_by("bucket"), *scoring_args
        )
        return pa.table(
            {"doc_id": chunk_docs["doc_id"], "n_words": lengths, "log10_score": scores}
        )

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text_column(docs).alias("text")
    )
    parts = _plan_passes(texts, model.order, passes, model.size)
    with scratch_tables(docs.sparkSession, "backoff") as table_store:
        chunks = texts.mapInArrow(_serialize_chunks, "docs binary")
        chunks_with_ids = chunks.withColumn("chunk", monotonically_increasing_id())
        chunks = table_store.store(chunks_with_ids, _CHUNK_WRITE_OPTIONS)
        joined = [
            table_store.store(
                _join_counts(chunks, model, part), {"compression": "zstd"}
            )
            for part in parts
        ]
        grouped_chunks, grouped_counts = _group_by_chunk(
            chunks, reduce(DataFrame.union, joined)
        )
        scored_df = grouped_chunks.cogroup(grouped_counts).applyInArrow(
            score_chunk, _SCORES_SCHEMA
        )
        scores = materialize(scored_df, "backoff-scores")
    per_word_expr = "try_divide(log10_score, n_words) AS log10_per_word"
    return scores.selectExpr(
        "*", per_word_expr, "pow(10, -log10_per_word) AS perplexity"
    )


def _group_by_chunk(chunks: DataFrame, joined: DataFrame) -> list[GroupedData]:
    """Group both DataFrames by chunk id, which encodes the source partition and row index."""
    partition_id = f"shiftright(chunk, {_CHUNK_INDEX_BITS})"
    row_index = f"(chunk & {2**_CHUNK_INDEX_BITS - 1})"
    num_partitions, max_rows = (
        chunks.selectExpr(f"max({partition_id}) + 1", f"max({row_index}) + 1")
        .fillna(1)
        .first()
    )
    task_id = expr(f"int({row_index} * {num_partitions} + {partition_id})")
    keyed_dfs = (df.withColumn("task", task_id) for df in (chunks, joined))
    return [group_by_block(df, "task", num_partitions * max_rows) for df in keyed_dfs]


def score_leave_one_out(
    docs: DataFrame, order: int = 3, alpha: float = ALPHA
) -> DataFrame:
    """Run `score_documents` on each row using the n-gram counts of all other rows.

    Singleton n-grams have a count of zero once their row is excluded, so pruning them does not
    affect the scores.
    """
    with scratch_folder(docs.sparkSession, "ngram-counts") as folder:
        model = count_ngrams(docs, order, min_count=2, folder=folder)
        return score_documents(docs, model, alpha, leave_out=True)
