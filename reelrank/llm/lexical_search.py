"""BM25 search with integer scores over a document-partitioned inverted index.

Each task indexes its own documents into segments of bounded size, so the build needs no shuffle
and very common terms cause no skew. A search shuffles only the posting lists of the query terms.
Each segment evaluates a block of queries with `posting_lists`, using corpus-wide statistics, and
returns the top k documents per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, explode, expr, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.execution import group_by_block, compute_num_tasks
from reelrank.functions.arrays import (
    flatten_lists,
    list_lengths,
    group_indices_by_value,
    to_list_array,
)
from reelrank.llm.batches import (
    map_column,
    rebatch_by_text_size,
    sanitize_text_column,
    limit_arrow_batch_size,
)
from reelrank.llm.model_store import find_model
from reelrank.llm.posting_lists import PostingList, top_k_documents
from reelrank.llm.words import split_words, string_bytes, to_binary
from reelrank.operators.joins import prepare_lookup, broadcast_if_small
from reelrank.operators.ordering import top_per_group
from reelrank.sources.storage import materialize, new_folder_path, write_with_metrics
from reelrank.sources.versioned import VersionedFolder
from reelrank.validation import require_at_least, require_columns

Batches = Iterator[pa.RecordBatch]

SEGMENT_BYTES = 12 << 20
QUERIES_PER_BLOCK = 1_000
POSTINGS_PER_TASK = 2_000_000
# A posting list is short if it covers at most this fraction of its segment's documents.
SHORT_LIST_FRACTION = 0.125

_INDEX_SCHEMA = "segment bigint, term string, places array<int>, counts array<int>, doc_ids array<bigint>"
_HITS_SCHEMA = pa.schema(dict.fromkeys(("query_id", "doc_id", "score"), pa.int64()))
# Byte normalization for terms: lowercase A-Z and replace non-alphanumeric ASCII with a space.
_ASCII_NORMALIZATION = "".join(
    char.lower() if char.isalnum() else " " for char in map(chr, range(128))
)
_TERM_BYTE_MAP = np.array([*_ASCII_NORMALIZATION.encode(), *range(128, 256)], np.uint8)


class Bm25Params(NamedTuple):
    """BM25 parameters as integers: k1 in tenths and b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50


@dataclass(frozen=True)
class LexicalIndex:
    """Inverted index over `num_docs` non-empty documents with `num_terms` term occurrences in total.

    `rows` holds one posting list per `segment` and `term`, with segment-local document indices in
    `places` and term frequencies in `counts`. Each segment also has a metadata row with a null
    term, which holds its `doc_ids` in ascending order and the document lengths in `counts`.
    """

    rows: DataFrame
    num_docs: int
    num_terms: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the index as a new version under `path`, without a shuffle."""
        stats = {"num_docs": self.num_docs, "num_terms": self.num_terms}
        with VersionedFolder(spark, path).new_version(
            kind="lexical index", **stats
        ) as staged:
            self.rows.write.parquet(staged.path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> LexicalIndex:
        """Load a saved index version, defaulting to the latest."""
        folder, stats = find_model(spark, path, "lexical index", version)
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(folder), **stats)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    data, lengths = string_bytes(texts)
    return split_words(to_binary(_TERM_BYTE_MAP.take(data), lengths).view(pa.string()))


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> LexicalIndex:
    """Index each row's full `text` under its `doc_id` and write the index to shared storage.

    Rows with a null ID or no terms, including null texts, are excluded from both the index and its
    statistics. Every other row is a separate document, even if it is a duplicate. Other columns
    are ignored, and empty input gives an empty index.
    """
    require_columns(docs, ["doc_id"], "the documents")
    require_at_least(1, segment_bytes=segment_bytes)
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        expr("bigint(doc_id) AS doc_id"), sanitize_text_column(docs).alias("text")
    )
    rows, stats = write_with_metrics(
        texts.dropna().mapInArrow(
            partial(_build_segments, segment_bytes), _INDEX_SCHEMA
        ),
        new_folder_path(docs.sparkSession, "lexical-index"),
        num_docs=expr("coalesce(sum(array_size(doc_ids)), 0)"),
        num_terms=expr(
            "coalesce(sum(if(term IS NULL, aggregate(counts, 0L, (sum, n) -> sum + n), 0)), 0)"
        ),
    )
    return LexicalIndex(rows, **stats)


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 50,
    bm25: Bm25Params = Bm25Params(),
    short_list_fraction: float = SHORT_LIST_FRACTION,
) -> DataFrame:
    """Return the `rank`, `doc_id` and `score` of the top `k` matches for each `query_id`'s `text`.

    Given N documents with L terms in total, a term with document frequency df has IDF weight
    w = floor(1000 ln((2N + 2) / (2df + 1))). A document with n terms has length norm
    m = 100 - b + (b n N) div L, and scores w ((10^9 tf) div (1000 tf + k1 m)) for each distinct
    query term with term frequency tf. Only positive scores are returned, and ties go to the
    smaller ID. `short_list_fraction` affects only performance.

    Queries with a null ID, no terms or no matches produce no rows. Rows that share an ID are
    merged into one query with all their terms. Other columns are ignored.
    """
    require_columns(queries, ["query_id"], "the queries")
    require_at_least(1, k=k)
    require_at_least(0, **bm25._asdict(), rest_of_b=100 - bm25.b_percent)
    spark = queries.sparkSession
    terms, num_blocks, term_bytes = _prepare_query_terms(queries)
    term_blocks = terms.groupBy(col("term").alias("key")).agg(
        collect_set("block").alias("blocks")
    )
    # Give metadata rows a per-segment join key to avoid null-key skew. Terms never contain a space,
    # so these keys match nothing.
    keyed_index = index.rows.withColumn(
        "key", expr("coalesce(term, concat(' ', segment))")
    )
    joined = keyed_index.join(
        broadcast_if_small(term_blocks, 1, term_bytes), "key", "left"
    ).drop("key")
    postings, metrics = write_with_metrics(
        joined.where("term IS NULL OR blocks IS NOT NULL"),
        new_folder_path(spark, "postings"),
        postings=expr(
            f"sum(bigint(size(counts)) * nvl(array_size(blocks), {num_blocks}))"
        ),
    )
    idf_ratio = f"{2 * index.num_docs + 2}D / (2 * sum(size(places)) + 1)"
    weights = postings.groupBy("term").agg(
        expr(f"floor(1000 * ln({idf_ratio})) AS weight")
    )
    weighted_terms = terms.join(prepare_lookup(weights), "term").where("weight > 0")

    num_tasks = compute_num_tasks(spark, metrics["postings"] or 0, POSTINGS_PER_TASK)
    num_shards = math.ceil(num_tasks / num_blocks)
    blocks = expr(f"explode(coalesce(blocks, sequence(0, {num_blocks - 1})))")
    cogroup_inputs = (
        postings.withColumns(
            {"block": blocks, "shard": pmod(F.hash("segment"), num_shards)}
        ),
        weighted_terms.withColumn(
            "shard", expr(f"explode(sequence(0, {num_shards - 1}))")
        ),
    )
    cell_id = expr(f"int(block * {num_shards} + shard)")
    grouped_postings, grouped_terms = (
        group_by_block(
            df.withColumn("cell", cell_id).drop("blocks"),
            "cell",
            num_shards * num_blocks,
        )
        for df in cogroup_inputs
    )
    ranker = _Ranker(index.num_docs, index.num_terms, bm25, k, short_list_fraction)
    hits = grouped_postings.cogroup(grouped_terms).applyInArrow(
        lambda rows, terms: ranker.answer(rows, terms), from_arrow_schema(_HITS_SCHEMA)
    )
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), "doc_id"], k)
    return top_hits.selectExpr("query_id", "int(rank) AS rank", "doc_id", "score")


def _prepare_query_terms(queries: DataFrame) -> tuple[DataFrame, int, int]:
    """Return each query's distinct terms and `block`, the block count, and the estimated bytes."""

    def tokenize(texts: pa.Array) -> pa.Array:
        return to_list_array(*split_terms(texts))

    term = explode(
        map_column(tokenize, sanitize_text_column(queries), "array<string>")
    ).alias("term")
    distinct_terms = (
        queries.select(expr("bigint(query_id) AS query_id"), term).dropna().distinct()
    )
    terms = materialize(distinct_terms, "query-terms")
    stats = terms.selectExpr(
        "count(DISTINCT query_id)", "nvl(sum(64 + octet_length(term)), 0)"
    )
    num_queries, term_bytes = stats.first()
    num_blocks = math.ceil(num_queries / QUERIES_PER_BLOCK) or 1
    return (
        terms.withColumn("block", pmod(F.hash("query_id"), num_blocks)),
        num_blocks,
        term_bytes,
    )


def _build_segments(segment_bytes: int, batches: Batches) -> Batches:
    for chunk_index, chunk in enumerate(rebatch_by_text_size(batches, segment_bytes)):
        segment_id = (TaskContext.get().partitionId() << 32) + chunk_index
        chunk = chunk.sort_by("doc_id")
        terms, lengths = split_terms(chunk["text"])
        terms = terms.dictionary_encode()
        doc_ids = chunk["doc_id"].filter(lengths > 0)
        lengths = lengths[lengths > 0]
        term_doc_keys = terms.indices.to_numpy().astype(np.int64) << 32
        term_doc_keys += np.repeat(np.arange(len(lengths)), lengths)
        term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
        doc_freqs = np.bincount(term_doc_keys >> 32)
        postings = {
            "segment": np.full(len(doc_freqs), segment_id),
            "term": terms.dictionary,
            "places": to_list_array(term_doc_keys.astype(np.int32), doc_freqs),
            "counts": to_list_array(term_freqs.astype(np.int32), doc_freqs),
            "doc_ids": pa.nulls(len(doc_freqs), pa.list_(pa.int64())),
        }
        rows = pa.record_batch(postings)
        yield from pa.table(rows).to_batches(10_000)
        metadata_row = (
            [segment_id],
            [None],
            [None],
            [lengths.astype(np.int32)],
            [doc_ids.to_numpy()],
        )
        yield pa.record_batch(list(metadata_row), rows.schema)


class _Ranker(NamedTuple):
    """Ranks the documents in a shard of segments against one block of queries."""

    num_docs: int
    num_terms: int
    bm25: Bm25Params
    k: int
    short_share: float

    def answer(self, rows: pa.Table, terms: pa.Table) -> pa.Table:
        terms_by_query, weights, hits = {}, {}, []
        for term_row in terms.to_pylist():
            terms_by_query.setdefault(term_row["query_id"], []).append(term_row["term"])
            weights[term_row["term"]] = term_row["weight"]
        for row_indices in group_indices_by_value(rows["segment"].to_numpy()).values():
            segment = rows.take(row_indices)
            metadata = segment.filter(segment["term"].is_null())
            doc_ids = flatten_lists(metadata["doc_ids"])
            lengths = flatten_lists(metadata["counts"])
            postings = self._scored(
                segment.filter(segment["term"].is_valid()), lengths, weights
            )
            for query_id, query_terms in terms_by_query.items():
                query_postings = [
                    postings[term] for term in query_terms if term in postings
                ]
                if top_hits := top_k_documents(
                    query_postings, self.k, self.short_share * len(doc_ids)
                ):
                    scores, doc_indices = np.array(top_hits).T
                    columns = [
                        np.full(len(top_hits), query_id),
                        doc_ids[doc_indices],
                        scores,
                    ]
                    hits.append(pa.record_batch(columns, _HITS_SCHEMA))
        return pa.Table.from_batches(hits, _HITS_SCHEMA).combine_chunks()

    def _scored(
        self, rows: pa.Table, doc_lengths: np.ndarray, weights: dict[str, int]
    ) -> dict[str, PostingList]:
        k1, b = self.bm25
        # Use Python integers because the product can overflow 64 bits.
        norms = (
            100
            - b
            + b * doc_lengths.astype(object) * self.num_docs // max(self.num_terms, 1)
        )
        doc_indices = flatten_lists(rows["places"])
        term_freqs = flatten_lists(rows["counts"]).astype(np.int64)
        tf_scores = (
            10**9
            * term_freqs
            // (1000 * term_freqs + k1 * norms.astype(np.int64)[doc_indices])
        )
        offsets = np.cumsum(list_lengths(rows["places"]))
        postings = zip(
            rows["term"].to_pylist(),
            np.split(doc_indices, offsets),
            np.split(tf_scores, offsets),
        )
        return {
            term: PostingList.of(term_doc_indices, weights[term] * term_scores)
            for term, term_doc_indices, term_scores in postings
            if term in weights
        }
