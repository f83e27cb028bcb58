"""Find candidate duplicate passages in a corpus and the source passages to compare them with.

Comparing every document with every shard of the corpus would be quadratic. Two fingerprinting
passes narrow the search. They only generate candidates and never decide what is removed.

1. Winnowing (Schleimer et al., 2003) gives each window of words an *anchor*, the minimum hash of
   its shorter n-grams. Identical windows have the same anchor and adjacent windows usually share
   one, so about one row per five words is enough to find all potentially duplicated text. That
   text is split into *passages*.
2. Window fingerprints link each passage to its *sources*, which are passages of earlier documents.

In both passes, each task resolves matches locally where it can and shuffles one row per
fingerprint. A passage shared by a third of all documents therefore causes no shuffle skew.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, first, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.functions.arrays import list_element_indices, list_lengths
from reelrank.llm.batches import rebatch_by_text_size
from reelrank.llm.scratch import TableStore, scratch_tables
from reelrank.llm.words import hash_strings, ngram_hashes, split_words

Batches = Iterator[pa.RecordBatch]

WINDOWS_PER_PASSAGE = 256
CHUNK_BYTES = 2 << 20
_PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "start": "int32",
        "n_words": "int32",
        "text": "utf8",
        "text_hash": "int64",
    }
)


def find_candidate_passages(
    texts: DataFrame, width: int, tables: TableStore
) -> DataFrame:
    """Materialize passages covering every window of `width` words shared by at least two texts.

    Each passage has a `doc_id`, the document's `text_hash`, a `start` word offset, `n_words` and
    its `text`, with whitespace normalized to single spaces.
    """
    with scratch_tables(texts.sparkSession, "anchors") as scratch:
        schema = (
            "anchor bigint, doc_id bigint, start int, stop int, is_repeated boolean"
        )
        anchors = scratch.store(
            texts.mapInArrow(partial(_select_anchors, width), schema)
        )
        anchor_counts = anchors.where("anchor IS NOT NULL").withColumn(
            "holders", count("*").over(Window.partitionBy("anchor"))
        )
        duplicate_anchors = anchors.where("is_repeated").union(
            anchor_counts.where("holders > 1 AND NOT is_repeated").drop("holders")
        )
        spans = expr("sort_array(collect_set(struct(start, stop))) AS spans")
        candidate_spans = tables.store(duplicate_anchors.groupBy("doc_id").agg(spans))
    candidate_docs = texts.join(candidate_spans, "doc_id").withColumn(
        "text_hash", xxhash64("text")
    )
    passages = candidate_docs.mapInArrow(
        partial(_extract_passages, width), from_arrow_schema(_PASSAGE_SCHEMA)
    )
    return tables.store(passages.distinct())


def find_sources(passages: DataFrame, width: int, tables: TableStore) -> DataFrame:
    """Materialize links from passages (`doc_id`, `start`) to sources (`source_id`, `source_start`).

    Barring 64-bit fingerprint collisions, every window that also occurs in a document with a
    smaller ID is contained in one of its passage's sources.
    """
    with scratch_tables(passages.sparkSession, "windows") as scratch:
        schema = "window bigint, doc_id bigint, start int, source_id bigint, source_start int"
        passage_texts = passages.select("doc_id", "start", "text")
        fingerprints = scratch.store(
            passage_texts.mapInArrow(partial(_fingerprint_windows, width), schema)
        )
        window_spec = Window.partitionBy("window").orderBy("doc_id", "start")
        running_frame = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        global_links = fingerprints.where("window IS NOT NULL").select(
            "doc_id",
            "start",
            first("doc_id").over(running_frame),
            first("start").over(running_frame),
        )
        links = fingerprints.where("window IS NULL").drop("window").union(global_links)
        return tables.store(links.where("source_id < doc_id").distinct())


def merge_spans(spans: pa.Array) -> list[list[tuple[int, int]]]:
    """Merge adjacent or overlapping intervals in each sorted list of (`start`, `stop`) spans."""
    row_indices = list_element_indices(list_lengths(spans))[0]
    flat_spans = spans.flatten()
    starts, stops = (flat_spans.field(name).to_numpy() for name in ("start", "stop"))
    running_max = np.maximum.accumulate((row_indices << 32) + stops)
    is_new_span = (row_indices << 32) + starts > np.r_[-1, running_max][:-1]
    stops = (running_max - (row_indices << 32))[np.roll(is_new_span, -1)]
    merged = [[] for _ in range(len(spans))]
    for row_idx, *span in zip(
        row_indices[is_new_span].tolist(), starts[is_new_span].tolist(), stops.tolist()
    ):
        merged[row_idx].append(tuple(span))
    return merged


def _compute_window_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per word, the hash of the `width` words ending there, its text index and position."""
    words, counts = split_words(texts)
    return deque(ngram_hashes(hash_strings(words), width), 1)[0], *list_element_indices(
        counts
    )


def _select_anchors(width: int, batches: Batches) -> Batches:
    """Yield a word span per run of same-anchor windows; `anchor` is null for repeats in a chunk."""
    ngram_size = max(width // 2, 1)
    for chunk in rebatch_by_text_size(batches, CHUNK_BYTES):
        hashes, row_indices, positions = _compute_window_hashes(
            chunk["text"], ngram_size
        )
        min_hashes = hashes.copy()
        for lag in range(1, width - ngram_size + 1):
            np.minimum(min_hashes[lag:], hashes[:-lag], out=min_hashes[lag:])
        is_full = positions >= width - 1
        min_hashes = min_hashes[is_full]
        row_indices = row_indices[is_full]
        starts = positions[is_full] - (width - 1)
        run_starts = np.flatnonzero(
            (min_hashes != np.roll(min_hashes, 1)) | (starts == 0)
        )
        stops = (
            starts[run_starts]
            + np.diff(run_starts, append=len(min_hashes))
            + (width - 1)
        )
        distinct = np.unique_all(min_hashes[run_starts])
        is_duplicate = distinct.indices[distinct.inverse_indices] != np.arange(
            len(run_starts)
        )
        columns = {
            "anchor": pa.array(
                min_hashes[run_starts].view(np.int64), mask=is_duplicate
            ),
            "doc_id": chunk["doc_id"].take(row_indices[run_starts]),
            "start": starts[run_starts].astype(np.int32),
            "stop": stops.astype(np.int32),
            "is_repeated": distinct.counts[distinct.inverse_indices] > 1,
        }
        yield pa.record_batch(columns)


def _extract_passages(width: int, batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        keys = (batch[name].to_pylist() for name in ("doc_id", "text_hash"))
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        for doc_id, text_hash, text, spans in zip(
            *keys, texts, merge_spans(batch["spans"])
        ):
            words = text.split()
            for span_start, stop in spans:
                # Rows with the same ID share spans, so a span may extend past the end of this text.
                for start in range(
                    span_start, min(stop, len(words)) - width + 1, WINDOWS_PER_PASSAGE
                ):
                    passage_words = words[
                        start : min(stop, start + WINDOWS_PER_PASSAGE + width - 1)
                    ]
                    rows.append(
                        (
                            doc_id,
                            start,
                            len(passage_words),
                            b" ".join(passage_words),
                            text_hash,
                        )
                    )
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), _PASSAGE_SCHEMA)


def _fingerprint_windows(width: int, batches: Batches) -> Batches:
    """Yield links for windows with a source in the same chunk, and fingerprints for the rest."""
    for chunk in rebatch_by_text_size(batches, CHUNK_BYTES):
        chunk = chunk.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_ids = chunk["doc_id"].to_numpy()
        starts = chunk["start"].to_numpy()
        hashes, row_indices, positions = _compute_window_hashes(chunk["text"], width)
        hashes = hashes[positions >= width - 1]
        row_indices = row_indices[positions >= width - 1]
        distinct = np.unique_all(hashes)
        source_indices = row_indices[distinct.indices][distinct.inverse_indices]
        has_local_source = doc_ids[source_indices] < doc_ids[row_indices]
        columns = {
            "window": pa.array(hashes.view(np.int64), mask=has_local_source),
            "doc_id": doc_ids[row_indices],
            "start": starts[row_indices],
            "source_id": pa.array(doc_ids[source_indices], mask=~has_local_source),
            "source_start": pa.array(starts[source_indices], mask=~has_local_source),
        }
        deduplicated = (
            pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
        )
        yield from deduplicated.to_batches()
