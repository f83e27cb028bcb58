"""Exact substring deduplication against earlier documents (Lee et al., 2022).

The source passages, which later documents may duplicate, are partitioned into shards of bounded
size, and each shard is indexed with a suffix automaton. Probe passages are streamed through the
automata of the shards that the `passages` module routes them to. This yields their matching
statistics, and every maximal match that meets the length threshold is removed.

The most heavily probed automata are broadcast, up to a size limit, so their probe passages need no
shuffle. Each remaining shard is replicated to as many tasks as its probe volume requires.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from reelrank.execution import MAX_TASKS, compute_num_tasks
from reelrank.functions.arrays import (
    list_element_indices,
    list_offsets,
    group_indices_by_value,
)
from reelrank.llm.batches import (
    rebatch_by_text_size,
    sanitize_text_column,
    limit_arrow_batch_size,
    with_struct_fields,
)
from reelrank.llm.passages import find_candidate_passages, find_sources, merge_spans
from reelrank.llm.scratch import TableStore, scratch_tables
from reelrank.llm.suffix_automaton import MAX_BYTES_PER_WORD, SuffixAutomaton
from reelrank.llm.words import split_words, string_bytes
from reelrank.operators.joins import prepare_lookup, broadcast_if_small
from reelrank.sources.storage import materialize
from reelrank.validation import require_at_least, require_columns

Batches = Iterator[pa.RecordBatch]

MIN_WORDS = 13
WORDS_PER_SHARD = 200_000
WORDS_PER_LANE = 2_000_000
BROADCAST_BYTES = 48 << 20
_MAX_BROADCAST_SHARDS = 64
_STREAM_BYTES = 8 << 20
# Sources are sharded in blocks of this many words, so a duplicate of a block probes one shard once.
_WORDS_KEPT_TOGETHER = 4096
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "text_hash", "start", "stop"), pa.int64())
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    words_per_shard: int = WORDS_PER_SHARD,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove from `text` any span of `min_words` or more words found in a lower-id document.

    Words are split on ASCII whitespace and compared exactly. Matching runs against the original
    input, so a span still counts as a source even if it is itself removed. Each word is removed
    with its trailing whitespace; all other formatting is preserved. Adds `n_words` (before
    removal), `n_removed`, and the `removed` spans as `start` and `stop` word offsets. Existing
    columns with these names are replaced; other columns pass through.

    No rows are dropped and no text is truncated. A null text becomes empty. Duplicates within a
    document or among rows with the same id are kept, so duplicate rows produce identical output.
    Rows with a null id are neither deduplicated nor used as sources. Empty input gives empty
    output. `docs` is scanned three times.
    """
    require_columns(docs, ["doc_id"], "the documents")
    require_at_least(1, min_words=min_words, words_per_shard=words_per_shard)
    limit_arrow_batch_size(docs.sparkSession)
    doc_id = col("doc_id").cast("bigint")
    text = sanitize_text_column(docs)
    texts = docs.select(doc_id.alias("doc_id"), text.alias("text")).where(
        "doc_id IS NOT NULL"
    )
    with scratch_tables(docs.sparkSession, "repeats") as tables:
        passages = find_candidate_passages(texts, min_words, tables)
        links = find_sources(passages, min_words, tables)
        shards = _ShardedPassages(passages, links, words_per_shard, tables)
        matches = shards.match(min_words, broadcast_bytes).groupBy(
            "doc_id", "text_hash"
        )
        spans_per_doc = matches.agg(
            expr("sort_array(collect_set(struct(start, stop)))")
        )
        temp_columns = [f"_{uuid.uuid4().hex}" for _ in range(3)]
        spans = materialize(spans_per_doc.toDF(*temp_columns), "spans")
    join_condition = [
        doc_id == spans[temp_columns[0]],
        xxhash64(text) == spans[temp_columns[1]],
    ]
    docs_with_spans = docs.join(spans, join_condition, "left")
    deduplicated = arrow_udf(_remove_spans, from_arrow_type(_RESULT_TYPE))(
        text, temp_columns[2]
    )
    return with_struct_fields(docs_with_spans, deduplicated).drop(*temp_columns)


class _ShardedPassages:
    """The materialized source and probe passages of each shard, distinguished by `is_source`."""

    def __init__(
        self,
        passages: DataFrame,
        links: DataFrame,
        words_per_shard: int,
        tables: TableStore,
    ) -> None:
        self._spark = passages.sparkSession
        self._tables = tables
        keys = ["doc_id", "start"]
        sources = links.selectExpr(
            "source_id AS doc_id", "source_start AS start"
        ).distinct()
        n_words = (
            passages.join(prepare_lookup(sources), keys)
            .selectExpr("sum(n_words)")
            .first()[0]
        )
        n_shards = compute_num_tasks(self._spark, n_words or 0, words_per_shard)
        source_shard, probe_shard = (
            f"int(pmod(xxhash64({doc_id}, {start} div {_WORDS_KEPT_TOGETHER}), {n_shards})) AS shard"
            for doc_id, start in (keys, ("source_id", "source_start"))
        )
        assignments = sources.selectExpr(*keys, source_shard, "true AS is_source")
        assignments = assignments.union(
            links.selectExpr(*keys, probe_shard, "false").distinct()
        )
        self._rows = tables.store(passages.join(prepare_lookup(assignments), keys))
        size_bytes = f"n_words * {MAX_BYTES_PER_WORD} + octet_length(text)"
        self._sizes, self._count = tables.store_counted(
            self._rows.groupBy("shard").agg(
                expr(f"sum(if(is_source, {size_bytes}, 0)) AS max_bytes"),
                expr("sum(if(is_source, 0, n_words)) AS traffic"),
            )
        )

    def match(self, min_words: int, broadcast_bytes: int) -> DataFrame:
        """Materialize the maximal matches of all probes as `start` and `stop` word offsets."""
        hot_shards = self._sizes.orderBy(desc("traffic"), "shard").take(
            _MAX_BROADCAST_SHARDS
        )
        cumulative_bytes = accumulate(row.max_bytes for row in hot_shards)
        broadcast_ids = [
            row.shard
            for row, total in zip(hot_shards, cumulative_bytes)
            if total <= broadcast_bytes
        ]
        hot_rows = self._rows.where(col("shard").isin(broadcast_ids))
        automata = self._spark.sparkContext.broadcast(
            _build_automata(hot_rows.where("is_source"))
        )
        try:
            map_side_matches = hot_rows.where("NOT is_source").mapInArrow(
                partial(_match_broadcast, automata, min_words),
                from_arrow_schema(_MATCH_SCHEMA),
            )
            remaining_shards = self._sizes.where(~col("shard").isin(broadcast_ids))
            return self._tables.store(
                map_side_matches.union(
                    self._stream_in_lanes(remaining_shards, min_words)
                )
            )
        finally:
            automata.destroy()

    def _stream_in_lanes(self, shards: DataFrame, min_words: int) -> DataFrame:
        salt_counts = shards.selectExpr(
            "shard", f"ceil(traffic / {WORDS_PER_LANE}) AS lanes"
        )
        probe_salt = "array(pmod(xxhash64(doc_id, start, text_hash), lanes))"
        salted = self._rows.join(
            broadcast_if_small(salt_counts, self._count), "shard"
        ).withColumn(
            "lane",
            expr(f"explode(if(is_source, sequence(0, lanes - 1), {probe_salt}))"),
        )
        n_tasks = min(
            salt_counts.selectExpr("sum(lanes - 1) + max(shard) + 1").first()[0] or 1,
            MAX_TASKS,
        )
        task_id = expr(f"if(lane = 0, shard, pmod(hash(shard, lane), {n_tasks}))")
        partitioned = salted.withColumn("task", task_id).repartitionById(
            n_tasks, "task"
        )
        return partitioned.groupBy("task", "shard", "lane").applyInArrow(
            lambda group: _match_partition(group, min_words),
            from_arrow_schema(_MATCH_SCHEMA),
        )


def _build_automata(sources: DataFrame) -> dict[int, tuple]:
    """Build each shard's automaton on the executors and collect its fields to the driver."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        fields = pickle.dumps(tuple(SuffixAutomaton.of(shard)))
        return pa.table({"shard": shard["shard"][:1], "fields": [fields]})

    partitioned = sources.repartitionById(
        sources.sparkSession.sparkContext.defaultParallelism, "shard"
    )
    automata = partitioned.groupBy("shard").applyInArrow(
        build_automaton, "shard int, fields binary"
    )
    return {shard: pickle.loads(fields) for shard, fields in automata.collect()}


def _match_broadcast(automata: Broadcast, min_words: int, batches: Batches) -> Batches:
    for chunk in rebatch_by_text_size(batches, _STREAM_BYTES):
        for shard, indices in group_indices_by_value(chunk["shard"].to_numpy()).items():
            yield _find_maximal_matches(
                SuffixAutomaton(*automata.value[shard]), chunk.take(indices), min_words
            )


def _match_partition(partition: pa.Table, min_words: int) -> pa.Table:
    is_source = partition["is_source"].to_numpy()
    automaton = SuffixAutomaton.of(partition.filter(is_source))
    chunks = rebatch_by_text_size(
        partition.filter(~is_source).to_batches(), _STREAM_BYTES
    )
    return pa.Table.from_batches(
        (_find_maximal_matches(automaton, chunk, min_words) for chunk in chunks),
        _MATCH_SCHEMA,
    )


def _find_maximal_matches(
    automaton: SuffixAutomaton, probes: pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    """Return matches of at least `min_words` words that the next word does not extend."""
    words, counts = split_words(probes["text"])
    match_lengths = automaton.matching_statistics(
        words, counts, probes["doc_id"].to_numpy()
    )
    ends = np.flatnonzero(
        (match_lengths >= min_words) & (np.roll(match_lengths, -1) <= match_lengths)
    )
    row_indices, positions = list_element_indices(counts)
    stops = probes["start"].to_numpy()[row_indices[ends]] + positions[ends] + 1
    doc_keys = probes.select(["doc_id", "text_hash"]).take(row_indices[ends])
    return pa.record_batch(
        [*doc_keys.columns, stops - match_lengths[ends], stops], _MATCH_SCHEMA
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, sizes = string_bytes(texts)
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    offsets = list_offsets(sizes)
    follows_boundary = np.roll(is_space, 1)
    follows_boundary[offsets[sizes > 0]] = True
    word_starts = np.flatnonzero(follows_boundary & ~is_space)
    starts_per_text = np.split(word_starts, word_starts.searchsorted(offsets[1:]))
    rows = []
    for offset, end, starts, text_spans in zip(
        offsets, offsets + sizes, starts_per_text, merge_spans(spans)
    ):
        bounds = [
            offset,
            *(
                starts[i] if i < len(starts) else end
                for span in text_spans
                for i in span
            ),
            end,
        ]
        remaining_text = b"".join(
            data[start:stop] for start, stop in batched(bounds, 2)
        )
        rows.append(
            (
                remaining_text,
                len(starts),
                sum(stop - start for start, stop in text_spans),
                text_spans,
            )
        )
    return pa.array(rows, _RESULT_TYPE)
