"""Pack documents into training sequences of equal length and similar compute cost.

With attention masked at document boundaries, a piece of n tokens costs n + n^2 / parity, so one
long piece costs more than many short ones of the same total length. Documents are placed longest
first, each in the lowest-cost sequence with enough space, which balances training step times.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import accumulate, islice, starmap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.execution import group_by_block
from reelrank.llm.batches import SLICE_BYTES, map_column, sanitize_text_column
from reelrank.llm.tokenization import DocumentTokenizer
from reelrank.llm.word_cache import TOKEN_ID
from reelrank.operators.ordering import repeat_rows
from reelrank.validation import require_at_least, require_columns

SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, cost double, tokens binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
# Length at which causal attention costs as much as the rest of a model with hidden size 1,024.
ATTENTION_PARITY = 12 * 1024
GROUP_BYTES = 12 << 20
_BYTES_PER_DOCUMENT = 100
_MAX_REPEATED_ROWS = 1_000


class Piece(NamedTuple):
    """A span of `length` tokens in a document, beginning at `start`."""

    document: int
    start: int
    length: int


def compute_piece_cost(length: int, parity: float) -> float:
    """Return a piece's linear plus attention cost, in units of one token's linear cost."""
    return length + length * length / parity


def pack_balanced(
    lengths: list[int], capacity: int, parity: float
) -> list[list[Piece]]:
    """Pack documents of the given lengths into the minimum number of sequences.

    Each full chunk of `capacity` tokens gets its own sequence. A document's remainder is split
    further only if it fits in no sequence, in which case it fills those with the most free space.
    """
    remainders = [length % capacity for length in lengths]
    num_sequences = -(-sum(remainders) // capacity)
    sequences = [[] for _ in range(num_sequences)]
    free_space = [capacity] * num_sequences
    costs = [0.0] * num_sequences
    cost_heap = [(0.0, seq_idx) for seq_idx in range(num_sequences)]
    # Max-heap by free space of sequences too full for the current document, kept for shorter ones.
    space_heap: list[tuple[int, int]] = []

    for doc_idx in sorted(range(len(remainders)), key=lambda i: -remainders[i]):
        remaining = remainders[doc_idx]
        while space_heap and -space_heap[0][0] >= remaining:
            seq_idx = heapq.heappop(space_heap)[1]
            heapq.heappush(cost_heap, (costs[seq_idx], seq_idx))
        while cost_heap and free_space[cost_heap[0][1]] < remaining:
            seq_idx = heapq.heappop(cost_heap)[1]
            heapq.heappush(space_heap, (-free_space[seq_idx], seq_idx))
        while remaining:
            seq_idx = heapq.heappop(cost_heap or space_heap)[1]
            piece_length = min(remaining, free_space[seq_idx])
            sequences[seq_idx].append(
                Piece(doc_idx, lengths[doc_idx] - remaining, piece_length)
            )
            remaining -= piece_length
            free_space[seq_idx] -= piece_length
            costs[seq_idx] += compute_piece_cost(piece_length, parity)
            if free_space[seq_idx]:
                heapq.heappush(cost_heap, (costs[seq_idx], seq_idx))

    for doc_idx, length in enumerate(lengths):
        for start in range(0, length - remainders[doc_idx], capacity):
            sequences.append([Piece(doc_idx, start, capacity)])
    return sequences


def _deal(docs: DataFrame, group_bytes: int) -> tuple[DataFrame, int]:
    """Hash each row to a `group` of about `group_bytes` of text; also return the group count."""
    key = xxhash64("doc_id", "text")
    sizes_df = docs.select(key.alias("key"), octet_length("text").alias("size"))
    top_k_expr = f"approx_top_k(key, {_MAX_REPEATED_ROWS}, {10 * _MAX_REPEATED_ROWS})"
    total_bytes, top_keys = sizes_df.selectExpr(
        f"sum(size + {_BYTES_PER_DOCUMENT})", top_k_expr
    ).first()
    salted_df = docs.withColumn("repeat", lit(1).cast("bigint"))
    if hot_keys := [item for item, count in top_keys if count > 1]:
        # Duplicate rows share a hash, so salt them with a copy number to avoid skewing one group.
        duplicates = docs.where(key.isin(hot_keys)).groupBy("doc_id", "text")
        copies_df = repeat_rows(
            duplicates.agg(F.count("*").alias("copies")), numbered_as="repeat"
        )
        salted_df = salted_df.where(~key.isin(hot_keys)).unionByName(copies_df)
    num_groups = math.ceil((total_bytes or 1) / group_bytes)
    return (
        salted_df.withColumn("group", pmod(F.hash(key, "repeat"), num_groups)),
        num_groups,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 4096,
    attention_parity: float = ATTENTION_PARITY,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pack every token of `docs` (doc_id, text) into sequences of at most `capacity` tokens.

    Returns one row per sequence (SEQUENCES_SCHEMA). `tokens` holds the unpadded token IDs as
    little-endian uint32 values, and `pieces` lists the document spans and their offsets in order.
    Sequence IDs are unique but not consecutive.

    A single shuffle hash-partitions the tokenized documents into groups of about `group_bytes` of
    text, which also mixes the sources. Each group wastes less than one sequence on padding.

    Null text is treated as empty and yields only the end-of-document token. Duplicate rows are
    each packed, null IDs are preserved, and documents of equal length are placed in ID order.
    Other columns are ignored, and empty input gives no sequences.
    """
    require_columns(docs, ["doc_id", "text"], "docs")
    require_at_least(1, capacity=capacity, attention_parity=attention_parity)
    require_at_least(1, group_bytes=group_bytes)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))
    token_bytes = TOKEN_ID.itemsize

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        columns = (
            (batch["doc_id"].to_pylist(), batch["tokens"].to_pylist())
            for batch in batches
        )
        group_rows = (row for batch_columns in columns for row in zip(*batch_columns))
        doc_ids, tokens = zip(
            *sorted(group_rows, key=lambda row: (row[0] is None, *row))
        )
        lengths = [len(data) // token_bytes for data in tokens]

        def to_row(sequence_id: int, pieces: list[Piece]) -> tuple:
            offsets = list(accumulate((piece.length for piece in pieces), initial=0))
            cost = sum(
                compute_piece_cost(piece.length, attention_parity) for piece in pieces
            )
            data = b"".join(
                tokens[doc][start * token_bytes : (start + n) * token_bytes]
                for doc, start, n in pieces
            )
            piece_structs = [
                (doc_ids[doc], start, n, lengths[doc], offset)
                for (doc, start, n), offset in zip(pieces, offsets)
            ]
            return sequence_id, offsets[-1], cost, data, piece_structs

        sequences = pack_balanced(lengths, capacity, attention_parity)
        rows = starmap(to_row, enumerate(sequences, key[0].as_py() << 32))
        while batch_rows := list(
            islice(rows, 1 + SLICE_BYTES // (capacity * token_bytes))
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array(batch_rows, pa.struct(schema))
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text_column(docs).alias("text")
    )
    bucketed_df, num_groups = _deal(texts, group_bytes)
    tokens = map_column(tokenizer.encode, col("text"), "binary", tokenizer.slice_bytes)
    tokenized_df = bucketed_df.select("group", "doc_id", tokens.alias("tokens"))
    return group_by_block(tokenized_df, "group", num_groups).applyInArrow(
        pack_group, SEQUENCES_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its fields, its `sequence_id` and its slice of `tokens`."""
    token_bytes = TOKEN_ID.itemsize
    piece_tokens = expr(
        f"substring(tokens, int({token_bytes} * offset + 1), int({token_bytes} * length))"
    )
    return sequences.select(inline("pieces"), "sequence_id", "tokens").withColumn(
        "tokens", piece_tokens
    )
