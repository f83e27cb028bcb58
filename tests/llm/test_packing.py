"""Test sequence packing: the assignment algorithm and lossless token round trips."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm.packing import (
    Piece,
    pack_balanced,
    explode_pieces,
    pack_documents,
    compute_piece_cost,
)
from reelrank.llm.tables import (
    PACKING_TOKENIZER_FILE,
    load_packing_tokenizer,
    tokenizer_path,
)
from reelrank.llm.tokenization import DocumentTokenizer
from tests.helpers import rows_of
from tests.llm.made_up import EDGE_CASE_TEXTS, make_docs_df, make_junk_text, make_prose


def reference_tokens(texts, tokenizer_file=PACKING_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_tokenization_matches_reference(name):
    rng = random.Random(1)
    fragments = [
        *"aAsSé'.,!#~1 \n\x85\u0301İΣ",
        "'ll",
        "'T",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Word",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        make_prose(1, 500),
        *(make_junk_text(seed, 100) for seed in range(3)),
    ]
    texts += ["".join(rng.choices(fragments, k=8)) for _ in range(5000)]
    tokenizer = DocumentTokenizer(tokenizer_path(name), 2, cached_words=1000)
    for _ in range(2):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_tokens(
            texts, name
        )


def test_assigns_document_by_lowest_cost_not_fewest_tokens():
    # With parity 1, the 7-token sequence costs 56, while the 4 + 4 token sequence costs only 40.
    assert pack_balanced([4, 7, 1, 4], capacity=10, parity=1) == [
        [Piece(1, 0, 7)],
        [Piece(0, 0, 4), Piece(3, 0, 4), Piece(2, 0, 1)],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40)), st.integers(1, 16))
def test_packs_each_token_once_into_fewest_sequences(lengths, capacity):
    sequences = pack_balanced(lengths, capacity, parity=8)
    packed_tokens = [
        (doc, start + n) for doc, start, size in sum(sequences, []) for n in range(size)
    ]
    assert sorted(packed_tokens) == [
        (doc, n) for doc, size in enumerate(lengths) for n in range(size)
    ]
    assert all(
        sum(piece.length for piece in pieces) <= capacity for pieces in sequences
    )
    assert len(sequences) == -(-sum(lengths) // capacity)


def reference_packing(lengths, capacity, parity):
    """Pack documents using a naive linear scan over all sequences for each piece."""
    remainders = [length % capacity for length in lengths]
    sequences = [[] for _ in range(-(-sum(remainders) // capacity))]

    def free_capacity(pieces):
        return capacity - sum(length for *_, length in pieces)

    def cost(pieces):
        return sum(length + length**2 / parity for *_, length in pieces)

    for doc_idx, remaining in sorted(
        enumerate(remainders), key=lambda entry: -entry[1]
    ):
        candidates = [
            pieces for pieces in sequences if free_capacity(pieces) >= remaining
        ]
        while remaining:
            target = (
                min(candidates, key=cost)
                if candidates
                else max(sequences, key=free_capacity)
            )
            target.append(
                (
                    doc_idx,
                    lengths[doc_idx] - remaining,
                    min(remaining, free_capacity(target)),
                )
            )
            remaining -= target[-1][-1]
    for doc_idx, length in enumerate(lengths):
        sequences += [
            [(doc_idx, n * capacity, capacity)] for n in range(length // capacity)
        ]
    return sequences


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.integers(1, 40), max_size=40),
    st.integers(1, 24),
    st.sampled_from([1, 8, 64]),
)
def test_packing_matches_reference(lengths, capacity, parity):
    assert pack_balanced(lengths, capacity, parity) == reference_packing(
        lengths, capacity, parity
    )


def test_costs_are_more_balanced_than_sequential_chunking():
    lengths = np.random.default_rng(1).integers(20, 1500, 2000)
    balanced_costs = [
        sum(compute_piece_cost(piece.length, 1024) for piece in pieces)
        for pieces in pack_balanced(lengths.tolist(), 4096, 1024)
    ]
    token_doc_ids = np.repeat(np.arange(len(lengths)), lengths)[
        : (len(balanced_costs) - 1) * 4096
    ]
    sequential_costs = [
        compute_piece_cost(np.bincount(row), 1024).sum()
        for row in token_doc_ids.reshape(-1, 4096)
    ]
    assert np.std(balanced_costs) < np.std(sequential_costs) / 4


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(0, 30_000),
        *(make_prose(n, 3 * n) for n in range(60)),
    ]
    docs = make_docs_df(spark, enumerate(texts)).selectExpr(
        "*", "1 AS group", "2 AS tokens"
    )
    pack_kwargs = {
        "tokenizer": load_packing_tokenizer(),
        "capacity": 256,
        "group_bytes": 100_000,
    }
    sequences = rows_of(pack_documents(docs, **pack_kwargs))
    assert sequences == rows_of(pack_documents(docs.repartition(3), **pack_kwargs))

    chunks_by_doc = defaultdict(dict)
    for _, n_tokens, _, tokens, pieces in sequences:
        assert len(tokens) == 4 * n_tokens <= 4 * 256
        for doc_id, start, length, doc_tokens, offset in pieces:
            assert offset == n_tokens - len(tokens) // 4
            chunks_by_doc[doc_id, doc_tokens][start], tokens = (
                tokens[: 4 * length],
                tokens[4 * length :],
            )
    restored = {
        key: b"".join(map(chunks.get, sorted(chunks)))
        for key, chunks in chunks_by_doc.items()
    }
    assert restored == {
        (n, len(ids) // 4): ids for n, ids in enumerate(reference_tokens(texts))
    }
    assert len({row[0] for row in sequences}) == len(sequences)


def test_duplicate_rows_are_distributed_across_groups(spark):
    docs = make_docs_df(spark, [(None, "the same")] * 400)
    pieces = explode_pieces(
        pack_documents(docs, load_packing_tokenizer(), group_bytes=5000)
    ).collect()
    [tokens] = reference_tokens(["the same"])
    assert [(row.doc_id, row.tokens) for row in pieces] == [(None, tokens)] * 400
    assert len({row.sequence_id for row in pieces}) > 5


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(make_docs_df(spark, []), load_packing_tokenizer()).collect()
        == []
    )
