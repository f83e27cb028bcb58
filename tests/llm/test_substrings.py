"""Test substring deduplication against a brute-force sliding-window index on synthetic text."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import passages, substrings
from reelrank.llm.scratch import scratch_tables
from reelrank.llm.substrings import remove_duplicate_substrings
from reelrank.llm.suffix_automaton import MAX_BYTES_PER_WORD, SuffixAutomaton
from reelrank.llm.words import split_words
from tests.helpers import sort_rows, rows_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    make_prose,
)


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_dedup(rows, width):
    def sliding_windows(words):
        return enumerate(zip(*(words[n:] for n in range(width))))

    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in sliding_windows(words_in(text)):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed = words_in(text), set()
        for start, window in sliding_windows(words):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed.update(range(start, start + width))
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, len(words), len(removed), remaining_words, sorted(removed)


def assert_equals_brute_force(docs, rows, width, **settings):
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            words_in(row.text),
            [position for span in row.removed for position in range(*span)],
        )
        for row in remove_duplicate_substrings(docs, width, **settings).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, width))


def make_overlapping_docs():
    rng = random.Random(0)
    shared = make_prose(1000, 40)
    texts = [make_prose(n, rng.choice([5, 60, 700])) for n in range(30)]
    texts += [apply_random_edits(texts[n], n, 4) for n in range(10)] + texts[:5] * 2
    texts += [
        f"{make_prose(n, 9)}\n{shared}\t{make_prose(-n, 9)}" for n in range(100, 140)
    ]
    for length in range(10, 17):
        excerpts = ((rng.choice(texts).split(), rng.randrange(40)) for _ in range(12))
        texts.append(
            " ".join(
                word
                for words, start in excerpts
                for word in words[start : start + length]
            )
        )
    return list(zip(rng.sample(range(-100, 100), len(texts)), texts))


short_text_strategy = st.lists(st.sampled_from("abc"), max_size=12).map(" ".join)
numbered = st.lists(
    st.tuples(st.integers(0, 4), short_text_strategy), min_size=1, max_size=6
)


@settings(deadline=None, database=None, max_examples=300)
@given(numbered.filter(lambda rows: all(text for _, text in rows)), numbered)
def test_matching_statistics_return_longest_match_in_earlier_documents(
    source_docs, query_docs
):
    automaton = SuffixAutomaton.of(
        pa.table(list(zip(*source_docs)), ["doc_id", "text"])
    )
    doc_ids, texts = zip(*query_docs)
    expected = []
    for doc_id, text in query_docs:
        earlier = [
            "".join(source.split())
            for source_id, source in source_docs
            if source_id < doc_id
        ]
        letters = "".join(text.split())
        for stop in range(1, len(letters) + 1):
            suffixes = (letters[start:stop] for start in range(stop))
            expected.append(
                next((len(s) for s in suffixes if any(s in e for e in earlier)), 0)
            )
    actual = automaton.matching_statistics(
        *split_words(pa.array(texts)), np.array(doc_ids)
    )
    assert actual.tolist() == expected
    max_bytes = sum(
        len(text.split()) * MAX_BYTES_PER_WORD + len(text) for _, text in source_docs
    )
    assert sum(part.nbytes for part in automaton) <= max_bytes


@pytest.mark.parametrize("broadcast_bytes", [0, 60_000, substrings.BROADCAST_BYTES])
def test_matches_brute_force_for_any_broadcast_budget(
    spark, without_broadcasts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(substrings, "WORDS_PER_LANE", 300)
    monkeypatch.setattr(passages, "WINDOWS_PER_PASSAGE", 50)
    monkeypatch.setattr(passages, "CHUNK_BYTES", 5_000)
    docs = make_docs_df(spark, make_overlapping_docs()).repartition(3)
    settings = {"words_per_shard": 300, "broadcast_bytes": broadcast_bytes}
    assert_equals_brute_force(docs, make_overlapping_docs(), 13, **settings)


@pytest.mark.parametrize("width", [1, 7])
def test_two_word_vocabulary_matches_brute_force(spark, width):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("aA", k=rng.randrange(25)))) for n in range(30)]
    assert_equals_brute_force(make_docs_df(spark, rows), rows, width)


def test_edge_case_rows_match_brute_force(spark):
    long = make_prose(1, 100_000)
    short = make_prose(2, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, long),
        (51, apply_random_edits(long, 1, 9)),
        (52, "la " * 5000),
    ]
    rows += [
        (None, short),
        (None, long[:900]),
        (60, short),
        (60, f"{short} {short}"),
        (60, "Hi"),
    ]
    rows += [
        (61, short),
        (61, short),
        (61, f"{make_prose(3, 40)} {short}"),
        (2**63 - 1, "la la la"),
    ]
    assert_equals_brute_force(make_docs_df(spark, rows), rows, 3)


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c d"), (2, " x\ty\n\na  b\nc z\n"), (3, "b c d")]
    conflicting_cols = (
        f"7 AS {name}" for name in ("start", "spans", "text_hash", "shard", "n_words")
    )
    result = remove_duplicate_substrings(
        make_docs_df(spark, rows).selectExpr("*", *conflicting_cols), min_words=3
    )
    assert len(result.columns) == 9
    assert rows_of(
        result, "doc_id", "text", "n_words", "removed", "start", "text_hash"
    ) == [
        (1, "a b c d", 4, [], 7, 7),
        (2, " x\ty\n\nz\n", 6, [(2, 5)], 7, 7),
        (3, "", 3, [(0, 3)], 7, 7),
    ]


@pytest.mark.parametrize("rows", [[], [(1, make_prose(1, 50)), (2, make_prose(2, 50))]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert (
        rows_of(
            remove_duplicate_substrings(make_docs_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_candidates_are_limited_to_shared_text_and_have_few_sources(spark):
    shared = make_prose(0, 30)
    docs = make_docs_df(
        spark, [(n, f"{make_prose(n, 200)} {shared}") for n in range(1, 600)]
    )
    with scratch_tables(spark, "test") as tables:
        candidates = passages.find_candidate_passages(docs, 13, tables)
        assert candidates.selectExpr("sum(n_words)").first()[0] < 600 * (30 + 13)
        source_links = passages.find_sources(candidates, 13, tables)
        assert source_links.count() < 2 * 600
