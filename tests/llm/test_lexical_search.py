"""Test BM25 search against brute-force scoring on synthetic texts."""

import math
import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import lexical_search, posting_lists
from reelrank.llm.lexical_search import Bm25Params, LexicalIndex, build_index, search
from reelrank.llm.posting_lists import PostingList, top_k_documents
from tests.helpers import rows_of
from tests.llm.made_up import EDGE_CASE_TEXTS, make_docs_df, make_prose


def tokenize(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_bm25(docs, queries, k, k1=20, b=50):
    doc_terms = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if doc_id is not None
    ]
    doc_terms = [(doc_id, terms) for doc_id, terms in doc_terms if terms]
    num_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)
    for query_id in sorted({query_id for query_id, _ in queries} - {None}):
        query_terms = {
            term for qid, text in queries if qid == query_id for term in tokenize(text)
        }
        scored = []
        for doc_id, tf in doc_terms:
            length_norm = 100 - b + b * tf.total() * num_docs // total_terms
            score = sum(
                math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
                )
                * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in query_terms & tf.keys()
            )
            scored += [(-score, doc_id)] * (score > 0)
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, doc_id, -score


def make_queries_df(spark, rows):
    return make_docs_df(spark, rows).withColumnRenamed("doc_id", "query_id")


def as_postings(scores):
    doc_indices = sorted(scores)
    return PostingList.of(
        np.array(doc_indices, np.int32),
        np.array([scores[n] for n in doc_indices], np.int64),
    )


score_lists_strategy = st.lists(
    st.dictionaries(st.integers(0, 30), st.integers(0, 4), min_size=1)
)


@settings(deadline=None, database=None, max_examples=500)
@given(score_lists_strategy, st.integers(1, 6), st.integers(0, 31))
def test_top_k_with_skipping_matches_brute_force_including_ties(
    score_lists, k, max_short_length
):
    total_scores = sum(map(Counter, score_lists), Counter())
    expected = sorted((-score, doc_idx) for doc_idx, score in total_scores.items())[:k]
    actual = top_k_documents(list(map(as_postings, score_lists)), k, max_short_length)
    assert sorted((-score, doc_idx) for score, doc_idx in actual) == expected


def test_skips_long_posting_lists_when_short_lists_determine_top_k(monkeypatch):
    calls = []
    original_bisect = posting_lists.bisect_left
    monkeypatch.setattr(
        posting_lists,
        "bisect_left",
        lambda *args: calls.append(args) or original_bisect(*args),
    )
    common = as_postings({doc_idx: 1 + doc_idx % 3 for doc_idx in range(10_000)})
    rare = as_postings(
        {doc_idx: 100 + doc_idx // 500 for doc_idx in range(0, 10_000, 500)}
    )
    actual = top_k_documents([common, common, rare], 3, 100)
    assert (
        sorted(actual) == [(121, 8500), (122, 8000), (125, 9500)] and len(calls) <= 20
    )


@pytest.mark.parametrize(
    "short_share, bm25", [(0.125, Bm25Params()), (0, Bm25Params(12, 75))]
)
def test_search_matches_brute_force_across_segments_and_blocks(
    spark, without_broadcasts, monkeypatch, short_share, bm25
):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 8)
    monkeypatch.setattr(lexical_search, "POSTINGS_PER_TASK", 2_000)
    rng = random.Random(0)
    texts = [make_prose(n, rng.randrange(150)) + " All." for n in range(300)] + [
        make_prose(1, 20)
    ] * 150
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    queries = [(n, make_prose(n, n) + " all") for n in range(20)]
    index = build_index(make_docs_df(spark, docs).repartition(2), segment_bytes=20_000)
    results = search(index, make_queries_df(spark, queries), 7, bm25, short_share)
    assert rows_of(results) == list(brute_force_bm25(docs, queries, 7, *bm25))


def test_reloaded_index_matches_brute_force_on_edge_cases(spark, tmp_path):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (20, "ONE-two_3"),
        (20, "ONE-two_3"),
        (20, "two"),
    ]
    docs += [(2**63 - 1, make_prose(1, 100_000))]
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (20, "3 3"),
        (20, "two"),
        (21, "absent"),
    ]
    queries += [(22, make_prose(2, 5_000))]
    conflicting_columns = [
        f"0 AS {name}" for name in ("term", "segment", "score", "rank", "block")
    ]
    build_index(make_docs_df(spark, docs).selectExpr("*", *conflicting_columns)).save(
        spark, str(tmp_path)
    )
    queries_df = make_queries_df(spark, queries).selectExpr(
        "*", "0 AS doc_id", *conflicting_columns
    )
    results = search(LexicalIndex.load(spark, str(tmp_path)), queries_df, k=3)
    assert rows_of(results) == list(brute_force_bm25(docs, queries, 3))


@pytest.mark.parametrize(
    "docs, queries", [([], [(1, "a")]), ([(1, "?")], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_inputs_return_no_results(spark, docs, queries):
    results = search(
        build_index(make_docs_df(spark, docs)), make_queries_df(spark, queries)
    )
    assert (
        results.columns == ["query_id", "rank", "doc_id", "score"]
        and results.collect() == []
    )
