"""Test Stupid Backoff scoring against a word-by-word reference implementation."""

import math
from collections import Counter

import pytest

from reelrank.llm import backoff
from reelrank.llm.backoff import count_ngrams, score_leave_one_out, score_documents
from tests.helpers import assert_same_rows, rows_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    make_prose,
    words_of,
)


def ngram_counts(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        for end in range(1, len(words) + 1):
            counts.update(
                tuple(words[end - n : end]) for n in range(min(order, end) + 1)
            )
    return counts


def word_score(counts, ngram):
    if not ngram:
        return 1 / (counts[()] + 1)
    if counts[ngram]:
        return counts[ngram] / counts[ngram[:-1]]
    return 0.4 * word_score(counts, ngram[1:])


def expected_row(doc_id, text, counts, order):
    words = tuple(words_of(text))
    ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
    log_score = math.fsum(math.log10(word_score(counts, ngram)) for ngram in ngrams)
    per_word_metrics = (
        (log_score / len(words), 10 ** (-log_score / len(words)))
        if words
        else (None, None)
    )
    return doc_id, len(words), log_score, *per_word_metrics


def test_score_matches_hand_computed_example(spark):
    model = count_ngrams(make_docs_df(spark, [(1, "a b c"), (2, "A b d")]), passes=1)
    assert (model.total_words, model.size) == (6, 1 + 4 + 3 + 2)
    _, num_words, score, *_ = score_documents(
        make_docs_df(spark, [(7, "a b c b z")]), model
    ).first()
    assert (num_words, 10**score) == (
        5,
        pytest.approx(2 / 6 * 1 * 1 / 2 * 0.16 * 2 / 6 * 0.064 / 7),
    )


def test_leave_one_out_scores_match_reference(spark, monkeypatch):
    monkeypatch.setattr(backoff, "CHUNK_BYTES", 2000)
    texts = [*EDGE_CASE_TEXTS, make_prose(0, 20_000), "ka " * 10_000]
    texts += [apply_random_edits(make_prose(n % 5, 80), n, n) for n in range(20)]
    rows = [*enumerate(texts), (3, "One"), (None, "no id")]
    docs = make_docs_df(spark, rows).selectExpr("*", "1 AS chunk", "2 AS perplexity")
    counts = ngram_counts([text for _, text in rows], 3)
    expected = [
        expected_row(*row, counts - ngram_counts(row[1:], 3), 3) for row in rows
    ]
    assert_same_rows(score_leave_one_out(docs).collect(), expected)


def test_pruned_higher_order_model_scores_unseen_texts(spark):
    corpus = [apply_random_edits(make_prose(n % 3, 200), n, 30) for n in range(12)]
    rows = [
        (1, make_prose(1, 200)),
        (2, make_prose(50, 200)),
        (3, make_prose(50, 200, "south")),
    ]
    model = count_ngrams(
        make_docs_df(spark, enumerate(corpus)), order=5, min_count=3, passes=2
    )
    counts = Counter(
        {ngram: n for ngram, n in ngram_counts(corpus, 5).items() if n >= 3}
    )
    actual = rows_of(score_documents(make_docs_df(spark, rows), model, passes=1))
    assert_same_rows(actual, [expected_row(*row, counts, 5) for row in rows])
    assert actual == sorted(actual, key=lambda row: row[4])


def test_empty_input_returns_no_scores(spark):
    assert score_leave_one_out(make_docs_df(spark, [])).collect() == []
