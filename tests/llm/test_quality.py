"""Test the quality classifier's solver, held-out accuracy and edge case handling."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.execution import create_local_df
from reelrank.llm.quality import (
    QualityModel,
    dual_coordinate_descent,
    fit_quality_model,
    filter_by_quality,
    log_count_ratios,
    ngram_features,
    sample_examples,
    score_quality,
)
from tests.helpers import rows_of
from tests.llm.made_up import EDGE_CASE_TEXTS, make_docs_df, make_junk_text, make_prose


def examples(ids):
    return [
        (
            n,
            (
                make_junk_text(n, 30 + n % 90)
                if n % 4 == 0
                else make_prose(n, 30 + n % 90)
            ),
        )
        for n in ids
    ]


def make_labels_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels = make_labels_df(spark, ((n, int(n % 4 > 0)) for n in range(160)))
    return fit_quality_model(make_docs_df(spark, examples(range(160))), labels)


def test_solver_finds_known_max_margin_solution():
    points = [(np.array([0]), np.array([value])) for value in (3.0, 5.0, 1.0, -2.0)]
    weights, bias = dual_coordinate_descent(
        points, np.array([1, 1, -1, -1]), 1, cost=100
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=0.1)


def test_solver_clips_dual_coefficients_at_cost():
    points = [(np.array([0]), np.array([value])) for value in (1.0, -1.0)]
    weights, bias = dual_coordinate_descent(points, np.array([1, -1]), 1, cost=0.1)
    assert (weights[0], bias) == pytest.approx((0.2, 0))


def test_log_count_ratios_compare_per_class_frequencies():
    ratios = log_count_ratios([[0, 1], [0], [1, 2]], np.array([True, True, False]))
    assert np.exp(ratios[:4]) == pytest.approx([1.5 / 0.5, 1 / 1.5, 0.5 / 1.5, 1])


def test_features_are_binary_and_independent_of_batch():
    texts = ["a b c", "c c c c c c c c c", "c c c c c c c c c c c c", ""]
    batched = ngram_features(pa.array(texts)).to_pylist()
    assert batched == [ngram_features(pa.array([text]))[0].as_py() for text in texts]
    assert batched[1] == batched[2]


def plain_features(text):
    def char_class(byte):
        char = chr(byte)
        return (
            "a"
            if char.islower() or byte > 127
            else "A" * char.isupper() or "0" * char.isdigit()
        )

    words = text.encode().split()
    shapes = [
        (
            char_class(word[0]) or word[0],
            char_class(word[-1]) or word[-1],
            word == previous,
        )
        for previous, word in zip([None, *words], words)
    ]
    ngram_specs = [
        (words, 1),
        (words, 2),
        *((shapes, length) for length in range(1, 5)),
    ]
    ngrams = (
        zip(*(tokens[n:] for n in range(length))) for tokens, length in ngram_specs
    )
    return {len(words).bit_length()}.union(*ngrams)


def test_scores_match_dense_svm_on_unhashed_ngrams():
    texts = [text for _, text in examples(range(40))]
    is_good = np.arange(24) % 4 > 0
    feature_sets = list(map(plain_features, texts))
    vocabulary = list(set().union(*feature_sets))
    indicators = np.array(
        [[name in row for name in vocabulary] for row in feature_sets]
    )
    class_freqs = [
        indicators[:24][is_good == label].mean(axis=0) + 0.5 / 6
        for label in (True, False)
    ]
    scaled = indicators * np.log(class_freqs[0] / class_freqs[1])
    inputs = np.c_[scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(40)]
    # Solve the same dual problem with full-batch projected gradient steps.
    signed = inputs[:24] * (2 * is_good - 1)[:, None]
    duals = np.zeros(24)
    kernel = signed @ signed.T
    for _ in range(20_000):
        duals = np.clip(duals + (1 - kernel @ duals) / 48, 0, 10)
    expected = 1 / (1 + 7 ** -(inputs @ (duals @ signed)))

    features = [np.array(row) for row in ngram_features(pa.array(texts)).to_pylist()]
    assert list(map(len, features)) == pytest.approx(
        list(map(len, feature_sets)), abs=1
    )
    actual = QualityModel.fit(features[:24], is_good, cost=10).scores(pa.array(texts))
    assert actual == pytest.approx(expected, abs=0.015)


def test_filter_drops_junk_and_keeps_prose_on_held_out_docs(spark, model):
    docs = make_docs_df(spark, examples(range(1000, 1100))).selectExpr(
        "*", "'mine' AS score"
    )
    filtered = filter_by_quality(docs, model)
    assert rows_of(filtered) == rows_of(docs.where("doc_id % 4 > 0"))
    assert rows_of(
        score_quality(docs, model).where("predicted = 1"), "doc_id"
    ) == rows_of(filtered, "doc_id")


def test_long_text_is_scored_without_truncation(model):
    prefix = make_prose(1, 50_000)
    clean_score, junk_score = model.scores(
        pa.array([prefix, f"{prefix} {make_junk_text(3, 50_000)}"])
    )
    assert junk_score < clean_score


def test_edge_case_and_duplicate_rows_are_scored(spark, model):
    docs = make_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, "One")])
    scored = score_quality(docs.selectExpr("*", "'stale' AS predicted"), model)
    assert scored.columns == ["doc_id", "text", "score", "predicted"]
    rows = scored.collect()
    assert len(rows) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({row.score for row in rows if row.text == "One"}) == 1
    assert len({row.score for row in rows if not row.text}) == 1
    assert score_quality(docs.limit(0), model).collect() == []


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = make_docs_df(
        spark, [*examples(range(6)), *examples([1]), (6, None), (None, "no id")]
    )
    label_rows = [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (6, 1),
        (None, 1),
        (99, 1),
    ]
    sample = sample_examples(docs, make_labels_df(spark, label_rows), max_examples=9)
    assert rows_of(sample, "doc_id", "good") == [(0, False), (1, True), (6, True)]
    assert (
        sample_examples(docs, make_labels_df(spark, label_rows), max_examples=2).count()
        == 2
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    model = fit_quality_model(
        make_docs_df(spark, examples(range(4))), make_labels_df(spark, labels)
    )
    assert model.scores(pa.array(["any text", ""])) == pytest.approx([score, score])
    assert (
        filter_by_quality(make_docs_df(spark, examples(range(4))), model, 0.9).count()
        == 4
    )
