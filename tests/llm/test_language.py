"""Test language identification: profiles against a reference, accuracy and edge cases."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelrank.execution import create_local_df
from reelrank.llm import language
from reelrank.llm.language import (
    ProfileSpace,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.helpers import rows_of
from tests.llm.made_up import EDGE_CASE_TEXTS, SYLLABLES, make_docs_df, make_prose

EXAMPLES = [(make_prose(n, 80, lang), lang) for lang in SYLLABLES for n in range(10)]


def make_examples_df(spark, rows):
    return create_local_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_examples_df(spark, EXAMPLES))


def reference_profile(space, text):
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    padded = f" {' '.join(words)} " if words else ""
    ngrams = Counter(
        padded[i : i + space.order] for i in range(len(padded) - space.order + 1)
    )
    profile = np.zeros(space.dimensions)
    for ngram, count in ngrams.items():
        vector = np.ones(space.dimensions)
        for char in ngram:
            vector = np.roll(vector, 1) * space.letter_vector(ord(char))
        profile += count.bit_length() * vector
    return profile


@pytest.mark.parametrize("order", [2, 3])
def test_profiles_match_reference(order):
    space = ProfileSpace(dimensions=100, order=order)
    texts = [
        "",
        "Ab, ab!  ÑU",
        "7",
        "a",
        "日本語 🙂",
        make_prose(1, 900),
        make_prose(2, 900, "south"),
    ]
    actual = space.bundle(pa.array(texts), np.arange(len(texts)))
    assert (actual == [reference_profile(space, text) for text in texts]).all()


def test_profiles_match_reference_for_large_alphabet():
    rng = random.Random(0)
    space = ProfileSpace(dimensions=64)
    alphabet = [chr(0x4E00 + n) for n in range(3000)]
    texts = [
        f"{''.join(rng.choices(alphabet, k=n))} {make_prose(n, 3)}" for n in range(100)
    ]
    actual = space.bundle(pa.array(texts), np.arange(len(texts)))
    assert (actual == [reference_profile(space, text) for text in texts]).all()


def test_score_is_max_cosine_similarity(model):
    texts = [
        make_prose(7, 30),
        make_prose(8, 2, "south"),
        f"{make_prose(1, 9)} {make_prose(2, 9, 'south')}",
        "Qqq",
    ]
    prototypes = {
        lang: sum(
            reference_profile(model.space, text)
            for text, label in EXAMPLES
            if label == lang
        )
        for lang in SYLLABLES
    }
    for text, actual in zip(texts, model.identify(pa.array(texts)).to_pylist()):
        profile = reference_profile(model.space, text)
        cosine, lang = max(
            (
                profile
                @ prototype
                / np.linalg.norm(profile)
                / np.linalg.norm(prototype),
                lang,
            )
            for lang, prototype in prototypes.items()
        )
        assert actual == {"lang_pred": lang, "score": pytest.approx(max(cosine, 0))}


def test_prototypes_sum_all_rows_across_partitions(spark):
    rows = [
        *EXAMPLES,
        EXAMPLES[0],
        (None, "mute"),
        ("42", "mute"),
        ("no language", None),
    ]
    model = fit_language_model(make_examples_df(spark, rows).repartition(5))
    assert model.languages == ["north", "south"]
    for lang, prototype in zip(model.languages, model.prototypes):
        profiles = [
            reference_profile(model.space, text)
            for text, label in rows
            if label == lang
        ]
        assert (prototype == sum(profiles)).all()


def test_identifies_short_unseen_texts(spark, model):
    unseen = [
        (make_prose(n, 6, lang), lang) for lang in SYLLABLES for n in range(100, 150)
    ]
    predictions = identify_language(make_examples_df(spark, unseen), model)
    assert predictions.where("lang != lang_pred").isEmpty()


def test_long_text_is_not_truncated(model):
    text = f"{make_prose(1, 300)} {make_prose(2, 100_000, 'south')}"
    assert model.identify(pa.array([text]))[0]["lang_pred"].as_py() == "south"


def test_edge_cases_are_undetermined_only_without_letters(spark, model):
    docs = make_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, "One")])
    rows = identify_language(docs.selectExpr("*", "'stale' AS score"), model).collect()
    assert len(rows) == docs.count()
    for _, text, lang, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SYLLABLES and 0 <= score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert identify_language(docs.limit(0), model).collect() == []


def test_filter_keeps_requested_languages_and_drops_unknown_scripts(spark, model):
    texts = [
        make_prose(1, 20),
        make_prose(2, 20, "south"),
        "Совсем другой выдуманный текст",
        "1 2 3",
        None,
    ]
    docs = make_docs_df(spark, enumerate(texts)).selectExpr("*", "'mine' AS lang_pred")
    assert rows_of(filter_by_language(docs, model)) == rows_of(docs)[:2]
    assert rows_of(filter_by_language(docs, model, ["south"]), "doc_id") == [(1,)]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_examples = make_examples_df(spark, [("same", "b"), ("same", "a")])
    for examples, expected in (tied_examples, "a"), (tied_examples.limit(0), "und"):
        predictions = identify_language(tied_examples, fit_language_model(examples))
        assert rows_of(predictions, "lang_pred") == [(expected,)] * 2


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_language_model(make_examples_df(spark, EXAMPLES))
