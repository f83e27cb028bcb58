"""Test phrase counts and collocations against a brute-force n-gram count on synthetic text."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest

from reelrank.execution import create_local_df
from reelrank.llm.phrases import count_phrases, mine_collocations, score_collocations
from reelrank.llm.prefix_groups import PrefixGroups, Suffixes
from tests.helpers import rows_of
from tests.llm.made_up import EDGE_CASE_TEXTS, make_prose

COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "lang_words",
    "score",
)


def count_ngrams(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = (text or "").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang, words[start:stop]] += 1
    return counts


def brute_force_phrases(rows, per_language, min_count, max_words=4):
    counts = count_ngrams(rows, max_words)
    candidates = [
        key for key, count in counts.items() if len(key[1]) >= 2 and count >= min_count
    ]
    subsumed, phrases_by_lang = set(), {}
    for lang, words in candidates:
        for subphrase in {
            words[i:j] for j in range(len(words) + 1) for i in range(j)
        } - {words}:
            if 100 * counts[lang, words] >= 80 * counts[lang, subphrase]:
                subsumed.add((lang, subphrase))
    for lang, words in set(candidates) - subsumed:
        freq = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split_counts: 2_000_000 * freq // sum(split_counts)
        )
        score = 2_000_000 * freq // (left + right)
        row = " ".join(words), freq, left, right, counts[lang, ()], score
        phrases_by_lang.setdefault(lang, []).append(
            ((-score, -freq, row[0].encode()), row)
        )
    for lang, phrases in sorted(phrases_by_lang.items()):
        yield from (
            (lang, n, *row)
            for n, (_, row) in enumerate(sorted(phrases)[:per_language], 1)
        )


def make_lang_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


def make_skewed_rows():
    rng = random.Random(0)
    parts = [
        "the",
        "The",
        "of",
        "new york",
        "New York city",
        "ﬁ 𓀀",
        "𓀀 ﬁ",
        "ka",
        "ri,",
        "ok\n",
    ]
    rows = [
        (
            rng.choice(["north", "north", "so uth", None]),
            " ".join(rng.choices(parts, k=40)),
        )
        for _ in range(150)
    ]
    return (
        rows
        + [("north", "la " * 300)] * 12
        + [("north", make_prose(n, 60)) for n in range(30)]
    )


@pytest.mark.parametrize(
    "max_words, budget", [(4, 10**6), (4, 300), (1, 300), (6, 700)]
)
def test_phrase_counts_match_brute_force_for_any_budget(spark, max_words, budget):
    actual = count_phrases(
        make_lang_df(spark, make_skewed_rows()).repartition(3), max_words, 5, budget
    )
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in count_ngrams(make_skewed_rows(), max_words).items()
        if count >= 5
    ]
    assert rows_of(actual) == sorted(expected)


def test_frequent_prefixes_are_extended_until_groups_fit_budget(spark):
    plan = PrefixGroups.plan(
        make_lang_df(spark, make_skewed_rows()).fillna("und"), 4, 400
    )
    langs, texts = zip(*make_skewed_rows())
    suffixes = Suffixes.of(
        pa.record_batch({"lang": [n or "und" for n in langs], "text": texts})
    )
    sizes = np.bincount(plan.groups_of(suffixes, 0), minlength=len(plan.prefix_words))
    assert {1, 2, 5} <= set(plan.prefix_words)
    assert (
        sizes[plan.prefix_words <= 4].max() <= 400
        and len(sizes) < 1.5 * sizes.sum() / 400
    )
    # One hot suffix exceeds the budget on its own, so it is salted across groups by task.
    assert (
        len(
            {np.bincount(plan.groups_of(suffixes, task)).argmax() for task in range(20)}
        )
        > 4
    )


@pytest.mark.parametrize("per_language", [7, 2_000])
def test_collocations_match_brute_force(spark, without_broadcasts, per_language):
    actual = mine_collocations(
        make_lang_df(spark, make_skewed_rows()), per_language, min_count=3
    )
    assert rows_of(actual, *COLUMNS) == list(
        brute_force_phrases(make_skewed_rows(), per_language, 3)
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [(lang, text) for text in EDGE_CASE_TEXTS for lang in (None, "und", "")]
    rows += [
        ("long", make_prose(1, 100_000)),
        *[("tab", "a\tb\x0bc d\x0ce f\rg h;i j:k?l!m")] * 2,
    ]
    conflicting_cols = (
        f"0 AS {name}" for name in ("phrase", "count", "score", "rank", "group")
    )
    actual = mine_collocations(
        make_lang_df(spark, rows).selectExpr("*", *conflicting_cols), min_count=2
    )
    assert rows_of(actual, *COLUMNS) == list(brute_force_phrases(rows, 2_000, 2))


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark):
    big = 2**62
    counts = {
        "": big,
        "a": big,
        "b": big,
        "c": big + 1,
        "a b": big,
        "b c": big,
        "a b c": big // 3,
    }
    rows = [
        ("x", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    counts_df = create_local_df(
        spark, rows, "lang string, phrase string, n_words int, count bigint"
    )
    assert rows_of(score_collocations(counts_df), "phrase", "cut", "score") == [
        ("a b", 1, 1_000_000),
        ("a b c", 1, 333_333),
        ("b c", 1, 999_999),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("north", "...")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert mine_collocations(make_lang_df(spark, rows)).collect() == []
