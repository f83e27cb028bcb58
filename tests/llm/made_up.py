"""Synthetic test texts, including generators for two artificial languages."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from reelrank.execution import create_local_df

SYLLABLES = {
    "north": "ka ri sto vel mun ok ski tar hel gru".split(),
    "south": "ña lu bé zo qui dia pe xo fá me".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    " two  WORDS ",
    "no\u00a0break and\u2003wide spaces, a\x00nul and a\x1cseparator",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301",
    "日本語のテキスト 🙂🙂 𓀀",
    "12345 !!! ...",
    "x" * 20_000,
]


def make_prose(seed, num_words, language="north"):
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, words))


def make_junk_text(seed, num_words):
    words = make_prose(seed, num_words).split()
    corrupted_variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        [words[i // 15] for i in range(num_words)],
    ]
    return " ".join(corrupted_variants[seed % len(corrupted_variants)])


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def words_of(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def make_docs_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id bigint, text string")
