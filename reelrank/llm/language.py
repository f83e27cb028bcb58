"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram vector is the element-wise product
(binding) of its letter vectors, each rotated by the number of letters that follow it. A text
profile is the sum (bundle) of its n-gram vectors, and a language prototype is the sum of its text
profiles. A text is assigned the language whose prototype has the highest cosine similarity.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from reelrank.functions.arrays import run_start_indices, to_matrix
from reelrank.llm.batches import (
    slice_by_bytes,
    map_column,
    to_struct_array,
    sanitize_text_column,
    limit_arrow_batch_size,
    with_struct_fields,
)
from reelrank.llm.model_store import load_arrays, save_arrays
from reelrank.validation import require_at_least, require_columns

UNDETERMINED = "und"
MIN_COSINE = 0.1
MAX_LANGUAGES = 2_000
_SLICE_BYTES = 1 << 18
_NGRAMS_PER_PRODUCT = 256
# Recomputing an n-gram vector costs about as much as adding it to this many groups.
_BINDING_COST = 128
_SPACE_CODE_POINT = ord(" ")


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet as code points, and each letter's alphabet index and text index.

    Letters are lowercased. Runs of non-letters and text boundaries collapse to a single separator
    with alphabet index 0.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    code_points = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(padded)
    )
    unique_points = np.flatnonzero(np.bincount(code_points)).tolist()
    alphabet = np.array(
        [_SPACE_CODE_POINT, *(cp for cp in unique_points if chr(cp).isalpha())]
    )
    alphabet_index = np.zeros(unique_points[-1] + 1, np.int32)
    alphabet_index[alphabet] = np.arange(len(alphabet))
    letters = alphabet_index[code_points]
    keep_mask = letters > 0
    keep_mask[1:] |= (letters[:-1] > 0) | (text_indices[1:] != text_indices[:-1])
    keep_mask[0] = True
    return alphabet, letters[keep_mask], text_indices[keep_mask]


@dataclass(frozen=True)
class ProfileSpace:
    """Encodes texts as vectors of size `dimensions`, using character n-grams of length `order`."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        require_at_least(8, dimensions=self.dimensions)
        if self.order not in (2, 3):
            raise ValueError(f"order must be 2 or 3, got {self.order}")

    def letter_vector(self, code_point: int) -> np.ndarray:
        """Return a code point's random +1/-1 vector, which any task can derive from the seed."""
        digest = hashlib.shake_128(f"{self.seed}:{code_point}".encode()).digest(
            self.dimensions // 8 + 1
        )
        bits = np.unpackbits(np.frombuffer(digest, np.uint8), count=self.dimensions)
        return 2 * bits.view(np.int8) - 1

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum text profiles by zero-based group ID, returning one matrix row per group.

        An n-gram's weight in a text is 1 + floor(log2(count)), so stop words and repeated words do
        not dominate. All sums are integers, so the result is exact regardless of summation order.
        """
        alphabet, letters, text_indices = _encode_letters(texts)
        shape = (len(alphabet),) * self.order
        num_ngrams = max(len(letters) - self.order + 1, 0)
        codes = np.zeros(num_ngrams, np.int64)
        for offset in range(self.order):
            codes = codes * len(alphabet) + letters[offset : offset + num_ngrams]
        within_text = text_indices[:num_ngrams] == text_indices[self.order - 1 :]
        keys = np.sort((codes * len(texts) + text_indices[:num_ngrams])[within_text])
        run_starts = run_start_indices(keys)
        weights = np.frexp(np.diff(np.r_[run_starts, len(keys)]))[1]
        codes, rows = np.divmod(keys[run_starts], len(texts))

        letter_vectors = np.stack([self.letter_vector(cp) for cp in alphabet.tolist()])
        rotated = [
            np.roll(letter_vectors, shift, axis=1)
            for shift in reversed(range(self.order))
        ]
        bundles = np.zeros((group_ids.max() + 1, self.dimensions))
        rows = group_ids[rows]
        # For rare n-grams, the norm in large alphabets, a matrix product over all groups would be
        # mostly zeros. Process them last, sorted by group, so each product spans only their groups.
        doc_freqs = np.diff(run_start_indices(codes), append=len(codes))
        is_rare = np.repeat((doc_freqs - 1) * _BINDING_COST < len(bundles), doc_freqs)
        rare = np.flatnonzero(is_rare)
        order = np.r_[
            np.flatnonzero(~is_rare), rare[np.argsort(rows[rare], kind="stable")]
        ]
        codes = codes[order]
        rows = rows[order]
        weights = weights[order]

        bounds = np.r_[run_start_indices(codes), len(codes)]
        for chunk_start in range(0, len(bounds) - 1, _NGRAMS_PER_PRODUCT):
            edges = bounds[chunk_start : chunk_start + _NGRAMS_PER_PRODUCT + 1]
            entries = slice(edges[0], edges[-1])
            width = len(edges) - 1
            ngram_vectors = np.ones((width, self.dimensions), np.int8)
            for vectors, letter_indices in zip(
                rotated, np.unravel_index(codes[edges[:-1]], shape)
            ):
                ngram_vectors *= vectors[letter_indices]
            start = rows[entries].min()
            stop = rows[entries].max() + 1
            flat_indices = (rows[entries] - start) * width + np.repeat(
                np.arange(width), np.diff(edges)
            )
            weight_matrix = np.bincount(
                flat_indices, weights[entries], (stop - start) * width
            ).reshape(-1, width)
            bundles[start:stop] += weight_matrix.astype(
                np.float32
            ) @ ngram_vectors.astype(np.float32)
        return bundles


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one prototype vector per language, in alphabetical order."""

    space: ProfileSpace
    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (`lang_pred`) and its `score` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = self.space.bundle(texts, np.arange(len(texts)))
            norms = np.linalg.norm(profiles, axis=1)
            nonzero = norms > 0
            projections = (
                profiles[nonzero]
                @ self.prototypes.T
                / np.linalg.norm(self.prototypes, axis=1)
            )
            labels[nonzero] = np.array(self.languages, object)[
                projections.argmax(axis=1)
            ]
            scores[nonzero] = np.clip(projections.max(axis=1) / norms[nonzero], 0, 1)
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under `path`."""
        settings = {"space": asdict(self.space), "languages": self.languages}
        save_arrays(
            spark, path, "language", {"prototypes": self.prototypes}, **settings
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> LanguageModel:
        """Load a saved model version, defaulting to the latest."""
        model_data = load_arrays(spark, path, "language", version)
        return cls(ProfileSpace(**model_data.pop("space")), **model_data)


def fit_language_model(
    docs: DataFrame, space: ProfileSpace = ProfileSpace()
) -> LanguageModel:
    """Fit one prototype per `lang` by summing the profiles of each row's full `text`.

    Each task pre-aggregates to one vector per language, so language skew adds no cost. Rows with a
    null language or no letters are ignored, and duplicate rows count each time. To bound the model
    size, more than MAX_LANGUAGES languages raises a ValueError.
    """
    require_columns(docs, ["text", "lang"], "docs")
    limit_arrow_batch_size(docs.sparkSession)

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                languages = pc.dictionary_encode(batch["lang"][row_slice])
                bundles = space.bundle(
                    batch["text"][row_slice], np.asarray(languages.indices)
                )
                for language, bundle in zip(languages.dictionary.to_pylist(), bundles):
                    sums[language] += bundle
        if nonzero_sums := {
            language: total for language, total in sums.items() if total.any()
        }:
            yield pa.record_batch(
                {"lang": list(nonzero_sums), "bundle": list(nonzero_sums.values())}
            )

    training_df = docs.select(
        col("lang").cast("string"), sanitize_text_column(docs).alias("text")
    )
    prototypes = (
        training_df.where("lang IS NOT NULL")
        .mapInArrow(bundle_partition, "lang string, bundle array<double>")
        .select("lang", posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(pos, total))).total AS prototype"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    matrix = to_matrix(prototypes["prototype"]) if len(prototypes) else np.empty(0)
    return LanguageModel(space, prototypes["lang"].to_pylist(), matrix)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the nearest language, and `score`, its cosine similarity floored at 0.

    Each row, including duplicates, is classified independently on its full text. Ties go to the
    language that sorts first. Null texts and texts without letters get `und` with score 0, as do
    all texts if the model has no languages. Existing columns with these two names are overwritten,
    and empty input gives empty output.
    """
    schema = "lang_pred string, score double"
    return with_struct_fields(
        docs,
        map_column(model.identify, sanitize_text_column(docs), schema, _SLICE_BYTES),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_COSINE,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all) with at least `min_score`.

    Rows are returned unchanged. The cosine similarity of unrelated vectors is within a few
    multiples of 1 / sqrt(dimensions) of 0, so the default threshold rejects texts without letters
    and texts that resemble none of the model's languages.
    """
    allowed_languages = pa.array(
        list(model.languages if languages is None else languages), pa.string()
    )

    def matches_language(texts: pa.Array) -> pa.Array:
        labels, scores = model.identify(texts).flatten()
        return pc.and_(
            pc.is_in(labels, allowed_languages), pc.greater_equal(scores, min_score)
        )

    return docs.where(
        map_column(
            matches_language, sanitize_text_column(docs), "boolean", _SLICE_BYTES
        )
    )
