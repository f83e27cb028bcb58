"""Text quality classifier: a support vector machine on Naive Bayes features (NBSVM).

Each text is represented by binary n-gram features. Each feature is scaled by its log-count ratio
between good and bad texts (Wang and Manning, 2012), and a linear model with hinge loss is fitted to
the scaled vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from reelrank.functions.arrays import (
    flatten_lists,
    list_element_indices,
    list_lengths,
    list_offsets,
    run_start_indices,
    to_list_array,
)
from reelrank.llm.batches import (
    map_column,
    to_struct_array,
    sanitize_text_column,
    with_struct_fields,
)
from reelrank.llm.model_store import load_arrays, save_arrays
from reelrank.llm.words import (
    GOLDEN_GAMMA,
    hash_strings,
    mix64,
    ngram_hashes,
    split_words,
    string_bytes,
    sum_per_list,
)
from reelrank.validation import require_at_least, require_columns

logger = logging.getLogger(__name__)

FEATURE_BITS = 20
WORD_ORDER = 2
SHAPE_ORDER = 4
MIN_SCORE = 0.3
_MAX_EPOCHS = 50
_TOLERANCE = 0.05


def _build_byte_classes() -> np.ndarray:
    classes = np.arange(256, dtype=np.uint64)
    for first, last, class_char in ("aza", "AZA", "090", "\x80\xffa"):
        classes[ord(first) : ord(last) + 1] = ord(class_char)
    return classes


def _compute_word_shapes(
    words: pa.Array, hashes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last character class and whether it repeats the previous word."""
    data, lengths = string_bytes(words)
    starts = list_offsets(lengths)
    classes = _build_byte_classes()
    is_repeat = (hashes == np.roll(hashes, 1)) & (positions > 0)
    return mix64(
        classes[data[starts]] << 9
        | classes[data[starts + lengths - 1]] << 1
        | is_repeat
    )


def ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct hashed word n-grams and word-shape n-grams.

    Shapes let the model detect all-caps text, symbol noise and repetition in unseen words. One
    extra feature encodes the text's word count, bucketed by powers of two.
    """
    words, counts = split_words(texts)
    text_indices, positions = list_element_indices(counts)
    hashes = hash_strings(words)

    def pack_keys(rows: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        return rows << FEATURE_BITS | (ngrams >> 64 - FEATURE_BITS).view(np.int64)

    length_hashes = mix64(np.frexp(counts)[1].astype(np.uint64) + GOLDEN_GAMMA)
    key_arrays = [pack_keys(np.arange(len(texts)), length_hashes)]
    for tokens, order in (hashes, WORD_ORDER), (
        _compute_word_shapes(words, hashes, positions),
        SHAPE_ORDER,
    ):
        for context_size, ngrams in enumerate(ngram_hashes(tokens, order)):
            key_arrays.append(
                pack_keys(text_indices, ngrams)[positions >= context_size]
            )
    keys = np.sort(np.concatenate(key_arrays))
    rows, features = np.divmod(keys[run_start_indices(keys)], 1 << FEATURE_BITS)
    return to_list_array(
        features.astype(np.int32), np.bincount(rows, minlength=len(texts))
    )


def log_count_ratios(features: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's document frequency in good versus bad texts.

    Both frequencies are smoothed by 0.5 / (minority class size), so unseen features get 0.
    """
    class_sizes = np.bincount(labels)
    frequencies = np.full((2, 1 << FEATURE_BITS), 0.5 / class_sizes.min())
    for indices, label in zip(features, labels.astype(int)):
        frequencies[label, indices] += 1 / class_sizes[label]
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise (|w|^2 + b^2) / 2 + `cost` * total hinge loss.

    Each example is a sparse vector of length `num_features`, given as (distinct indices, values),
    with a label of +1 or -1 in `signs`. Each step optimises one example's dual variable within
    [0, `cost`].
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(examples))
    curvatures = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(examples)).tolist():
            indices, values = examples[row]
            gradient = signs[row] * (weights[indices] @ values + bias) - 1
            step = (
                min(max(duals[row] - gradient / curvatures[row], 0), cost) - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices] += step * signs[row] * values
                bias += step * signs[row]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, float(bias)


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and a weight for each of 2**FEATURE_BITS features. Margins are log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: Sequence[np.ndarray], labels: np.ndarray, cost: float
    ) -> QualityModel:
        """Fit the model to in-memory examples, each given as the `ngram_features` of one text."""
        if labels.all() or not labels.any():
            zeros = np.zeros(1 << FEATURE_BITS, np.float32)
            return cls(
                zeros, zeros, float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
            )
        ratios = log_count_ratios(features, labels)
        examples = [
            (indices, ratios[indices] / (np.linalg.norm(ratios[indices]) or 1))
            for indices in features
        ]
        weights, bias = dual_coordinate_descent(
            examples, 2.0 * labels - 1, len(ratios), cost
        )
        # Calibrate so that a text on the margin gets the minority class's Laplace-smoothed odds.
        slope = float(np.log(min(labels.sum(), (~labels).sum()) + 1))
        return cls(ratios, (slope * weights).astype(np.float32), slope * bias)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the estimated probability that each text is good."""
        features = ngram_features(texts)
        indices = flatten_lists(features)
        lengths = list_lengths(features)
        values = self.ratios[indices].astype(np.float64)
        norms = np.sqrt(sum_per_list(values * values, lengths))
        dot_products = sum_per_list(values * self.weights[indices], lengths)
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return (1 + np.tanh(margins / 2)) / 2

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under `path`."""
        arrays = {"ratios": self.ratios, "weights": self.weights}
        save_arrays(spark, path, "quality", arrays, bias=self.bias)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> QualityModel:
        """Load a saved version of the model, defaulting to the latest."""
        return cls(**load_arrays(spark, path, "quality", version))


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` labelled documents by id hash, as doc_id, `good` and `features`.

    The sampled ids are broadcast, so the texts are scanned once and not shuffled.
    """
    require_columns(docs, ["doc_id", "text"], "docs")
    require_columns(labels, ["doc_id", "quality"], "labels")
    require_at_least(1, max_examples=max_examples)
    hash_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("min(quality) = 1 AS good"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = map_column(ngram_features, sanitize_text_column(labelled), "array<int>")
    examples = labelled.select("doc_id", "good", features.alias("features")).distinct()
    return examples.orderBy(*hash_order, "features").limit(max_examples)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, cost: float = 10.0
) -> QualityModel:
    """Fit a model in a single task on the full text of up to `max_examples` labelled documents.

    `docs` has doc_id and text; `labels` has doc_id and quality, 1 for good and 0 for bad.

    Null ids and other label values are ignored, duplicate rows count once, and a document with
    conflicting labels is treated as bad. If either class has no examples, all texts get the same
    score: the smoothed fraction of good examples, which is 0.5 if there are no examples at all.
    """

    def fit_sample(sample: pa.Table) -> pa.Table:
        order = sample["place"].to_numpy().argsort()
        features = [
            np.asarray(feature_list.values) for feature_list in sample["features"]
        ]
        is_good = sample["good"].to_numpy()[order]
        model = QualityModel.fit([features[row] for row in order], is_good, cost)
        vectors = {
            "ratios": [model.ratios.tobytes()],
            "weights": [model.weights.tobytes()],
        }
        return pa.table({**vectors, "bias": [model.bias]})

    sample = sample_examples(docs, labels, max_examples)
    single_group = sample.withColumn("place", xxhash64("doc_id", "features")).groupBy()
    model_rows = single_group.applyInArrow(
        fit_sample, "ratios binary, weights binary, bias double"
    ).collect()
    if not model_rows:
        return QualityModel.fit([], np.empty(0, bool), cost)
    [(ratios, weights, bias)] = model_rows
    return QualityModel(
        np.frombuffer(ratios, np.float32), np.frombuffer(weights, np.float32), bias
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `score`, from 0 to 1, and `predicted`, which is 1 if `score` >= `min_score` and else 0.

    Each row is scored independently on its full text, and duplicates are preserved. A null text is
    treated as empty, and an empty text is scored on its length feature alone. Existing columns with
    those names are overwritten, and empty input produces empty output.
    """

    def predict(texts: pa.Array) -> pa.StructArray:
        scores = model.scores(texts)
        return to_struct_array(
            score=scores, predicted=(scores >= min_score).astype(np.int32)
        )

    return with_struct_fields(
        docs,
        map_column(predict, sanitize_text_column(docs), "score double, predicted int"),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that `score_quality` predicts to be good, without adding columns.

    A model trained without examples of both classes cannot discriminate, so all rows are kept.
    """
    if not model.weights.any():
        logger.warning(
            "the quality model needs good and bad examples; keeping all documents"
        )
        return docs

    def is_good(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts) >= min_score)

    return docs.where(map_column(is_good, sanitize_text_column(docs), "boolean"))
