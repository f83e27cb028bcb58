"""Test that models produce identical results after a save/load round trip."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm.backoff import NgramCounts, count_ngrams
from reelrank.llm.language import LanguageModel, ProfileSpace
from reelrank.llm.quality import QualityModel, ngram_features, score_quality
from tests.helpers import rows_of
from tests.llm.made_up import make_docs_df, make_junk_text, make_prose

TEXTS = pa.array(
    [make_prose(1, 40), make_prose(2, 40, "south"), make_junk_text(3, 40), ""]
)


def test_quality_model_round_trip_preserves_each_version(spark, tmp_path):
    features = [
        np.asarray(doc_features.values) for doc_features in ngram_features(TEXTS)
    ]
    path = str(tmp_path)
    is_good = np.array([True, True, False, False])
    model_v0, model_v1 = (
        QualityModel.fit(features, labels, 1.0) for labels in (is_good, ~is_good)
    )
    model_v0.save(spark, path)
    model_v1.save(spark, path)
    assert (
        QualityModel.load(spark, path, 0).scores(TEXTS) == model_v0.scores(TEXTS)
    ).all()
    docs = make_docs_df(spark, enumerate(TEXTS.to_pylist()))
    scored = score_quality(docs, QualityModel.load(spark, path))
    assert rows_of(scored, "doc_id", "score") == list(enumerate(model_v1.scores(TEXTS)))
    with pytest.raises(ValueError, match="'quality', not 'language'"):
        LanguageModel.load(spark, path)


def test_language_model_round_trip_preserves_profile_space(spark, tmp_path):
    space = ProfileSpace(dimensions=256, order=2, seed=7)
    model = LanguageModel(
        space, ["north", "south"], space.bundle(TEXTS[:2], np.arange(2))
    )
    model.save(spark, str(tmp_path))
    assert LanguageModel.load(spark, str(tmp_path)).identify(TEXTS) == model.identify(
        TEXTS
    )


def test_ngram_counts_round_trip_preserves_rows_and_totals(spark, tmp_path):
    counts = count_ngrams(make_docs_df(spark, [(1, "a b a b")]), order=2, passes=1)
    counts.save(spark, str(tmp_path))
    loaded = NgramCounts.load(spark, str(tmp_path))
    assert (loaded.size, loaded.order, loaded.total_words) == (5, 2, 4)
    assert rows_of(loaded.table) == rows_of(counts.table)
