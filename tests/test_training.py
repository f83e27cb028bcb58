"""Tests for model training on Spark: learned parameters, resuming, and closed-form solutions."""

from dataclasses import replace

import numpy as np
import pytest

from reelrank.execution import create_local_df
from reelrank.models import fold_in
from reelrank.models.bias_baseline import fit_biases
from reelrank.models.factor_model import (
    PARAMETERS_SCHEMA,
    RATING_MODEL,
    FactorModel,
)
from reelrank.models.mf import fit_mf
from reelrank.models.sgd import SgdSettings
from reelrank.operators.split import holdout_last_n
from reelrank.operators.totals import rating_totals
from reelrank.queries.inputs import (
    load_clean_ratings,
)
from tests.helpers import (
    assert_same_rows,
    make_ratings_df,
    rows_of,
    session_setting,
)
from tests.made_up import generate_clustered_ratings

FAST_SGD_SETTINGS = SgdSettings(
    learning_rate=0.05, regularization=0.02, epochs=3, rank=8
)


def test_fit_mf_returns_empty_model_for_empty_input(spark):
    model = fit_mf(make_ratings_df(spark, []), FAST_SGD_SETTINGS)
    assert (model.parameters.count(), model.num_users, model.global_mean) == (
        0,
        0,
        None,
    )


def test_fit_mf_raises_on_divergence(spark):
    with pytest.raises(Exception, match="diverged"):
        fit_mf(
            make_ratings_df(spark, generate_clustered_ratings()),
            replace(FAST_SGD_SETTINGS, learning_rate=50),
        )


def solve_ridge(design_matrix, targets, penalties):
    return np.linalg.solve(
        design_matrix.T @ design_matrix + np.diag(penalties), design_matrix.T @ targets
    )


def test_fit_biases_matches_closed_form_ridge_solution(spark, odd_dir):
    disconnected_df = make_ratings_df(spark, [(700, 700, 1.0, 0), (701, 700, 2.0, 0)])
    ratings_df = load_clean_ratings(spark, odd_dir).union(disconnected_df)
    rated_rows = ratings_df.where("rating IS NOT NULL").collect()
    fitted_rows = rows_of(fit_biases(rating_totals(ratings_df, "user_id", "item_id")))
    key_pairs = [{("user", row.user_id), ("movie", row.item_id)} for row in rated_rows]
    entity_keys = sorted(set().union(*key_pairs))
    design_matrix = np.array(
        [[key in pair for key in entity_keys] for pair in key_pairs]
    )
    ratings = np.array([row.rating for row in rated_rows])
    counts = design_matrix.sum(axis=0)
    biases = solve_ridge(
        design_matrix.astype(float), ratings - ratings.mean(), 0.1 * counts
    )
    assert [row[:3] for row in fitted_rows] == [
        (*key, count) for key, count in zip(entity_keys, counts)
    ]
    assert [row[3] for row in fitted_rows] == pytest.approx(
        ratings.mean() + biases, abs=1e-5
    )


def test_fold_in_bounds_buffered_equations_by_arrow_batch_size(spark, monkeypatch):
    movie_params = [
        ("movie", movie_id, 0.0, [movie_id / 8, 1.0]) for movie_id in range(7)
    ]
    model = FactorModel.from_parameters(
        create_local_df(spark, movie_params, PARAMETERS_SCHEMA), RATING_MODEL
    )
    ratings_df = make_ratings_df(
        spark, [(n // 7, n % 7, 1.0 + n % 5, 0) for n in range(2800)]
    )
    expected = fold_in.fold_in_users(model, ratings_df).drop("factors").collect()
    original_solve = fold_in._solve

    def solve_with_size_check(equations, regularization):
        assert len(equations) < 5 + 7
        return original_solve(equations, regularization)

    monkeypatch.setattr(fold_in, "_solve", solve_with_size_check)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        assert_same_rows(
            fold_in.fold_in_users(model, ratings_df).drop("factors").collect(), expected
        )
