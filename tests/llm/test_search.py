"""Test exact and quantized vector search against in-memory brute-force scoring."""

import math

import numpy as np
import pytest

from reelrank.execution import create_local_df
from reelrank.llm import exact_search, quantized_search, vector_grid
from reelrank.llm.exact_search import exact_top_k
from reelrank.llm.quantized_search import (
    QuantizedVectors,
    quantized_neighbours,
    compute_score_bounds,
)
from tests.helpers import assert_same_rows, rows_of

INVALID_VECTORS = [
    (900, None),
    (901, [None, 1.0]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [9.0]),
]


def make_vectors_df(spark, rows, element_type="double"):
    return create_local_df(
        spark, list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_neighbors(queries, rows, k, exclude_self=True):
    for query_id, query in queries:
        candidates = (row for row in rows if row[0] != query_id or not exclude_self)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in candidates
        )
        for rank, (score, id_) in enumerate(scored[:k], start=1):
            yield query_id, rank, id_, -score


@pytest.mark.parametrize("search", [exact_top_k, quantized_neighbours])
@pytest.mark.parametrize("block_bytes", [vector_grid.BLOCK_BYTES, 2000])
def test_top_k_matches_brute_force_with_ties_and_invalid_rows(
    spark, monkeypatch, search, block_bytes
):
    monkeypatch.setattr(vector_grid, "MERGE_FAN_IN", 2)
    vectors = (np.random.default_rng(1).integers(-8, 9, (100, 6)) / 4).tolist()
    rows = [
        *enumerate(vectors + [vectors[0]] * 50 + [[3.0, 1.0]], start=-30),
        (-(2**63), [9.0]),
    ]
    df = make_vectors_df(spark, [*rows, *rows[:5], (0, [99.0]), *INVALID_VECTORS])
    df = df.selectExpr("*", "1 AS score", "2 AS cell")
    actual = search(
        df.where("vec_id % 5 = 0 OR vec_id > 800"), df, 7, block_bytes=block_bytes
    )
    assert rows_of(actual) == list(
        brute_force_neighbors([row for row in rows if row[0] % 5 == 0], rows, 7)
    )


@pytest.mark.parametrize("search", [exact_top_k, quantized_neighbours])
def test_handles_fewer_than_k_candidates_and_empty_inputs(spark, search):
    rows = [(1, [1.0, 0.0]), (2, [0.5, -2.0])]
    df = make_vectors_df(spark, rows)
    assert_same_rows(
        search(df, df, 5, False).collect(), brute_force_neighbors(rows, rows, 5, False)
    )
    assert search(df, df.limit(0), 5).collect() == []
    assert search(df.limit(0), df, 5).collect() == []


def test_only_exact_search_includes_zero_vectors(spark):
    df = make_vectors_df(spark, [(1, [1.0]), (2, [0.0]), (3, [])])
    assert rows_of(exact_top_k(df, df, 1)) == [(1, 1, 2, 0), (2, 1, 1, 0), (3, 1, 1, 0)]
    assert quantized_neighbours(df, df, 1).collect() == []


@pytest.mark.parametrize("size", [2**5, 2**20, 2**30, 2**31])
def test_integer_scores_are_exact_and_raise_on_int64_overflow(size):
    rows = np.array([[size, 1], [size, 2], [-size, 0]])
    actual = exact_search.search_shard(np.array([[size + 1, 1]]), rows, 3)
    expected = [(size + 1) * size + 2, (size + 1) * size + 1, -(size + 1) * size]
    assert actual.scores.tolist() == expected
    with pytest.raises(OverflowError, match="64 bits"):
        exact_search.search_shard(np.array([[2**62, 1]]), rows, 3)


@pytest.mark.parametrize("module", [exact_search, quantized_search])
@pytest.mark.parametrize("k", [10, 5000])
def test_multi_tile_shard_has_full_recall(module, k):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(9000, 24)) * rng.lognormal(size=(9000, 1))
    queries = rng.normal(size=(300 if k == 10 else 3, 24))
    actual = module.search_shard(queries, rows, k).best(k)
    assert (actual.rows.reshape(-1, k) == np.argsort(-queries @ rows.T)[:, :k]).all()


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_score_bounds_contain_exact_score(dimensions):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, dimensions)) * 10.0 ** rng.integers(
        -30, 30, (200, 1)
    )
    lower, upper = compute_score_bounds(
        QuantizedVectors.of(vectors), QuantizedVectors.of(vectors)
    )
    assert ((lower <= vectors @ vectors.T) & (vectors @ vectors.T <= upper)).all()


def test_score_bounds_prune_most_pairs_before_rescoring(monkeypatch):
    recompute = quantized_search._recompute
    rescored_counts = []

    def recompute_spy(queries, rows, query_idx, row_idx):
        rescored_counts.append(len(query_idx))
        return recompute(queries, rows, query_idx, row_idx)

    monkeypatch.setattr(quantized_search, "_recompute", recompute_spy)
    vectors = np.random.default_rng(4).normal(size=(20_000, 64))
    quantized_search.search_shard(vectors[:50], vectors, 20)
    assert sum(rescored_counts) < 0.01 * 50 * len(vectors)


@pytest.mark.parametrize("module", [exact_search, quantized_search])
def test_deduplicating_vectors_shrinks_search_without_changing_results(module):
    vectors = np.random.default_rng(5).integers(1, 99, (900, 8)) / 4
    shapes = []
    vectors[::3] = 30.0

    def search_spy(queries, rows, k):
        shapes.append((len(queries), len(rows)))
        return module.search_shard(queries, rows, k)

    actual = vector_grid.search_deduplicated(search_spy, vectors[:30], vectors, 5)
    assert shapes == [(21, 605)]
    assert np.array_equal(actual, module.search_shard(vectors[:30], vectors, 5).best(5))
