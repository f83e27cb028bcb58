"""Tests for scoring and for blocked and indexed retrieval, using a brute-force in-memory baseline."""

import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reelrank.execution import create_local_df
from reelrank.functions.arrays import from_matrix, list_lengths
from reelrank.models import movie_index
from reelrank.models.factor_model import (
    PARAMETERS_SCHEMA,
    RANKING_MODEL,
    RATING_MODEL,
    FactorModel,
)
from reelrank.models.movie_index import (
    MovieIndex,
    recommend_for_probe_users,
    recommend_from_index,
)
from reelrank.operators import nearest, pair_products
from reelrank.operators.metrics import top_k_by_score
from reelrank.queries.inputs import load_ranking_model
from reelrank.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of, session_setting

PAIR_SCHEMA = "user_id bigint, item_id bigint"


def make_model(spark, rows, kind, global_mean=0.0):
    return FactorModel.from_parameters(
        create_local_df(spark, rows, PARAMETERS_SCHEMA), kind, global_mean
    )


def make_random_test_case(spark, num_users, num_movies):
    """Return a random model, its rated pairs, the full score matrix and the exact top 10 per user.

    The data has no cluster structure and includes tied movies and users who rated all or
    nearly all movies.
    """
    rng = np.random.default_rng(5)
    users, movies = (
        rng.integers(-64, 64, (n, 9)) / 64 for n in (num_users, num_movies)
    )
    movies[::3], users[3] = movies[0], 0
    rows = [
        (side, entity_id, values[0], values[1:])
        for side, matrix in (("user", users), ("movie", movies))
        for entity_id, values in enumerate(matrix.tolist())
    ]
    model = make_model(spark, rows, RANKING_MODEL)
    is_rated = rng.random((num_users, num_movies)) < 0.02
    is_rated[0], is_rated[1, 4:] = True, True
    rated = np.argwhere(is_rated).tolist() * 2 + [(2, None), (2, -1), (-1, 0)]
    scores = np.where(is_rated, -np.inf, users[:, 1:] @ movies[:, 1:].T + movies[:, 0])
    exact_top_k = [
        (user, rank, movie, row[movie])
        for user, row in enumerate(scores)
        for rank, movie in enumerate(
            np.argsort(-row, kind="stable")[:10].tolist(), start=1
        )
        if np.isfinite(row[movie])
    ]
    return model, create_local_df(spark, rated, PAIR_SCHEMA), scores, exact_top_k


def compute_top_k_precision(retrieved, exact_top_k):
    assert [row[:2] for row in retrieved] == [row[:2] for row in exact_top_k]
    assert retrieved == sorted(retrieved, key=lambda row: (row[0], -row[3], row[2]))
    cutoff_scores = {user: score for user, _, _, score in exact_top_k}
    return np.mean(
        [score >= cutoff_scores[user] - 1e-9 for user, _, _, score in retrieved]
    )


@pytest.mark.parametrize("block_size", [100_000, 700])
def test_index_meets_recall_target_on_unclustered_data(spark, monkeypatch, block_size):
    monkeypatch.setattr(nearest, "VECTORS_PER_BLOCK", block_size)
    model, rated, scores, exact_top_k = make_random_test_case(spark, 900, 4000)
    retrieved = rows_of(recommend_from_index(model, rated))
    assert 0.9 <= compute_top_k_precision(retrieved, exact_top_k) < 1
    assert all(score == scores[user, movie] for user, _, movie, score in retrieved)


def test_index_scores_small_fraction_of_all_pairs(spark, large_dir):
    model = load_ranking_model(spark, large_dir)
    rated = read_table(spark, large_dir, "ratings")
    index = MovieIndex.build(model)
    assert index.sizes.sum() == model.num_movies
    margin = index.margin(recommend_for_probe_users(model, rated, k=10), recall=0.95)
    routed = index.route(model.side("user").selectExpr("*", "10L AS wanted"), margin)
    assert routed.selectExpr("avg(num_probed)").first()[0] < model.num_movies / 4


def test_large_model_scoring_does_not_shuffle_factors_with_pairs(spark, capsys):
    model = make_random_test_case(spark, 50, 300)[0]
    user_expr = "if(id % 3 = 0, 7, id % 53) AS user_id"
    movie_expr = "nullif(id % 311, 5) AS item_id"
    pairs = spark.range(9000).selectExpr("id AS pair_no", user_expr, movie_expr)
    expected = model.score(pairs).collect()
    for threshold in ("-1", "2000"):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            scored = model.score(pairs)
            scored.explain("formatted")
            assert_same_rows(scored.collect(), expected)
        pair_exchanges = re.findall(
            r"\) Exchange\nInput.*pair_no.*", capsys.readouterr().out
        )
        assert pair_exchanges and not any(
            "factors" in exchange for exchange in pair_exchanges
        )


def test_mismatched_vector_lengths_are_rejected(spark):
    rows = [("user", 1, 0.0, [1.0, 2.0]), ("movie", 1, 0.0, [1.0])]
    with pytest.raises(ValueError, match="differ in length"):
        make_model(spark, rows, RATING_MODEL)


@pytest.mark.parametrize("num_pairs", [0, 40, 9000])
def test_large_model_scores_each_cell_in_bounded_batches(spark, monkeypatch, num_pairs):
    model = make_random_test_case(spark, 400, 300)[0]
    original_with_products = pair_products._with_products
    user_expr = "int(if(id % 3 = 0, 7, nullif(id % 421, 1))) AS user_id"
    movie_expr = "if(id % 2 = 0, 4, nullif(id % 311, 5)) AS item_id"
    pairs = spark.range(num_pairs).selectExpr(
        "string(nullif(id, 9)) AS note", user_expr, movie_expr
    )
    expected = model.score(pairs).collect()

    def check_input_sizes(batch, users, movies):
        assert (
            len(batch) < 600 and len(users.factors) < 60 and len(movies.factors) < 100
        )
        return original_with_products(batch, users, movies)

    monkeypatch.setattr(pair_products, "_with_products", check_input_sizes)
    monkeypatch.setattr(pair_products, "PAIRS_AT_ONCE", 512)
    monkeypatch.setattr(pair_products, "VALUES_PER_BLOCK", 25 * model.rank)
    monkeypatch.setattr(pair_products, "VALUES_PER_COLUMN", 75 * model.rank)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(model.score(pairs).collect(), expected)


@pytest.mark.parametrize("kind", [RATING_MODEL, RANKING_MODEL])
def test_keep_best_prunes_rows_without_changing_top_k(spark, kind):
    model = replace(
        make_random_test_case(spark, 20, 300)[0], kind=kind, global_mean=3.5
    )
    id_exprs = "id div 400 AS user_id", "nullif(id % 400, 5) AS item_id"
    pairs = spark.range(0, 10_000, 1, 1).selectExpr(*id_exprs)
    expected = top_k_by_score(model.score(pairs), 3).collect()
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        scored = model.score(pairs, keep_best=3)
        assert scored.count() < 2000
        assert_same_rows(top_k_by_score(scored, 3).collect(), expected)


def test_index_replication_does_not_grow_with_user_blocks(spark, monkeypatch):
    model, rated, _, _ = make_random_test_case(spark, 600, 1500)
    expected = recommend_from_index(model, rated).collect()
    original_search = movie_index._search_cells
    index_row_count = spark.sparkContext.accumulator(0)

    def count_index_rows(clusters, steps, k, batches):
        batches = list(batches)
        index_row_count.add(sum(len(batch["cluster"].drop_null()) for batch in batches))
        return original_search(clusters, steps, k, batches)

    monkeypatch.setattr(movie_index, "_search_cells", count_index_rows)
    monkeypatch.setattr(movie_index, "USERS_PER_BLOCK", 30)
    monkeypatch.setattr(nearest, "VECTORS_PER_BLOCK", 100)
    assert_same_rows(recommend_from_index(model, rated).collect(), expected)
    assert index_row_count.value == 1500 * -(
        -spark.sparkContext.defaultParallelism // 3
    )


def test_similar_clusters_have_adjacent_indices():
    rng = np.random.default_rng(4)
    points = 20 * np.eye(6)[rng.integers(6, size=1200)] + rng.normal(size=(1200, 6))
    dominant_axes = movie_index.Clusters.fit(points, 40).centres.argmax(axis=1)
    assert np.count_nonzero(np.diff(dominant_axes)) == 5


def test_scoring_task_batches_contain_no_null_lists(spark, monkeypatch):
    model = make_random_test_case(spark, 20, 30)[0]
    original_multiply = pair_products._multiply
    pairs = spark.range(200).selectExpr(
        "id % 23 AS user_id", "nullif(id % 31, 5) AS item_id"
    )
    pairs = pairs.selectExpr("*", "if(item_id % 2 = 0, array(item_id), NULL) AS notes")
    expected = model.score(pairs).collect()

    def check_no_nulls(columns, depth, prune, batches):
        batches = list(batches)
        assert not any(
            batch[name].null_count
            for batch in batches
            for name in (*columns, "_vector")
        )
        return original_multiply(columns, depth, prune, batches)

    monkeypatch.setattr(pair_products, "_multiply", check_no_nulls)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(model.score(pairs).collect(), expected)


@pytest.mark.parametrize("cosine", [False, True])
@pytest.mark.parametrize("noise, most_scored", [(0.3, 0.25), (30, 1.25)])
def test_pruning_in_large_cell_preserves_exact_top_k(
    monkeypatch, cosine, noise, most_scored
):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(12, 24))
    users, movies = (
        np.round(8 * (centroids[np.arange(n) % 12] + noise * rng.normal(size=(n, 24))))
        / 8
        for n in (2_000, 18_000)
    )
    biases = np.zeros(18_000) if cosine else rng.integers(-8, 8, 18_000) / 8
    movies[:300], biases[:300] = movies[0], biases[0]
    if not cosine:
        users[3], movies[500], biases[500] = 0, 0, 40
    scores = users @ movies.T + biases
    if cosine:
        scores /= np.outer(
            *(np.linalg.norm(factors, axis=1) for factors in (users, movies))
        )
    excluded = np.c_[scores.argmax(axis=1), rng.integers(18_000, size=2_000)]
    np.put_along_axis(scores, excluded, -np.inf, axis=1)
    original_matmul, score_counts = np.matmul, []

    def spy_matmul(left, right, out=None):
        score_counts.append(len(left) * right.shape[1])
        return original_matmul(left, right, out=out)

    monkeypatch.setattr(np, "matmul", spy_matmul)
    queries = {
        "id": range(2_000),
        "factors": from_matrix(users),
        "excluded": from_matrix(excluded),
    }
    targets = {
        "target_id": range(18_000),
        "vector": from_matrix(movies),
        "bias": biases,
    }
    matches = nearest.match_cell(
        pa.table(queries), pa.table(targets), 3, cosine
    ).sort_by("query_id")
    for ids_at_rank in matches["target_id"].to_numpy().reshape(-1, 3).T:
        assert ids_at_rank.tolist() == scores.argmax(axis=1).tolist()
        scores[np.arange(2_000), ids_at_rank] = -np.inf
    assert sum(score_counts) < most_scored * scores.size


def make_sample_requests(spark):
    return spark.range(12).selectExpr(
        "id AS request_id",
        "if(id = 0, -1, 30 * id) AS user_id",
        "sequence(0L, 310L) AS candidate_ids",
        "array(id) AS already_rated_ids",
        "3 AS top_k",
    )


def assert_bounded_task_inputs(spark, monkeypatch, job):
    """Assert that, without broadcasts, `job` returns the same rows from small user and movie blocks."""
    model = make_random_test_case(spark, 400, 300)[0]
    original_with_products = pair_products._with_products
    expected = job(model).collect()
    original_grid_of = pair_products._Grid.of

    def check_input_sizes(batch, users, movies):
        assert len(users.factors) <= 11 and len(movies.factors) < 60
        return original_with_products(batch, users, movies)

    monkeypatch.setattr(pair_products, "_with_products", check_input_sizes)
    monkeypatch.setattr(
        pair_products._Grid, "of", lambda *sizes: original_grid_of(*sizes[:2], cores=8)
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(job(model).collect(), expected)


def test_scoring_task_does_not_keep_movie_vectors_in_memory():
    rng = np.random.default_rng(8)
    users, movies = (
        np.float32(rng.integers(-64, 64, (n, 64)) / 64) for n in (50, 150_001)
    )
    user_ids, movie_ids = (
        rng.integers(len(factors), size=20_000) for factors in (users, movies)
    )
    movie_ids[:2] = 0, len(movies) - 1

    def generate_batches():
        for step, factors in enumerate((movies, users)):
            for ids in np.array_split(rng.permutation(len(factors)), 50):
                columns = {
                    "_id": ids,
                    "_bias": ids / 4,
                    "_vector": from_matrix(factors[ids]),
                }
                yield pa.record_batch(columns | {"_step": np.full(len(ids), step)})
        id_lists = (from_matrix(ids.reshape(200, -1)) for ids in (user_ids, movie_ids))
        yield pa.record_batch(
            [*id_lists, np.full(200, 2)], ["user_id", "item_id", "_step"]
        )

    def score():
        return pa.concat_batches(
            pair_products._multiply(["user_id", "item_id"], 1, None, generate_batches())
        )

    result = score()
    assert (
        result["_product"].to_pylist()
        == (users[user_ids] * movies[movie_ids]).sum(1).tolist()
    )
    assert result["_movie_bias"].to_pylist() == (movie_ids / 4).tolist()
    tracemalloc.start()
    try:
        score()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < movies.nbytes / 4


@pytest.mark.parametrize("kind", ["float", "double"])
def test_single_task_scores_multiple_spilled_grid_columns(spark, monkeypatch, kind):
    model = make_random_test_case(spark, 50, 301)[0]
    factors_expr = f"cast(factors AS array<{kind}>) AS factors"
    model = replace(
        model,
        parameters=model.parameters.selectExpr("side", "id", "bias", factors_expr),
    )
    id_exprs = "nullif(id % 53, 2) AS user_id", "nullif(id % 311, 5) AS item_id"
    pairs = spark.range(9000).selectExpr(*id_exprs)
    expected = model.score(pairs).collect()
    monkeypatch.setattr("reelrank.functions.spilling.BYTES_PER_PAGE", 230)
    monkeypatch.setattr(pair_products, "VALUES_PER_COLUMN", 75 * model.rank)
    monkeypatch.setattr(pair_products, "MAX_TASKS", 1)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(model.score(pairs).collect(), expected)


@pytest.mark.parametrize("num_columns", [2, 5, 40])
def test_wider_rows_are_packed_into_shorter_lists(num_columns):
    columns = {f"c{i}": np.arange(1000) for i in range(num_columns)}
    (packed,) = pair_products._pack(
        [pa.record_batch(columns | {"_part": np.zeros(1000, int)})]
    )
    assert packed["c0"].flatten().to_pylist() == list(range(1000))
    assert 8 * num_columns * list_lengths(packed["c0"]).max() < 1024
