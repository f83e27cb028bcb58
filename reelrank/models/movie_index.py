"""Approximate recommendations from an inverted index of movie clusters.

The catalog is split into 2 * sqrt(num_movies) clusters, and each user probes only the clusters
whose optimistic score estimate is within a margin of that user's highest estimate. The margin is
calibrated before the search, on exact recommendations for a sample of users. Users with strong
preferences therefore probe few clusters, and the search widens only for users who fall between
clusters or have already rated most of the movies in their best clusters.

Each task holds one column (shard) of the index and streams users through it a block at a time, so
adding users does not require more replicas of the index. Similar clusters are co-located in a
column, so each user is routed to only a few columns.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from reelrank.defaults import TOP_K, SEED
from reelrank.execution import MAX_TASKS, run_concurrently, fill_null_arrays
from reelrank.functions.arrays import (
    list_offsets,
    index_within_run,
    group_indices_by_value,
    to_matrix,
)
from reelrank.functions.batches import Batches, group_batches_by_key
from reelrank.functions.randomness import hashed_uniform
from reelrank.models.factor_model import FactorModel
from reelrank.models.recommend import RECOMMENDATION_COLUMNS, recommend_from_catalog
from reelrank.operators import nearest
from reelrank.operators.joins import salted_join
from reelrank.operators.nearest import (
    MATCH_SCHEMA,
    MatrixIndices,
    Vectors,
    merge_cell_matches,
    match_cell,
)
from reelrank.sources.storage import materialize, materialize_with_count

logger = logging.getLogger(__name__)

SAMPLES_PER_CLUSTER = 30
NUM_PROBE_USERS = 500
BLOCKS_PER_COLUMN = 5
USERS_PER_BLOCK = 50_000
_KMEANS_ITERATIONS = 8
# A cluster's score estimate is its centroid's score plus this many standard deviations.
_DEVIATION_MULTIPLIER = 2.0
_SCORES_PER_CHUNK = 2_000_000
# Each cell recomputes the estimates, so rounding must not drop a cluster exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9
_MOVIE_COLUMNS = ["id", "bias", "factors", "cluster"]


def _iter_chunks(
    rows: np.ndarray | pa.RecordBatch, scores_per_row: int
) -> Iterator[np.ndarray | pa.RecordBatch]:
    chunk_size = max(1, _SCORES_PER_CHUNK // scores_per_row)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _movie_points(movies: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.c_[to_matrix(movies["factors"]), movies["bias"].to_numpy()].astype(
        np.float32
    )


def _user_points(users: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.c_[to_matrix(users["factors"]), np.ones(len(users))]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.sum(centroids**2, axis=1) / 2
    labels = [
        np.argmax(chunk @ centroids.T - half_sq_norms, axis=1)
        for chunk in _iter_chunks(points, len(centroids))
    ]
    return np.concatenate(labels)


def _order_by_nearest_neighbor(centroids: np.ndarray) -> list[int]:
    """Order centroids greedily, so that each is followed by its nearest unvisited neighbor."""
    order = [0]
    half_sq_norms = np.sum(centroids**2, axis=1) / 2
    for _ in centroids[1:]:
        half_sq_norms[order[-1]] = np.inf
        order.append(int(np.argmax(centroids @ centroids[order[-1]] - half_sq_norms)))
    return order


class Clusters(NamedTuple):
    """The centroid and standard deviation of each cluster's movie vectors (factors and bias)."""

    centres: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, count: int) -> Clusters:
        """Run k-means on pre-shuffled points and assign adjacent ids to similar clusters."""
        centroids = points[:count]
        for _ in range(_KMEANS_ITERATIONS):
            labels = _find_nearest_centroids(points, centroids)
            cluster_points = [
                points[indices] for indices in group_indices_by_value(labels).values()
            ]
            centroids = np.array([members.mean(axis=0) for members in cluster_points])
        deviations = np.array(
            [np.sqrt(members.var(axis=0).mean()) for members in cluster_points]
        )
        order = _order_by_nearest_neighbor(centroids)
        return cls(centroids[order], deviations[order])

    def promises(
        self, users: np.ndarray, cluster_ids: list[int] | slice = slice(None)
    ) -> np.ndarray:
        """Return an optimistic score estimate per user and cluster, for L2-normalized user vectors."""
        unit_vectors = users / np.linalg.norm(users, axis=1, keepdims=True)
        return (
            unit_vectors @ self.centres[cluster_ids].T
            + _DEVIATION_MULTIPLIER * self.deviations[cluster_ids]
        )

    def shortlist(
        self, users: pa.Table, movies: pa.Table, excluded: MatrixIndices, k: int
    ) -> Iterator[MatrixIndices]:
        """Yield each user's top `k` movies from clusters whose estimate reaches the user's `floor`."""
        user_matrix = _user_points(users).astype(np.float32)
        movie_matrix = _movie_points(movies)
        labels = movies["cluster"].to_numpy()
        thresholds = users["floor"].to_numpy()
        members = group_indices_by_value(labels)
        exclusions = group_indices_by_value(labels[excluded[1]])
        probe_mask = np.concatenate(
            [
                self.promises(_user_points(users.take(chunk)), list(members))
                >= thresholds[chunk, None]
                for chunk in _iter_chunks(np.arange(len(users)), len(members))
            ]
        )
        # Running lower bound on each user's k-th highest score.
        lower_bounds = np.full(len(users), np.finfo(np.float32).min)
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for (cluster, columns), user_mask in zip(members.items(), probe_mask.T):
            excluded_rows, excluded_columns = (
                indices[exclusions.get(cluster, [])] for indices in excluded
            )
            for rows in _iter_chunks(np.flatnonzero(user_mask), len(columns)):
                scores = user_matrix[rows] @ movie_matrix[columns].T
                in_chunk = np.isin(excluded_rows, rows)
                indices = rows.searchsorted(
                    excluded_rows[in_chunk]
                ), columns.searchsorted(excluded_columns[in_chunk])
                scores[indices] = -np.inf
                if len(columns) >= k:
                    lower_bounds[rows] = np.maximum(
                        lower_bounds[rows], np.partition(scores, -k)[:, -k]
                    )
                row_idx, col_idx = np.nonzero(scores >= lower_bounds[rows, None])
                candidates.append(
                    (rows[row_idx], columns[col_idx], scores[row_idx, col_idx])
                )
        rows, columns, scores = map(np.concatenate, zip(*candidates))
        selected = np.flatnonzero(scores >= lower_bounds[rows])
        selected = selected[
            np.lexsort((columns[selected], -scores[selected], rows[selected]))
        ]
        selected = selected[index_within_run(rows[selected]) < k]
        yield rows[selected], columns[selected]


class MovieIndex(NamedTuple):
    """Materialized `movies` with their `cluster`, `block` and `column`, plus the cluster `sizes`.

    Clusters are concatenated in order and split into blocks of bounded size, with up to
    BLOCKS_PER_COLUMN blocks in each column.
    """

    clusters: Clusters
    sizes: np.ndarray
    movies: DataFrame

    @classmethod
    def build(cls, model: FactorModel, seed: int = SEED) -> MovieIndex:
        """Fit clusters on about SAMPLES_PER_CLUSTER movies per cluster, then index every movie."""
        num_clusters = math.ceil(2 * math.sqrt(model.num_movies))
        sample = _sample_rows(
            model.side("movie"),
            model.num_movies,
            num_clusters * SAMPLES_PER_CLUSTER,
            seed,
        )
        clusters = Clusters.fit(
            _movie_points(sample.toArrow().sort_by("draw")), num_clusters
        )

        @arrow_udf("bigint")
        def assign_cluster(bias: pa.Array, factors: pa.Array) -> pa.Array:
            points = _movie_points(pa.record_batch({"bias": bias, "factors": factors}))
            return pa.array(_find_nearest_centroids(points, clusters.centres))

        clustered = model.side("movie").withColumn(
            "cluster", assign_cluster("bias", "factors")
        )
        movies = materialize(clustered, "movie-index")
        sizes = np.zeros(len(clusters.centres), int)
        for cluster, size in movies.groupBy("cluster").count().collect():
            sizes[cluster] = size
        offset, size = (
            f"array({', '.join(map(str, values))})[cluster]"
            for values in (list_offsets(sizes), sizes)
        )
        block_expr = f"({offset} + pmod(xxhash64(id), {size})) div {nearest.VECTORS_PER_BLOCK} AS block"
        column_expr = f"int(block div {BLOCKS_PER_COLUMN}) AS column"
        return cls(
            clusters,
            sizes,
            movies.selectExpr("*", block_expr).selectExpr("*", column_expr),
        )

    def margin(self, exact_recommendations: DataFrame, recall: float) -> float:
        """Return the margin below a user's highest estimate needed to reach `recall` on a sample."""
        movie_clusters = self.movies.selectExpr("id AS item_id", "cluster")
        ground_truth = (
            exact_recommendations.join(movie_clusters, "item_id")
            .select("factors", "cluster")
            .toArrow()
        )
        if not len(ground_truth):
            return math.inf
        gaps = []
        for chunk in _iter_chunks(ground_truth, len(self.sizes)):
            estimates = self.clusters.promises(_user_points(chunk))
            gaps.append(
                estimates.max(axis=1)
                - estimates[np.arange(len(chunk)), chunk["cluster"]]
            )
        return float(np.quantile(np.concatenate(gaps), recall, method="higher"))

    def route(self, users: DataFrame, margin: float) -> DataFrame:
        """Return one row per user and probed `column`, with the user's estimate threshold as `floor`.

        The threshold is lowered until the probed clusters contain at least `wanted` movies.
        `num_probed` is the number of movies in those clusters.
        """
        clusters = self.clusters
        sizes = self.sizes
        column_size = _movies_per_column()
        columns = np.arange(-(-sizes.sum() // column_size))
        offsets = list_offsets(sizes)[:, None]
        cluster_in_column = (offsets // column_size <= columns) & (
            columns <= (offsets + sizes[:, None] - 1) // column_size
        )

        def find_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk for batch in batches for chunk in _iter_chunks(batch, len(sizes))
            ):
                estimates = clusters.promises(_user_points(chunk))
                min_candidates = chunk["wanted"].to_numpy()
                thresholds = estimates.max(axis=1) - margin
                for user in np.flatnonzero(
                    (estimates >= thresholds[:, None]) @ sizes < min_candidates
                ):
                    ranked = np.argsort(-estimates[user])
                    cutoff = (
                        sizes[ranked].cumsum()[:-1].searchsorted(min_candidates[user])
                    )
                    thresholds[user] = estimates[user, ranked[cutoff]]
                thresholds -= _ROUNDING_TOLERANCE
                probe_mask = estimates >= thresholds[:, None]
                rows, column_ids = np.nonzero(
                    probe_mask.astype(np.float32) @ cluster_in_column
                )
                routing_arrays = (
                    column_ids.astype(np.int32),
                    thresholds[rows],
                    (probe_mask @ sizes)[rows],
                )
                yield pa.record_batch(
                    [
                        *chunk.select(["id", "factors"]).take(rows).columns,
                        *routing_arrays,
                    ],
                    ["id", "factors", "column", "floor", "num_probed"],
                )

        routing_exprs = "0 AS column", "0D AS floor", "0L AS num_probed"
        return users.mapInArrow(
            find_columns, users.selectExpr("id", "factors", *routing_exprs).schema
        )

    def search(self, users: Vectors, excluded: DataFrame, k: int) -> DataFrame:
        """Return each routed user's top `k` movies, omitting those `excluded` per `id` and `column`."""
        num_columns = math.ceil(self.sizes.sum() / _movies_per_column())
        num_replicas = math.ceil(
            excluded.sparkSession.sparkContext.defaultParallelism / num_columns
        )
        num_user_blocks = math.ceil(users.count / num_replicas / USERS_PER_BLOCK)
        # Each cell processes one block per step: its movie blocks first, then its user blocks.
        steps = BLOCKS_PER_COLUMN + num_user_blocks
        movie_rows = self.movies.selectExpr(
            "*",
            f"explode(sequence(column, {num_replicas * num_columns - 1}, {num_columns})) AS cell",
            f"block % {BLOCKS_PER_COLUMN} AS step",
        )
        user_rows = users.rows.unionByName(
            excluded, allowMissingColumns=True
        ).selectExpr(
            "*",
            f"pmod(hash(bigint(id)), {num_replicas}) * {num_columns} + column AS cell",
            f"{BLOCKS_PER_COLUMN} + pmod(xxhash64(bigint(id)), {num_user_blocks}) AS step",
        )
        rows = movie_rows.unionByName(user_rows, allowMissingColumns=True).selectExpr(
            f"cell * {steps}L + step AS step", *_MOVIE_COLUMNS, "floor", "excluded"
        )
        cell = expr(f"int(step div {steps})")
        partitioned = rows.repartitionById(
            min(num_replicas * num_columns, MAX_TASKS), cell
        )
        sorted_rows = fill_null_arrays(partitioned.sortWithinPartitions("step"))
        search_partition = partial(_search_cells, self.clusters, steps, k)
        return merge_cell_matches(
            sorted_rows.mapInArrow(search_partition, MATCH_SCHEMA), k
        )


def _movies_per_column() -> int:
    return BLOCKS_PER_COLUMN * nearest.VECTORS_PER_BLOCK


def _search_cells(clusters: Clusters, steps: int, k: int, batches: Batches) -> Batches:
    current_cell, movie_blocks = None, []
    for step, step_batches in group_batches_by_key(batches, "step"):
        if step // steps != current_cell:
            current_cell, movie_blocks = step // steps, []
        rows = pa.Table.from_batches(list(step_batches))
        if step % steps < BLOCKS_PER_COLUMN:
            movies = rows.select(_MOVIE_COLUMNS)
            movie_blocks.append(
                movies.rename_columns({"id": "target_id", "factors": "vector"})
            )
            continue
        is_user = rows["floor"].is_valid()
        rated = rows.select(["id", "excluded"]).filter(pc.invert(is_user))
        rows = rows.select(["id", "factors", "floor"]).filter(is_user)
        excluded = rated["excluded"].take(pc.index_in(rows["id"], rated["id"]))
        users = rows.append_column("excluded", excluded)
        for movies in movie_blocks:
            yield from match_cell(
                users, movies, k, narrow=clusters.shortlist
            ).to_batches()


def recommend_from_index(
    model: FactorModel,
    rated: DataFrame,
    k: int = TOP_K,
    min_recall: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Approximate `recommend_from_catalog`, with a recall of about `min_recall`.

    Scores are exact, and each user gets as many recommendations as with the exact search.
    """
    spark, rated = rated.sparkSession, rated.select("user_id", "item_id")
    if not model.num_users or not model.num_movies:
        return recommend_from_catalog(model, rated, k).limit(0)
    index, exact_recommendations = run_concurrently(
        spark,
        lambda: MovieIndex.build(model, seed),
        lambda: recommend_for_probe_users(model, rated, k, seed),
    )
    margin = index.margin(exact_recommendations, min_recall)
    logger.info("probing %d clusters within a margin of %.3g", len(index.sizes), margin)

    column_lookup = index.movies.selectExpr("id AS item_id", "column")
    rated_in_index = salted_join(
        rated, column_lookup, "item_id", lookup_rows=model.num_movies
    )
    excluded = rated_in_index.groupBy(expr("user_id AS id"), "column").agg(
        expr("collect_set(item_id) AS excluded")
    )
    rated_counts = rated.groupBy(expr("user_id AS id")).agg(
        expr("count(*) AS num_rated")
    )
    users = model.side("user").join(rated_counts, "id", "left")
    users = users.withColumn("wanted", expr(f"{k} + coalesce(num_rated, 0)"))
    routed_users = Vectors(index.route(users, margin), model.num_users)
    return index.search(routed_users, excluded, k).toDF(*RECOMMENDATION_COLUMNS)


def recommend_for_probe_users(
    model: FactorModel, rated: DataFrame, k: int, seed: int = SEED
) -> DataFrame:
    """Return exact recommendations for about NUM_PROBE_USERS random users, with their `factors`."""
    sample = _sample_rows(model.side("user"), model.num_users, NUM_PROBE_USERS, seed)
    users = Vectors(*materialize_with_count(sample, "probed-users"))
    user_factors = users.rows.selectExpr("id AS user_id", "factors")
    rated = salted_join(
        rated, user_factors.drop("factors"), "user_id", "left_semi", users.count
    )
    recommendations = recommend_from_catalog(model, rated, k, users).join(
        user_factors, "user_id"
    )
    return materialize(recommendations, "probed-lists")


def _sample_rows(rows: DataFrame, count: int, sample_size: int, seed: int) -> DataFrame:
    with_random = rows.withColumn("draw", expr(hashed_uniform(seed, "id")))
    return with_random.where(f"draw * {count} < {sample_size}")
