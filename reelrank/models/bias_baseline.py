"""Bias-only baseline rating model: user and movie biases, solved to convergence."""

from __future__ import annotations

from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.operators.joins import prepare_lookup
from reelrank.sources.storage import materialize, scratch_folder, write_with_metrics

_MAX_ITERATIONS = 200


def fit_biases(
    pair_totals: DataFrame, regularization: float = 0.1, tolerance: float = 1e-5
) -> DataFrame:
    """Fit the biases and return `side`, `id`, `num_ratings` and `baseline` (mean rating + bias).

    `pair_totals` has `num_ratings` and `rating_sum` per user and movie. The biases u and v
    minimise the sum over ratings of (rating - mean - u - v)^2 + regularization * (u^2 + v^2),
    and each is within `tolerance` of its optimal value.

    Given the movie biases, every user bias has a closed form. Substituting it leaves a positive
    definite system in the movie biases, solved with the Chronopoulos and Gear (1989) variant of
    conjugate gradients, which needs one Spark job per iteration.
    """
    if regularization <= 0:
        raise ValueError("regularization must be positive for the biases to be unique")
    with scratch_folder(
        pair_totals.sparkSession, "biases"
    ) as scratch_dir, ExitStack() as stack:
        system = _BiasSystem(pair_totals, 1 + regularization, f"{scratch_dir}/pairs")
        stack.callback(system.pairs.unpersist)
        # Updating users and then movies reduces every error by at least this fraction, so the
        # size of one such update bounds the remaining error.
        update_threshold = tolerance * (1 - system.shrink**-2)
        state_df, step_size, prev_residual_sq = system.start(), 1.0, 0.0
        for iteration in count():
            state_df, metrics = write_with_metrics(
                system.with_response(state_df),
                f"{scratch_dir}/iteration-{iteration}",
                fit=expr("sum(num_ratings * update * update)"),
                curvature=expr("sum(num_ratings * update * response)"),
                update=expr("coalesce(max(abs(update)), 0)"),
            )
            if metrics["update"] <= update_threshold:
                return materialize(system.baselines(state_df), "baselines")
            if iteration == _MAX_ITERATIONS:
                raise ArithmeticError(
                    f"biases did not converge in {iteration} iterations"
                )
            momentum = metrics["fit"] / prev_residual_sq if iteration else 0.0
            step_size = metrics["fit"] / (
                metrics["curvature"] - momentum * metrics["fit"] / step_size
            )
            state_df, prev_residual_sq = (
                _apply_solver_step(state_df, step_size, momentum),
                metrics["fit"],
            )


class _BiasSystem:
    """The normal equations, expressed as averages over the materialized (user, movie) pairs.

    The pairs are partitioned by user and cached, so each user's value is computed and consumed in
    one partition. This avoids a broadcast, which would go through the driver on every iteration.
    """

    def __init__(self, pair_totals: DataFrame, shrinkage: float, path: str) -> None:
        rated_pairs = pair_totals.where("num_ratings > 0")
        pairs, metrics = write_with_metrics(
            rated_pairs.select("user_id", "item_id", "num_ratings", "rating_sum"),
            path,
            mean=expr("coalesce(sum(rating_sum) / sum(num_ratings), 0)"),
        )
        self.shrink = shrinkage
        self.mean = f"{metrics['mean']!r}D"
        self.num_movies = pairs.selectExpr("approx_count_distinct(item_id)").first()[0]
        num_partitions = int(
            pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.pairs = pairs.repartition(num_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
        self.pairs.persist()

    def average(
        self, key: str, total_expr: str, values: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate the per-pair `total_expr` into a regularized mean `value` per `key`.

        If `values` is given, `total_expr` may reference the other side's `value` column.
        """
        pairs = self.pairs
        if values is not None:
            join_key = values.columns[0]
            values = values.select(join_key, "value")
            if join_key == "user_id":
                pairs = pairs.join(values.hint("merge"), join_key)
            else:
                pairs = pairs.join(prepare_lookup(values, self.num_movies), join_key)
        return pairs.groupBy(key).agg(
            expr(f"sum({total_expr}) / sum(num_ratings) / {self.shrink!r}D AS value"),
            expr("sum(num_ratings) AS num_ratings"),
        )

    def best_biases(self, key: str, fixed_biases: DataFrame | None) -> DataFrame:
        """Return the optimal biases for one side, holding the other side's biases fixed."""
        prediction = self.mean if fixed_biases is None else f"({self.mean} + value)"
        return self.average(
            key, f"rating_sum - num_ratings * {prediction}", fixed_biases
        )

    def start(self) -> DataFrame:
        """Return the initial state: zero movie biases, with the residual in `update`.

        The residual is the change in movie biases from refitting users and then movies.
        """
        return self.best_biases(
            "item_id", self.best_biases("user_id", None)
        ).selectExpr(
            "item_id",
            "num_ratings",
            "value AS update",
            "0D AS bias",
            "0D AS direction",
            "0D AS direction_response",
        )

    def with_response(self, state_df: DataFrame) -> DataFrame:
        """Add `response`, the product of the system matrix and the `update` vector."""
        updates = state_df.selectExpr("item_id", "update AS value")
        user_means = self.average("user_id", "num_ratings * value", updates)
        movie_means = self.average("item_id", "num_ratings * value", user_means).select(
            "item_id", "value"
        )
        joined = state_df.join(movie_means.hint("merge"), "item_id")
        return joined.selectExpr(*state_df.columns, "update - value AS response")

    def baselines(self, state_df: DataFrame) -> DataFrame:
        """Return the user and movie baselines for the movie biases in `state_df`."""
        movie_biases = state_df.selectExpr("item_id", "bias AS value", "num_ratings")
        user_biases = self.best_biases("user_id", movie_biases)
        biases = user_biases.selectExpr("'user' AS side", "*").union(
            movie_biases.selectExpr("'movie'", "*")
        )
        return biases.selectExpr(
            "side", "user_id AS id", "num_ratings", f"{self.mean} + value AS baseline"
        )


def _apply_solver_step(
    state_df: DataFrame, step_size: float, momentum: float
) -> DataFrame:
    direction = f"(update + {momentum!r}D * direction)"
    response = f"(response + {momentum!r}D * direction_response)"
    return state_df.selectExpr(
        "item_id",
        "num_ratings",
        f"update - {step_size!r}D * {response} AS update",
        f"bias + {step_size!r}D * {direction} AS bias",
        f"{direction} AS direction",
        f"{response} AS direction_response",
    )
