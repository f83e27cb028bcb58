"""Fold new users into a rating model while holding its movie parameters fixed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit

from reelrank.execution import group_by_block, compute_num_tasks
from reelrank.functions.arrays import (
    from_matrix,
    list_offsets,
    run_start_indices,
    to_matrix,
)
from reelrank.functions.batches import Batches
from reelrank.models.factor_model import FactorModel
from reelrank.operators.joins import prepare_lookup, broadcast_if_small
from reelrank.sources.storage import materialize_with_count

EXAMPLES_PER_BLOCK = 200_000
# To limit skew, users with more than EXAMPLES_PER_BLOCK / _PARTS_PER_BLOCK examples are salted
# across blocks and reduced with QR before solving.
_PARTS_PER_BLOCK = 8


def fold_in_users(
    model: FactorModel, ratings: DataFrame, regularization: float = 0.1
) -> DataFrame:
    """Solve an exact ridge regression for each user who rated known movies but is not in the model.

    Minimizes the sum, over the user's ratings, of error^2 + regularization * (bias^2 + |factors|^2).
    Returns `user_id`, `num_ratings`, `bias`, `factors` and the `rmse` of the solution.
    """
    spark = ratings.sparkSession
    valid_ratings = ratings.dropna(subset=["item_id", "rating"])
    rating_counts = valid_ratings.groupBy("user_id", "item_id", "rating").agg(
        expr("count(*) AS copies")
    )
    known_users = model.side("user").selectExpr("id AS user_id")
    new_ratings = rating_counts.join(
        broadcast_if_small(known_users, model.num_users), "user_id", "left_anti"
    )
    new_ratings, num_examples = materialize_with_count(new_ratings, "new-user-ratings")
    num_blocks = compute_num_tasks(spark, num_examples, EXAMPLES_PER_BLOCK)

    skew_threshold = EXAMPLES_PER_BLOCK // _PARTS_PER_BLOCK
    num_salts = expr(f"ceil(count(*) / {skew_threshold}) AS spread")
    skewed_users = new_ratings.groupBy("user_id").agg(num_salts).where("spread > 1")
    movies = model.side("movie").withColumnRenamed("id", "item_id")
    target = col("rating") - lit(model.global_mean) - col("bias")
    # Each equation is [1, movie factors, target] and represents `weight` identical equations.
    equations = (
        new_ratings.join(
            prepare_lookup(skewed_users, num_examples // skew_threshold),
            "user_id",
            "left",
        )
        .join(
            broadcast_if_small(movies, model.num_movies, 4 * model.rank + 64), "item_id"
        )
        .withColumn("terms", concat(lit([1.0]), "factors", array(target)))
        .selectExpr(
            "user_id", "item_id", "spread", "copies", "copies AS weight", "terms"
        )
    )
    base_block = f"pmod(hash(user_id), {num_blocks})"
    salted_block = (
        f"int(pmod({base_block} + pmod(hash(item_id), spread), {num_blocks}))"
    )
    salted_equations = equations.where("spread IS NOT NULL").withColumn(
        "block", expr(salted_block)
    )
    reduced = group_by_block(salted_equations, "block", num_blocks).applyInArrow(
        _reduce_with_qr,
        "user_id bigint, copies bigint, weight bigint, terms array<double>",
    )
    combined = equations.where("spread IS NULL").select(*reduced.columns).union(reduced)

    def solve_partition(batches: Batches) -> Batches:
        for table in _rebatch_by_user(batches):
            yield from _solve(table, regularization).to_batches()

    return (
        combined.repartition(num_blocks, "user_id")
        .sortWithinPartitions("user_id")
        .mapInArrow(
            solve_partition,
            "user_id bigint, num_ratings bigint, bias double, factors array<double>, rmse double",
        )
    )


def _rebatch_by_user(batches: Batches) -> Iterator[pa.Table]:
    """Regroup rows sorted by user into roughly batch-sized tables that never split a user."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_user_start = run_start_indices(
            batch["user_id"].to_numpy(zero_copy_only=False)
        )[-1]
        if last_user_start or (
            buffer and buffer[-1]["user_id"][0] != batch["user_id"][0]
        ):
            yield pa.Table.from_batches([*buffer, batch[:last_user_start]])
            buffer = []
        buffer.append(batch[last_user_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


class _UserLinearSystems:
    """A block's weighted equations, sorted so that each user's rows are contiguous."""

    def __init__(self, block: pa.Table) -> None:
        block = block.sort_by("user_id")
        self.users, self.sizes = np.unique(
            block["user_id"].to_numpy(), return_counts=True
        )
        self.starts = list_offsets(self.sizes)
        self.num_ratings = np.add.reduceat(block["copies"].to_numpy(), self.starts)
        self.equations = (
            to_matrix(block["terms"]) * np.sqrt(block["weight"].to_numpy())[:, None]
        )


def _reduce_with_qr(block: pa.Table) -> pa.Table:
    """Replace each user's equations with their QR factor R, which preserves the squared error."""
    systems = _UserLinearSystems(block)
    reduced_tables = []
    equations_by_user = np.split(systems.equations, systems.starts[1:])
    for user_id, num_ratings, equations in zip(
        systems.users, systems.num_ratings, equations_by_user
    ):
        r_factor = np.linalg.qr(equations, mode="r")
        columns = {
            "user_id": np.full(len(r_factor), user_id),
            "copies": np.r_[num_ratings, np.zeros(len(r_factor) - 1, np.int64)],
            "weight": np.ones(len(r_factor), np.int64),
            "terms": from_matrix(r_factor),
        }
        reduced_tables.append(pa.table(columns))
    return pa.concat_tables(reduced_tables)


def _solve(block: pa.Table, regularization: float) -> pa.Table:
    """Fit every user in a block, batching users that have the same number of equations."""
    systems = _UserLinearSystems(block)
    coefficients = np.empty((len(systems.users), systems.equations.shape[1] - 1))
    squared_errors = np.empty(len(coefficients))
    for size in np.unique(systems.sizes):
        mask = systems.sizes == size
        stacked = systems.equations[systems.starts[mask, None] + np.arange(size)]
        inputs = stacked[:, :, :-1]
        targets = stacked[:, :, -1:]
        solutions = _solve_ridge(
            inputs, targets, regularization * systems.num_ratings[mask, None, None]
        )
        coefficients[mask] = solutions[:, :, 0]
        squared_errors[mask] = np.sum((targets - inputs @ solutions) ** 2, axis=(1, 2))
    columns = {
        "user_id": systems.users,
        "num_ratings": systems.num_ratings,
        "bias": coefficients[:, 0],
        "factors": from_matrix(coefficients[:, 1:]),
        "rmse": np.sqrt(squared_errors / systems.num_ratings),
    }
    return pa.table(columns)


def _solve_ridge(
    inputs: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve a batch of ridge regressions, using the dual form if they are underdetermined."""
    _, num_equations, num_unknowns = inputs.shape
    if num_equations < num_unknowns:
        gram = inputs @ inputs.mT + penalties * np.eye(num_equations)
        return inputs.mT @ np.linalg.solve(gram, targets)
    return np.linalg.solve(
        inputs.mT @ inputs + penalties * np.eye(num_unknowns), inputs.mT @ targets
    )
