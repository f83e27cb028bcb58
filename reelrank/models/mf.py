"""Biased matrix factorization for predicting star ratings, trained on squared error."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, when

from reelrank.execution import MAX_TASKS, run_concurrently
from reelrank.functions.arrays import run_start_indices
from reelrank.functions.ratings import stable_sum
from reelrank.models.descent import SINGLE_STEP_COST, SgdSteps, UpdateRule
from reelrank.models.factor_model import (
    RATING_MODEL,
    FactorModel,
    initialize_parameters,
)
from reelrank.models.sgd import (
    Batches,
    CachedPages,
    Cell,
    Page,
    SgdSettings,
    descend,
    descended,
)
from reelrank.models.strata import (
    PagedExamples,
    Grid,
    assign_slots_to_blocks,
    find_hot_ids,
    compute_slot_loads,
)
from reelrank.operators.ordering import repeat_rows
from reelrank.operators.split import Split
from reelrank.sources.storage import scratch_folder, write_with_metrics, write_table
from reelrank.validation import require_columns

MF_SETTINGS = SgdSettings(learning_rate=0.01, regularization=0.1, epochs=15)
RATINGS_PER_PAGE = 1 << 17

_EXAMPLE_COLUMNS = ("user_id", "item_id", "rating")
# A page stores each `SgdSteps` array as raw bytes.
_PAGE_DTYPES = SgdSteps(
    users="<i8", movies="<i8", places="(2,)<i4", targets="<f4", rounds="<i8"
)
_PAGE_SCHEMA = ", ".join(
    ["cell int", "page bigint", *(f"{name} binary" for name in SgdSteps._fields)]
)


def fit_mf(
    train: DataFrame | Split,
    settings: SgdSettings = MF_SETTINGS,
    progress_dir: str | None = None,
    start_from: FactorModel | None = None,
    global_mean: float | None = None,
) -> FactorModel:
    """Fit a rating model to rows of `user_id`, `item_id` and `rating`, or to a split's training set.

    The model has a row for every user and movie in `train`, even those with only null ratings.
    Ids present in `start_from` are warm-started from its parameters. `global_mean` defaults to
    the mean training rating. Calling again with the same `progress_dir` resumes an interrupted run.
    """
    _validate_rank(start_from, settings)
    rating_counts = _count_distinct_ratings(train)
    with scratch_folder(rating_counts.sparkSession, "mf") as scratch_dir:
        ratings = _PartitionedRatings.deal(
            rating_counts, settings, scratch_dir, global_mean
        )
        return ratings.fit(settings, progress_dir, start_from)


@contextmanager
def continued_mf(
    train: DataFrame,
    settings: SgdSettings,
    start_from: FactorModel,
    global_mean: float | None,
) -> Iterator[tuple[DataFrame, float | None]]:
    """Warm-start training as `fit_mf` does, and yield the parameters and global mean.

    The caller must save the parameters before leaving the `with` block.
    """
    _validate_rank(start_from, settings)
    with scratch_folder(train.sparkSession, "mf") as scratch_dir:
        ratings = _PartitionedRatings.deal(
            _count_distinct_ratings(train), settings, scratch_dir, global_mean
        )
        initial_parameters = _start(ratings.ids, settings, start_from)
        with descended(
            initial_parameters, ratings.examples, shuffled, RatingUpdate, settings
        ) as parameters:
            yield parameters, ratings.mean


def fit_mf_variants(
    train: DataFrame | Split, variants: Sequence[SgdSettings]
) -> list[FactorModel]:
    """Fit one rating model per variant concurrently.

    The ratings are partitioned only once, using the first variant's settings.
    """
    rating_counts = _count_distinct_ratings(train)
    spark = rating_counts.sparkSession
    with scratch_folder(spark, "mf") as scratch_dir:
        ratings = _PartitionedRatings.deal(rating_counts, variants[0], scratch_dir)
        with closing(CachedPages(ratings.examples, is_shared=True)) as pages:
            fit_jobs = (
                partial(ratings.fit, settings, pages=pages) for settings in variants
            )
            return run_concurrently(spark, *fit_jobs)


class _PartitionedRatings(NamedTuple):
    """The training ids and ratings, with the ratings centered on `mean` and partitioned by cell."""

    ids: DataFrame
    examples: PagedExamples
    mean: float | None

    @classmethod
    def deal(
        cls,
        rating_counts: DataFrame,
        settings: SgdSettings,
        folder: str,
        mean: float | None = None,
    ) -> _PartitionedRatings:
        """Partition the ratings, write the training inputs to `folder` and discard intermediates."""
        with scratch_folder(rating_counts.sparkSession, "mf-layout") as scratch_dir:
            return cls._deal(rating_counts, settings, folder, scratch_dir, mean)

    @classmethod
    def _deal(
        cls,
        rating_counts: DataFrame,
        settings: SgdSettings,
        folder: str,
        scratch_dir: str,
        mean: float | None,
    ) -> _PartitionedRatings:
        steps_expr = "if(rating IS NULL, 0, copies)"
        rating_counts, totals = write_with_metrics(
            rating_counts,
            f"{scratch_dir}/ratings",
            count=expr(f"coalesce(sum({steps_expr}), 0)"),
            sum=stable_sum("rating * copies"),
        )
        if mean is None and totals["count"]:
            mean = totals["sum"] / totals["count"]
        pair_steps = rating_counts.selectExpr(
            "user_id AS user", "item_id AS movie", f"{steps_expr} AS steps"
        )
        by_id = pair_steps.unpivot("steps", ["user", "movie"], "side", "id").groupBy(
            "side", "id"
        )
        # Duplicate ratings are processed in runs, so they add less load than a hot id's other steps.
        agg_exprs = (
            "sum(steps) AS steps",
            f"sum(ceil(steps / {SINGLE_STEP_COST})) AS load",
        )
        ids, id_metrics = write_with_metrics(
            by_id.agg(*map(expr, agg_exprs)), f"{scratch_dir}/ids", n=count("*")
        )

        num_blocks, unreplicated_ids = (
            settings.num_blocks(totals["count"], id_metrics["n"]),
            ids,
        )
        hot_ids_by_side = (
            find_hot_ids(ids, totals["count"] / num_blocks)
            if settings.copy_hot_ids
            else {}
        )
        for side, hot_ids in hot_ids_by_side.items():
            unreplicated_ids = unreplicated_ids.where(
                (col("side") != side) | ~col("id").isin(hot_ids)
            )
        slot_blocks = {
            side: assign_slots_to_blocks(loads, num_blocks)
            for side, loads in compute_slot_loads(unreplicated_ids).items()
        }
        # Replicas of a movie stay in separate blocks only if they all rotate in lockstep, so routing
        # is disabled when any movie is replicated.
        grid = Grid(
            num_blocks,
            settings.seed,
            slot_blocks,
            hot_ids_by_side,
            routed=not hot_ids_by_side.get("movie"),
        )
        examples = PagedExamples.store(
            _pages(rating_counts, grid, mean or 0), grid, f"{folder}/examples"
        )
        return cls(
            write_table(_with_rater_blocks(ids, rating_counts, grid), f"{folder}/ids"),
            examples,
            mean,
        )

    def fit(
        self,
        settings: SgdSettings,
        progress_dir: str | None = None,
        start_from: FactorModel | None = None,
        pages: CachedPages | None = None,
    ) -> FactorModel:
        initial_parameters = _start(self.ids, settings, start_from)
        examples = self.examples
        fitted = descend(
            initial_parameters,
            examples,
            shuffled,
            RatingUpdate,
            settings,
            progress_dir,
            pages,
        )
        return FactorModel(
            kind=RATING_MODEL, rank=settings.rank, global_mean=self.mean, **fitted
        )


def _with_rater_blocks(
    ids: DataFrame, rating_counts: DataFrame, grid: Grid
) -> DataFrame:
    """Return every training `side` and `id`, with the blocks of each movie's raters in `stops`."""
    users = ids.where("side = 'user'").selectExpr("side", "bigint(id) AS id")
    rater_block = when(col("rating").isNotNull(), grid.block_of("user", "user_id"))
    by_movie = rating_counts.select(
        expr("bigint(item_id) AS id"), rater_block.alias("stop")
    ).groupBy("id")
    movies = by_movie.agg(expr("'movie' AS side"), expr("collect_set(stop) AS stops"))
    return users.unionByName(movies, allowMissingColumns=True)


def _pages(rating_counts: DataFrame, grid: Grid, mean: float) -> DataFrame:
    """Randomize the order of each cell's ratings and split them into pages of bounded size."""
    examples = repeat_rows(
        rating_counts.where("rating IS NOT NULL"), numbered_as="repeat"
    ).selectExpr(
        f"xxhash64({grid.seed}, user_id, item_id, rating, repeat) AS lot",
        "bigint(user_id) AS user_id",
        "bigint(item_id) AS item_id",
        f"float(rating - {float(mean)!r}D) AS target",
    )
    num_blocks = grid.blocks
    user_block, movie_block = (
        when(
            col(id_column).isin(grid.copied.get(side, [])),
            pmod(F.hash("lot", id_column), num_blocks),
        )
        .otherwise(grid.block_of(side, id_column))
        .alias(f"{side}_block")
        for side, id_column in (("user", "user_id"), ("movie", "item_id"))
    )
    cell_expr = f"pmod(movie_block - user_block, {num_blocks}) * {num_blocks} + user_block AS cell"
    cell_examples = examples.select("*", user_block, movie_block).selectExpr(
        cell_expr, *examples.columns
    )
    partitioned = cell_examples.repartitionById(min(num_blocks**2, MAX_TASKS), "cell")
    # Spark's fast prefix sort only uses the first key, so omit `cell` when each task has one cell.
    sort_columns = (
        examples.columns if num_blocks**2 <= MAX_TASKS else cell_examples.columns
    )
    pages = partitioned.sortWithinPartitions(sort_columns).mapInArrow(
        _build_pages, _PAGE_SCHEMA
    )
    position_exprs = (
        f"int(cell div {num_blocks}) AS shift",
        f"cell % {num_blocks} AS block",
    )
    return pages.selectExpr("*", *position_exprs).drop("cell")


def _build_pages(batches: Batches) -> Batches:
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [*run_start_indices(batch["cell"].to_numpy()), len(batch)]
        )
    )
    for cell, cell_runs in groupby(runs, lambda run: run["cell"][:1]):
        for page, rows in enumerate(_rebatch(cell_runs, RATINGS_PER_PAGE)):
            users, movies, targets = map(
                np.asarray, rows.select(["user_id", "item_id", "target"])
            )
            serialized = (
                [array.tobytes()]
                for array in SgdSteps.of(users, movies[:, None], targets)
            )
            yield pa.record_batch(
                [cell, [page], *serialized], ["cell", "page", *SgdSteps._fields]
            )


def _rebatch(batches: Batches, size: int) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > size:
            rows = pa.concat_batches(buffer)
            yield rows[:size]
            buffer = [rows[size:]]
    yield pa.concat_batches(buffer)


def shuffled(page: Page, cell: Cell, rng: np.random.Generator) -> Iterator[SgdSteps]:
    """Deserialize a page and yield its SGD steps, one per rating, in a new random order."""
    arrays = (
        np.frombuffer(page[name], dtype)
        for name, dtype in _PAGE_DTYPES._asdict().items()
    )
    yield SgdSteps(*arrays).shuffled(rng)


class RatingUpdate(UpdateRule):
    """SGD update for a user-movie pair, minimizing half the squared error of the centered rating."""

    width = 2
    losses = staticmethod(np.square)

    def together(self, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        user, movie = params = self.values.take(rows.T, axis=0, mode="clip")
        errors = (
            targets - user[:, 0] - movie[:, 0] - np.vecdot(user[:, 1:], movie[:, 1:])
        )
        scaled_errors = self.rate * errors
        deltas = params[::-1] * scaled_errors[:, None]
        deltas[:, :, 0] = scaled_errors
        params *= self.keep
        params += deltas
        self.stored.put(rows.T, params.view(self.stored.dtype))
        return errors

    def one_by_one(self, rows: np.ndarray, targets: np.ndarray) -> list[float]:
        before, after, update_matrix = map(
            memoryview, (self.before, self.after, self.mixer)
        )
        (user, movie), errors = self.before[:, 1:], []
        for row_indices, target in zip(rows, targets.tolist()):
            self.stored.take(row_indices, 0, self.taken, "clip")
            user_bias, movie_bias = before[0, 0], before[1, 0]
            errors.append(
                error := target - user_bias - movie_bias - float(user.dot(movie))
            )
            update_matrix[0, 1] = update_matrix[1, 0] = scaled_error = self.rate * error
            self.mixer.dot(self.before, self.after)
            after[0, 0], after[1, 0] = (
                self.keep * user_bias + scaled_error,
                self.keep * movie_bias + scaled_error,
            )
            self.stored.put(row_indices, self.made)
        return errors

    def repeatedly(self, rows: np.ndarray, targets: np.ndarray) -> list[float]:
        """Apply consecutive updates to the same user-movie pair.

        Each step only rescales the sum and the difference of the two vectors, so the loop needs
        only scalar arithmetic.
        """
        user = self.values[rows[0, 0]]
        movie = self.values[rows[0, 1]]
        half_sum = (user[1:] + movie[1:]) / 2
        half_diff = (user[1:] - movie[1:]) / 2
        sum_sq_norm = float(half_sum.dot(half_sum))
        diff_sq_norm = float(half_diff.dot(half_diff))
        user_bias = float(user[0])
        movie_bias = float(movie[0])
        a = 1.0
        b = 1.0
        errors = []
        for target in targets.tolist():
            errors.append(
                error := target
                - user_bias
                - movie_bias
                - a * a * sum_sq_norm
                + b * b * diff_sq_norm
            )
            scaled_error = self.rate * error
            a = a * (self.keep + scaled_error)
            b = b * (self.keep - scaled_error)
            user_bias = self.keep * user_bias + scaled_error
            movie_bias = self.keep * movie_bias + scaled_error
        half_sum *= a
        half_diff *= b
        user[0], user[1:] = user_bias, half_sum + half_diff
        movie[0], movie[1:] = movie_bias, half_sum - half_diff
        return errors


def training_rmse(model: FactorModel) -> DataFrame:
    """Return the rating count and RMSE per `epoch`; each error is measured before its update."""
    return model.training_curve().selectExpr(
        "epoch", "examples AS num_ratings", "sqrt(mean_loss) AS rmse"
    )


def _validate_rank(initial_model: FactorModel | None, settings: SgdSettings) -> None:
    if initial_model and initial_model.rank != settings.rank:
        raise ValueError(
            f"stored vectors have {initial_model.rank} values, not {settings.rank}"
        )


def _count_distinct_ratings(train: DataFrame | Split) -> DataFrame:
    if isinstance(train, Split):
        return train.train_copies(*_EXAMPLE_COLUMNS)
    require_columns(train, _EXAMPLE_COLUMNS, "the training table")
    return train.groupBy(*_EXAMPLE_COLUMNS).agg(expr("count(*) AS copies"))


def _start(
    ids: DataFrame, settings: SgdSettings, initial_model: FactorModel | None
) -> DataFrame:
    if initial_model is None:
        return initialize_parameters(ids, settings.rank, settings.seed)
    existing = initial_model.parameters.select("side", "id", "bias", "factors").join(
        ids, ["side", "id"]
    )
    existing = existing.selectExpr(
        "side",
        "id",
        "float(bias) AS bias",
        "cast(factors AS array<float>) AS factors",
        "stops",
    )
    new_ids = ids.join(existing, ["side", "id"], "left_anti")
    return existing.union(initialize_parameters(new_ids, settings.rank, settings.seed))
