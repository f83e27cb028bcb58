"""A fitted factor model: a bias and a factor vector for every user and movie."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit

from reelrank.defaults import SEED
from reelrank.execution import create_local_df
from reelrank.functions.arrays import from_matrix, index_within_run
from reelrank.functions.randomness import hashed_normals
from reelrank.functions.vectors import dot
from reelrank.operators.joins import broadcast_if_small, can_broadcast
from reelrank.operators.nearest import Vectors
from reelrank.operators.pair_products import attach_products
from reelrank.sources.storage import write_parquet
from reelrank.sources.versioned import VersionedFolder
from reelrank.validation import require_columns

# A rating model scores mean + user bias + movie bias + dot product, and falls back to the mean.
RATING_MODEL = "rating"
# A ranking model scores movie bias + dot product, and falls back to 0.
RANKING_MODEL = "ranking"

PARAMETERS_SCHEMA = "side string, id bigint, bias float, factors array<float>"
RANK = 64
INIT_STDDEV = 0.1

_ID_COLUMNS = {"user": "user_id", "movie": "item_id"}


@dataclass(frozen=True)
class FactorModel:
    """A latent factor model backed by a DataFrame of parameters.

    `parameters` has one row per `side` (user or movie) and `id`, with `bias` and `factors`.
    `history` holds the epoch number, example count and mean loss of each training epoch.
    """

    parameters: DataFrame
    kind: str
    rank: int
    num_users: int
    num_movies: int
    global_mean: float | None = 0.0
    settings: dict[str, Any] = field(default_factory=dict)
    history: Sequence[Sequence[Any]] = ()

    @classmethod
    def from_tables(
        cls,
        users: DataFrame,
        movies: DataFrame,
        kind: str,
        global_mean: float | None = 0.0,
    ) -> FactorModel:
        """Create a model from externally fitted user and movie factor tables."""
        parameters = as_parameters(users, "user").union(as_parameters(movies, "movie"))
        return cls.from_parameters(parameters, kind, global_mean)

    @classmethod
    def from_parameters(
        cls, parameters: DataFrame, kind: str, global_mean: float | None = 0.0
    ) -> FactorModel:
        """Create a model from parameter rows, validating that all vectors have the same length."""
        min_length, max_length, num_users, num_movies = parameters.selectExpr(
            "min(size(factors))",
            "max(size(factors))",
            "count_if(side = 'user')",
            "count_if(side = 'movie')",
        ).first()
        if min_length != max_length:
            raise ValueError(
                f"factor vectors differ in length, from {min_length} to {max_length}"
            )
        return cls(
            parameters, kind, max_length or RANK, num_users, num_movies, global_mean
        )

    def side(self, side: str) -> DataFrame:
        """Return `id`, `bias` and `factors` for either the users or the movies."""
        return self.parameters.where(f"side = '{side}'").select("id", "bias", "factors")

    def score(self, pairs: DataFrame, keep_best: int | None = None) -> DataFrame:
        """Add an unclipped `score`, `user_known` and `movie_known` to user-movie pairs.

        If either id is unknown, the fallback score is used and the known side's bias is ignored.
        If `keep_best` is set, rows that cannot rank in their user's top `keep_best` (ties broken
        by movie id) may be dropped.
        """
        joined = self._with_products(pairs, keep_best)
        product = col("_product")
        if self.kind == RATING_MODEL:
            fallback = lit(self.global_mean).cast("double")
            score = fallback + col("_user_bias") + col("_movie_bias") + product
        else:
            fallback = lit(0.0)
            score = col("_movie_bias") + product
        return joined.select(
            *pairs.columns,
            coalesce(score, fallback).alias("score"),
            expr("_user_bias IS NOT NULL AS user_known"),
            expr("_movie_bias IS NOT NULL AS movie_known"),
        )

    @property
    def streams_pairs(self) -> bool:
        """Whether `score` partitions pairs over a grid because neither side can be broadcast."""
        return not can_broadcast(
            self.parameters, min(self.num_users, self.num_movies), self._row_bytes
        )

    @property
    def _row_bytes(self) -> int:
        return 4 * self.rank + 64

    def _with_products(self, pairs: DataFrame, keep_best: int | None) -> DataFrame:
        """Add both biases and the dot product, without shuffling a vector with every pair."""
        counts = {"user": self.num_users, "movie": self.num_movies}
        if self.streams_pairs:
            side_vectors = (
                Vectors(self.side(side), count) for side, count in counts.items()
            )
            top_k_filter = None
            if keep_best and (
                self.kind != RATING_MODEL or self.global_mean is not None
            ):
                top_k_filter = partial(
                    _top_k_per_user, self.kind, self.global_mean, keep_best
                )
            return attach_products(pairs, *side_vectors, self.rank, top_k_filter)
        # Join the larger side first, so its vectors feed the broadcast join without another shuffle.
        for side in sorted(counts, key=counts.get, reverse=True):
            side_df = self.side(side).toDF(
                _ID_COLUMNS[side], f"_{side}_bias", f"_{side}_factors"
            )
            side_df = broadcast_if_small(side_df, counts[side], self._row_bytes)
            pairs = pairs.join(side_df, _ID_COLUMNS[side], "left")
        return pairs.withColumn(
            "_product", dot("_user_factors", "_movie_factors", self.rank)
        )

    def training_curve(self) -> DataFrame:
        """Return `epoch`, `examples` and `mean_loss`; each loss is measured before its update."""
        schema = "epoch int, examples bigint, mean_loss double"
        return create_local_df(self.parameters.sparkSession, self.history, schema)

    def save(self, path: str) -> FactorModel:
        """Save the model as a new version under `path` and return the reloaded model."""
        store = VersionedFolder(self.parameters.sparkSession, path)
        metadata = {attr.name: getattr(self, attr.name) for attr in fields(self)}
        del metadata["parameters"]
        with store.new_version(**metadata) as draft:
            write_parquet(self.parameters, draft.path)
        return self.load(store.spark, path, draft.version)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> FactorModel:
        """Load a saved model version, defaulting to the latest."""
        store = VersionedFolder(spark, path)
        return cls(spark.read.parquet(store.folder(version)), **store.notes(version))


def _top_k_per_user(
    kind: str, mean: float, count: int, pairs: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each user's top `count` rows in a batch.

    Uses the same arithmetic as `FactorModel.score` and the same sort order as Spark.
    """
    fallback, biases = 0.0, pairs["_movie_bias"]
    if kind == RATING_MODEL:
        fallback = float(mean)
        biases = pc.add(pc.add(float(mean), pairs["_user_bias"]), biases)
    scores = pc.add(biases, pairs["_product"]).fill_null(fallback)
    sort_keys = pairs.select(["user_id", "item_id"]).append_column("score", scores)
    sort_order = [
        ("user_id", "ascending"),
        ("score", "descending"),
        ("item_id", "ascending"),
    ]
    sorted_indices = pc.sort_indices(
        sort_keys, sort_order, null_placement="at_start"
    ).to_numpy()
    user_codes = (
        pairs["user_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    return pairs.take(
        sorted_indices[index_within_run(user_codes[sorted_indices]) < count]
    )


def as_parameters(factor_table: DataFrame, side: str) -> DataFrame:
    """Convert a user or movie factor table to the `FactorModel.parameters` schema."""
    id_column = _ID_COLUMNS[side]
    require_columns(
        factor_table, (id_column, "bias", "factors"), f"the {side} factor table"
    )
    return factor_table.selectExpr(
        f"'{side}' AS side", f"{id_column} AS id", "bias", "factors"
    )


def initialize_parameters(
    ids: DataFrame, rank: int = RANK, seed: int = SEED
) -> DataFrame:
    """Initialize biases to zero and factors to small, normally distributed values.

    The factors depend only on the seed, `side` and `id`. Any other columns of `ids` are kept
    after the parameter columns.
    """

    @arrow_udf("array<float>")
    def sample_factors(sides: pa.Array, id_: pa.Array) -> pa.Array:
        is_user = np.asarray(pc.equal(sides, "user"))
        normals = hashed_normals(
            seed, is_user[:, None], np.asarray(id_)[:, None], np.arange(rank)
        )
        return from_matrix((INIT_STDDEV * normals).astype(np.float32))

    parameter_cols = expr("float(0) AS bias"), sample_factors("side", "id").alias(
        "factors"
    )
    return ids.select("side", "id", *parameter_cols, *ids.drop("side", "id").columns)


def to_double_precision(parameters: DataFrame) -> DataFrame:
    """Cast `bias` and `factors` to double; they are trained and stored in single precision."""
    casts = {
        "bias": expr("double(bias)"),
        "factors": expr("cast(factors AS array<double>)"),
    }
    return parameters.withColumns(casts)
