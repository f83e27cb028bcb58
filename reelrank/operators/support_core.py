"""K-core filtering of a rating log: enforce minimum support for users and movies jointly."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelrank.defaults import HOLDOUT_SIZE, MIN_RATINGS
from reelrank.operators.joins import salted_join
from reelrank.sources.storage import (
    materialize,
    scratch_folder,
    write_with_metrics,
    write_table,
)


def support_core(
    ratings: DataFrame,
    min_user_degree: int = HOLDOUT_SIZE + 1,
    min_movie_degree: int = MIN_RATINGS,
) -> DataFrame:
    """Return `side`, `id` and `degree` for the largest subgraph that meets the minimum degrees.

    An edge is a distinct rated user-movie pair. Removing a movie lowers its users' degrees and
    vice versa, so nodes below the minimum are pruned iteratively until none remain. Each iteration
    persists only the remaining ids; the edges are rewritten whenever over half have been pruned.
    """
    meets_min_degree = (
        f"degree >= if(side = 'user', {min_user_degree}, {min_movie_degree})"
    )
    edges = ratings.where("rating IS NOT NULL").select("user_id", "item_id").distinct()
    with scratch_folder(ratings.sparkSession, "support-core") as scratch_dir:
        stored_edges, initial_metrics = write_with_metrics(
            edges, f"{scratch_dir}/links", links=F.count("*")
        )
        edges, num_stored = stored_edges, initial_metrics["links"]
        for step in count():
            endpoints = edges.toDF("user", "movie").unpivot(
                [], ["user", "movie"], "side", "id"
            )
            degrees, metrics = write_with_metrics(
                endpoints.groupBy("side", "id").agg(expr("count(*) AS degree")),
                f"{scratch_dir}/degrees-{step}",
                weak=expr(f"count_if(NOT {meets_min_degree})"),
                links=expr("sum(degree) div 2"),
            )
            if not metrics["weak"]:
                return materialize(degrees, "support-core")
            edges = filter_to_members(stored_edges, degrees.where(meets_min_degree))
            if 2 * metrics["links"] < num_stored:
                stored_edges, num_stored = (
                    write_table(edges, f"{scratch_dir}/links-{step}"),
                    metrics["links"],
                )
                edges = stored_edges


def filter_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the rows whose user and movie both appear in `members`, keyed by (`side`, `id`)."""
    columns = df.columns
    for side, join_key in (("movie", "item_id"), ("user", "user_id")):
        ids = members.where(f"side = '{side}'").selectExpr(f"id AS {join_key}")
        df = salted_join(df, ids, join_key, "left_semi")
    return df.select(*columns)
