"""Approximate profiling with fixed-size sketches, for logs too large to count exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, trunc, xxhash64

from reelrank.defaults import TOP_K
from reelrank.functions.dates import epoch_to_date
from reelrank.operators.ordering import top_n
from reelrank.operators.profiling import with_density
from reelrank.sources.storage import materialize_with_count

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

_ESTIMATE_EXPRS = (
    "coalesce(sum(num_rows), 0) AS num_rows",
    "hll_sketch_estimate(hll_union_agg(user_sketch)) AS users",
    "hll_sketch_estimate(hll_union_agg(movie_sketch)) AS movies",
)


def monthly_summaries(ratings: DataFrame) -> DataFrame:
    """Build a row count and mergeable user and movie HLL sketches per UTC month (or 'unknown')."""
    month = trunc(epoch_to_date("ts_epoch"), "month").alias("month")
    summaries = ratings.groupBy(month).agg(
        expr("count(*) AS num_rows"),
        expr(f"hll_sketch_agg(user_id, {_REGISTER_BITS}) AS user_sketch"),
        expr(f"hll_sketch_agg(item_id, {_REGISTER_BITS}) AS movie_sketch"),
    )
    period_expr = "coalesce(left(string(month), 7), 'unknown') AS period"
    return summaries.selectExpr(period_expr, "num_rows", "user_sketch", "movie_sketch")


def estimate_range(
    summaries: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Estimate rows, users, movies and density over an inclusive range of `yyyy-MM` months."""
    months = summaries.where(col("period").between(first_month, last_month))
    return with_density(months.selectExpr(*_ESTIMATE_EXPRS)).drop("sparsity")


def estimate_periods(summaries: DataFrame) -> DataFrame:
    """Estimate rows, users, movies and density per period, plus an overall 'all' row."""
    per_period = summaries.groupBy("period").agg(*map(expr, _ESTIMATE_EXPRS))
    overall = summaries.selectExpr("'all' AS period", *_ESTIMATE_EXPRS)
    return with_density(per_period.unionByName(overall)).drop("sparsity")


def activity_quantiles(
    activities: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate rating count percentiles per `side`, with a rank error of at most `rank_error`."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    accuracy = math.ceil(1 / rank_error)
    per_side = activities.groupBy("side").agg(
        expr("count(*) AS entities"),
        expr(
            f"approx_percentile(num_ratings, array({quantiles_sql}), {accuracy}) AS activity"
        ),
    )
    labelled = per_side.withColumn("percentile", lit(list(percentiles)))
    exploded = labelled.selectExpr(
        "side", "entities", "inline(arrays_zip(percentile, activity))"
    )
    return exploded.select("side", "percentile", "entities", "activity")


def frequent_titles(
    titled_ratings: DataFrame, n: int = TOP_K, error: float = 0.001
) -> DataFrame:
    """Estimate the `n` most rated titles, with counts within `error` times the number of ratings.

    Each partition emits one frequent-items sketch instead of one count per title.
    """
    rated = titled_ratings.where("rating IS NOT NULL").select("title")
    # The sketch's error is less than 3 / max_tracked of the input row count.
    max_tracked = max(n, math.ceil(3 / error))
    estimates = rated.selectExpr(f"inline(approx_top_k(title, {n}, {max_tracked}))")
    candidates, num_found = materialize_with_count(
        estimates.toDF("title", "est_ratings"), "frequent-titles"
    )
    if num_found < n:
        # Titles that the sketch does not report are all within the error bound of each other, so
        # any of them can pad the result. The padding titles are counted exactly.
        sample = rated.distinct().orderBy(xxhash64("title"), "title").limit(n)
        padding = [
            row.title for row in sample.join(candidates, "title", "left_anti").collect()
        ]
        candidates = candidates.union(
            rated.where(col("title").isin(padding)).groupBy("title").count()
        )
    ranked = top_n(candidates, "est_ratings", "title", n)
    return ranked.select("rank", "title", "est_ratings")
