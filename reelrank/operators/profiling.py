"""Exact profiling of a ratings table: size, sparsity and activity distributions.

Distributions are computed from a frequency table with one row per distinct rating count. A table
of n ratings has at most sqrt(2n) distinct counts, so the frequency table stays small at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from reelrank.operators.cleaning import get_movie_titles
from reelrank.operators.totals import most_rated, roll_up, top_rated
from reelrank.sources.storage import materialize
from reelrank.validation import require_at_least

HISTOGRAM_BINS = 50
PREVIEW_ROWS = 5


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `n` rows sorted by all columns, since stored rows have no defined order."""
    return df.orderBy(*map(asc_nulls_last, df.columns)).limit(n)


def activity(ratings_df: DataFrame) -> DataFrame:
    """Count rows (`num_rows`) and non-null ratings (`num_ratings`) per `side` (user or movie) and `id`."""
    unpivoted_df = ratings_df.selectExpr(
        "user_id AS user", "item_id AS movie", "rating"
    ).unpivot("rating", ["user", "movie"], "side", "id")
    return unpivoted_df.groupBy("side", "id").agg(
        expr("count(*) AS num_rows"), expr("count(rating) AS num_ratings")
    )


def dataset_counts(ratings_df: DataFrame) -> DataFrame:
    """Count rows, distinct users and distinct movies, and add the user-movie matrix density."""
    counts_df = activity(ratings_df).selectExpr(
        "coalesce(sum(if(side = 'user', num_rows, 0)), 0) AS num_rows",
        "count(if(side = 'user', id, NULL)) AS users",
        "count(if(side = 'movie', id, NULL)) AS movies",
    )
    return with_density(counts_df)


def with_density(counts_df: DataFrame) -> DataFrame:
    """Add `density` and `sparsity`. Duplicate pairs are counted, so density may exceed 1."""
    density_expr = "try_divide(num_rows, double(users) * movies)"
    return counts_df.selectExpr(
        "*", f"{density_expr} AS density", f"1 - {density_expr} AS sparsity"
    )


def rating_distribution(ratings_df: DataFrame) -> DataFrame:
    """Count the rows for each non-null rating value."""
    return (
        ratings_df.where("rating IS NOT NULL")
        .groupBy("rating")
        .agg(expr("count(*) AS num_rows"))
    )


def raw_profile(ratings_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Profile raw ratings: counts, rating distribution, and the most-rated and top-rated titles."""
    rating_counts_df = ratings_df.groupBy("item_id", "rating").agg(
        expr("count(*) AS num_rows"),
        expr("count(rating) AS num_ratings"),
        expr("sum(rating) AS rating_sum"),
    )
    rating_counts_df = materialize(rating_counts_df, "movie-rating-counts")
    titles_df = roll_up(
        rating_counts_df.join(get_movie_titles(movies_df), "item_id"), "title"
    )
    unranked_cols = ("bigint(NULL) AS rank", "n", "double(NULL) AS avg_rating")
    ranked_cols = ("title AS label", "rank", "num_ratings AS n", "avg_rating")

    counts_df = rating_counts_df.selectExpr(
        "stack(2, 'rows', coalesce(sum(num_rows), 0), 'movies', count(DISTINCT item_id))"
    ).union(ratings_df.selectExpr("'users'", "count(DISTINCT user_id)"))
    distribution_df = (
        rating_counts_df.where("rating IS NOT NULL")
        .groupBy("rating")
        .agg(expr("sum(num_rows) AS n"))
    )
    label_expr = (
        "if(rating % 1 = 0, string(try_cast(rating AS bigint)), string(rating))"
    )
    return (
        counts_df.toDF("label", "n")
        .selectExpr("'counts' AS section", "label", *unranked_cols)
        .union(distribution_df.selectExpr("'distribution'", label_expr, *unranked_cols))
        .union(most_rated(titles_df, n=10).selectExpr("'most_rated'", *ranked_cols))
        .union(top_rated(titles_df, n=15).selectExpr("'best_rated'", *ranked_cols))
    )


def activity_summary(activity_df: DataFrame) -> DataFrame:
    """Summarize `activity` per side: mean, standard deviation, range, exact quartiles and density."""

    def build_stats_expr(side: str) -> str:
        value = f"if(side = '{side}', num_ratings, NULL)"
        quartiles = f"percentile({value}, array(0.25D, 0.5D, 0.75D))"
        return f"""struct(
            '{side}' AS side, count({value}) AS entities, avg({value}) AS mean,
            stddev_samp({value}) AS std, min({value}) AS minimum, {quartiles}[0] AS q1,
            {quartiles}[1] AS median, {quartiles}[2] AS q3, max({value}) AS maximum)"""

    summary_df = activity_df.selectExpr(
        f"array({build_stats_expr('user')}, {build_stats_expr('movie')}) AS sides",
        "coalesce(sum(if(side = 'user', num_rows, 0)), 0) AS num_rows",
        "count_if(side = 'user') AS users",
        "count_if(side = 'movie') AS movies",
    )
    return with_density(summary_df).selectExpr(
        "inline(sides)", "num_rows", "density", "sparsity"
    )


def activity_histogram(activity_df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram per side, from min to max activity, including empty bins.

    The last bin includes its upper edge. If all values are equal, the range is widened by 0.5
    in each direction.
    """
    require_at_least(1, bins=bins)
    frequency_df = activity_df.groupBy("side", "num_ratings").agg(
        expr("count(*) AS entities")
    )
    with_range_df = frequency_df.selectExpr(
        "*",
        "min(num_ratings) OVER (PARTITION BY side) AS low",
        "max(num_ratings) OVER (PARTITION BY side) AS high",
    )
    bin_expr = f"least({bins - 1}, (num_ratings - low) * {bins} div (high - low))"
    bin_counts_df = (
        with_range_df.withColumn(
            "bin", expr(f"int(if(high = low, {bins // 2}, {bin_expr}))")
        )
        .groupBy("side", "low", "high", "bin")
        .agg(expr("sum(entities) AS entities"))
        .groupBy("side", "low", "high")
        .agg(expr("map_from_entries(collect_list(struct(bin, entities))) AS filled"))
    )
    start = "if(high = low, low - 0.5D, low)"
    span = "greatest(high - low, 1)"
    return bin_counts_df.withColumn(
        "bin", expr(f"explode(sequence(0, {bins - 1}))")
    ).selectExpr(
        "side",
        "bin",
        f"{start} + bin * {span} / {bins} AS lower_edge",
        f"{start} + (bin + 1) * {span} / {bins} AS upper_edge",
        "coalesce(filled[bin], 0) AS entities",
    )


def long_tail(totals_df: DataFrame) -> DataFrame:
    """Return the rating count and cumulative share of each percentile of movies, most rated first.

    Cumulative counts come from folding over the frequency table in descending order, which
    avoids sorting the movies themselves.
    """
    frequency_df = totals_df.groupBy("num_ratings").agg(expr("count(*) AS movies"))
    percentiles_df = frequency_df.selectExpr(
        "sort_array(collect_list(struct(num_ratings, movies)), false) AS levels",
        "sum(movies) AS all_movies",
        "sum(movies * num_ratings) AS all_ratings",
    ).withColumn("percentile", expr("explode(sequence(1, 100))"))

    def build_cumsum_expr(num_movies: str) -> str:
        merge_expr = """struct(
            greatest(walk.left - level.movies, 0) AS left,
            walk.ratings + least(walk.left, level.movies) * level.num_ratings AS ratings)"""
        initial_expr = f"struct({num_movies} AS left, 0L AS ratings)"
        return (
            f"aggregate(levels, {initial_expr}, (walk, level) -> {merge_expr}).ratings"
        )

    start, stop = (
        f"(({p}) * all_movies + 99) div 100" for p in ("percentile - 1", "percentile")
    )
    return percentiles_df.selectExpr(
        "percentile",
        f"{stop} - {start} AS movies",
        f"{build_cumsum_expr(stop)} - {build_cumsum_expr(start)} AS num_ratings",
        f"try_divide({build_cumsum_expr(stop)}, all_ratings) AS cumulative_share",
    ).where("movies > 0")


def mean_spread_by_support(titles_df: DataFrame) -> DataFrame:
    """Summarize the spread of mean title ratings, by rating count rounded down to a power of two."""
    support_bucket = expr("shiftleft(1L, length(bin(num_ratings)) - 1) AS support_from")
    return (
        titles_df.where("num_ratings > 0")
        .groupBy(support_bucket)
        .agg(
            expr("count(*) AS titles"),
            expr("avg(avg_rating) AS mean_of_means"),
            expr("stddev_samp(avg_rating) AS std_of_means"),
            expr("min(avg_rating) AS lowest_mean"),
            expr("max(avg_rating) AS highest_mean"),
        )
    )
