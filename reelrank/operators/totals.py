"""Rating counts and means per movie, title or any other key.

Totals are additive: `num_ratings` and `rating_sum` can be rolled up to a coarser key.
Jobs therefore pre-aggregate the log per movie and join only those totals to the catalog, which
keeps titles out of the shuffle and avoids skew from popular movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from reelrank.defaults import TOP_K, MIN_RATINGS
from reelrank.functions.ratings import mean_rating
from reelrank.operators.cleaning import get_movie_titles, with_release_dates
from reelrank.operators.ordering import top_n, top_per_group


def rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, sum and mean of non-null ratings per key."""
    totals = ratings.groupBy(*keys).agg(
        expr("count(rating) AS num_ratings"), expr("sum(rating) AS rating_sum")
    )
    return totals.select("*", mean_rating())


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals to coarser keys; `num_ids` counts the input rows in each group."""
    rolled_up = totals.groupBy(*keys).agg(
        expr("sum(num_ratings) AS num_ratings"),
        expr("sum(rating_sum) AS rating_sum"),
        expr("count(*) AS num_ids"),
    )
    return rolled_up.select("*", mean_rating())


def movie_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating totals for every rated movie that has a title."""
    return rating_totals(ratings, "item_id").join(get_movie_titles(movies), "item_id")


def title_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating totals per exact title, combining movie ids that share a title."""
    return roll_up(movie_totals(ratings, movies), "title")


def filter_min_support(totals: DataFrame, min_ratings: int) -> DataFrame:
    """Keep the totals with at least `min_ratings` ratings."""
    return totals.where(f"num_ratings >= {int(min_ratings)}")


def most_rated(titles: DataFrame, n: int = TOP_K) -> DataFrame:
    """Return the `n` titles with the most ratings, breaking ties by title."""
    ranked = top_n(titles, "num_ratings", "title", n)
    return ranked.select("title", "rank", "num_ratings", "avg_rating")


def top_rated(
    titles: DataFrame, min_ratings: int = MIN_RATINGS, n: int = TOP_K
) -> DataFrame:
    """Return the top `n` titles by mean rating, breaking ties by title.

    Titles with fewer than `min_ratings` ratings are excluded.
    """
    ranked = top_n(filter_min_support(titles, min_ratings), "avg_rating", "title", n)
    return ranked.select("title", "rank", "num_ratings", "avg_rating")


def top_rated_per_year(
    ratings: DataFrame,
    movies: DataFrame,
    min_ratings: int = MIN_RATINGS,
    n: int = TOP_K,
) -> DataFrame:
    """Return the `top_rated` titles per release year, excluding movies with an unknown year."""
    dated_movies = with_release_dates(movies).dropna(subset=["title", "release_year"])
    per_movie = rating_totals(ratings, "item_id").join(dated_movies, "item_id")
    titles = filter_min_support(
        roll_up(per_movie, "release_year", "title"), min_ratings
    )
    ranked = top_per_group(titles, ["release_year"], [desc("avg_rating"), "title"], n)
    return ranked.select("release_year", "rank", "title", "num_ratings", "avg_rating")
