"""Exact and approximate profiling queries for the ratings data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import profiling, sketches, totals
from reelrank.operators.support_core import filter_to_members, support_core
from reelrank.plans.reports import profile_activity, profile_raw
from reelrank.queries.inputs import (
    CLEAN_CTE,
    load_clean_ratings,
    load_ratings_and_movies,
    load_titled_ratings,
)
from reelrank.sources.storage import materialize, new_folder_path
from reelrank.sources.tables import read_table

TITLES_CTE = f"""{CLEAN_CTE},
titles AS (
    SELECT title, count(rating) AS num_ratings, avg(rating) AS avg_rating,
           count(DISTINCT item_id) AS num_ids
    FROM clean GROUP BY title
)"""

_ACTIVITY_CTE = f"""{CLEAN_CTE},
activity AS (
    SELECT 'user' AS side, count(rating) AS x FROM clean GROUP BY user_id
    UNION ALL SELECT 'movie', count(rating) FROM clean GROUP BY item_id
)"""


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw ratings: counts, rating distribution and top titles."""
    return profile_raw(
        *load_ratings_and_movies(spark, data_dir), new_folder_path(spark, "raw-profile")
    )


RAW_PROFILE_SQL = f"""
WITH {TITLES_CTE}
SELECT 'most_rated' AS section, title AS label,
       row_number() OVER (ORDER BY num_ratings DESC, title) AS rank, num_ratings AS n, avg_rating
FROM titles QUALIFY rank <= 10
UNION ALL
SELECT 'best_rated', title, row_number() OVER (ORDER BY avg_rating DESC, title) AS rank,
       num_ratings, avg_rating
FROM titles WHERE num_ratings >= 50 QUALIFY rank <= 15
UNION ALL SELECT 'counts', 'rows', NULL, count(*), NULL FROM ratings
UNION ALL SELECT 'counts', 'users', NULL, count(DISTINCT user_id), NULL FROM ratings
UNION ALL SELECT 'counts', 'movies', NULL, count(DISTINCT item_id), NULL FROM ratings
UNION ALL SELECT 'distribution', rating::VARCHAR, NULL, count(*), NULL FROM ratings
          WHERE rating IS NOT NULL GROUP BY rating"""


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned row, user and movie counts, plus user-item matrix density and sparsity."""
    return profiling.dataset_counts(load_clean_ratings(spark, data_dir))


DATASET_COUNTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT count(*) AS num_rows, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS movies,
       num_rows / nullif(users * movies, 0) AS density, 1 - density AS sparsity
FROM clean"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows for each rating value."""
    return profiling.rating_distribution(load_clean_ratings(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTE}
SELECT rating, count(*) AS num_rows FROM clean WHERE rating IS NOT NULL GROUP BY rating"""


def activity_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of ratings per user and per movie, plus matrix sparsity."""
    return profile_activity(
        load_titled_ratings(spark, data_dir), new_folder_path(spark, "activity-profile")
    )


ACTIVITY_PROFILE_SQL = f"""
WITH {_ACTIVITY_CTE}
SELECT side, count(x) AS entities, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum, num_rows, density, sparsity
FROM ({DATASET_COUNTS_SQL}), (VALUES ('user'), ('movie')) s(side) LEFT JOIN activity USING (side)
GROUP BY ALL"""


def title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean rating and number of distinct movie IDs per title."""
    title_totals_df = totals.title_totals(*load_ratings_and_movies(spark, data_dir))
    return title_totals_df.select("title", "num_ratings", "avg_rating", "num_ids")


TITLE_STATS_SQL = f"WITH {TITLES_CTE} FROM titles"


def most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by exact rating count."""
    return totals.most_rated(
        totals.title_totals(*load_ratings_and_movies(spark, data_dir))
    )


MOST_RATED_SQL = f"""
WITH {TITLES_CTE}
SELECT title, row_number() OVER (ORDER BY num_ratings DESC, title) AS rank, num_ratings, avg_rating
FROM titles QUALIFY rank <= 10"""


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user, to help identify cold-start and unusually active accounts."""
    user_totals_df = totals.rating_totals(
        load_clean_ratings(spark, data_dir), "user_id"
    )
    return user_totals_df.select("user_id", "num_ratings")


RATINGS_PER_USER_SQL = f"""
WITH {CLEAN_CTE} SELECT user_id, count(rating) AS num_ratings FROM clean GROUP BY user_id"""


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per movie ID."""
    movie_totals_df = totals.movie_totals(*load_ratings_and_movies(spark, data_dir))
    return movie_totals_df.select("item_id", "num_ratings", "avg_rating")


RATINGS_PER_MOVIE_SQL = f"""
WITH {CLEAN_CTE}
SELECT item_id, count(rating) AS num_ratings, avg(rating) AS avg_rating FROM clean GROUP BY ALL"""


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of ratings per user and per movie."""
    return profiling.activity_histogram(
        profiling.activity(load_clean_ratings(spark, data_dir))
    )


ACTIVITY_HISTOGRAM_SQL = f"""
WITH {_ACTIVITY_CTE},
ranges AS (
    SELECT side, if(min(x) = max(x), 0.5, 0)::DOUBLE AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM activity GROUP BY side
)
SELECT side, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS lower_edge,
       lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
       (SELECT count(*) FROM activity a
        WHERE a.side = r.side AND least(49, floor((x - lo) * 50 / (hi - lo))) = bin) AS entities
FROM ranges r, range(50) bins(bin)"""


def long_tail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of ratings by movie popularity percentile."""
    return profiling.long_tail(
        totals.movie_totals(*load_ratings_and_movies(spark, data_dir))
    )


LONG_TAIL_SQL = f"""
WITH placed AS (
    SELECT num_ratings AS n,
           100 * (row_number() OVER (ORDER BY n DESC) - 1) // count(*) OVER () + 1 AS percentile
    FROM ({RATINGS_PER_MOVIE_SQL})
)
SELECT percentile::INT AS percentile, count(*) AS movies, sum(n)::BIGINT AS num_ratings,
       sum(sum(n)) OVER (ORDER BY percentile) / nullif(sum(sum(n)) OVER (), 0) AS cumulative_share
FROM placed GROUP BY percentile"""


def mean_spread_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of title means by rating count, to help choose a minimum support."""
    title_totals_df = totals.title_totals(*load_ratings_and_movies(spark, data_dir))
    return profiling.mean_spread_by_support(title_totals_df)


MEAN_SPREAD_SQL = f"""
WITH {TITLES_CTE}
SELECT (2 ** floor(log2(num_ratings)))::BIGINT AS support_from, count(*) AS titles,
       avg(avg_rating) AS mean_of_means, stddev_samp(avg_rating) AS std_of_means,
       min(avg_rating) AS lowest_mean, max(avg_rating) AS highest_mean
FROM titles WHERE num_ratings > 0 GROUP BY support_from"""


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users, movies and density per month and overall from stored monthly sketches."""
    summaries_df = sketches.monthly_summaries(read_table(spark, data_dir, "ratings"))
    return sketches.estimate_periods(materialize(summaries_df, "monthly-summaries"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of ratings per user and per movie."""
    return sketches.activity_quantiles(
        profiling.activity(load_clean_ratings(spark, data_dir))
    )


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by approximate rating count."""
    return sketches.frequent_titles(load_titled_ratings(spark, data_dir))


def min_support_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and movies that meet minimum support, and materialize their cleaned rows."""
    ratings_df = load_clean_ratings(spark, data_dir)
    core = support_core(ratings_df)
    materialize(filter_to_members(ratings_df, core), "core-rows")
    return core
