"""Input loaders shared across queries, with their reference SQL."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelrank.execution import run_concurrently
from reelrank.functions.ratings import is_like
from reelrank.models.factor_model import RANKING_MODEL, RATING_MODEL, FactorModel
from reelrank.operators.cleaning import filter_titled_ratings, join_titled_movies
from reelrank.operators.co_likes import user_likes
from reelrank.operators.feedback import Feedback
from reelrank.operators.split import Split, holdout_last_n
from reelrank.sources.tables import read_table

# The first movie on the front page, and the seed of the people-also-liked queries.
FRONT_PAGE_TITLE = "Quorvane Rising (1983)"


def load_ratings_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw rating log and the movie catalog."""
    return read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")


def load_titled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings joined to their movie titles, dropping those without a title."""
    return join_titled_movies(*load_ratings_and_movies(spark, data_dir))


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same rows as `load_titled_ratings`, without the title column."""
    return filter_titled_ratings(*load_ratings_and_movies(spark, data_dir))


def load_titled_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `load_titled_ratings` rows that are likes, pushing the filter down to the scan."""
    ratings, movies = load_ratings_and_movies(spark, data_dir)
    return join_titled_movies(ratings.where(is_like()), movies)


def load_distinct_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the likes of movies that have a title, deduplicated by user and movie."""
    ratings, movies = load_ratings_and_movies(spark, data_dir)
    return user_likes(
        filter_titled_ratings(ratings.where(is_like()), movies), "item_id"
    )


CLEAN_CTE = """
clean AS (
    SELECT user_id, item_id, rating::DOUBLE AS rating, ts_epoch, title
    FROM ratings JOIN movies USING (item_id) WHERE title IS NOT NULL
)"""


def build_standard_split(spark: SparkSession, data_dir: str) -> Split:
    """Split the clean ratings, holding out each user's last five as the test set."""
    return holdout_last_n(load_clean_ratings(spark, data_dir))


SPLIT_CTE = f"""{CLEAN_CTE},
ordered AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS history,
           row_number() OVER (
               PARTITION BY user_id
               ORDER BY ts_epoch DESC NULLS FIRST, item_id DESC, rating DESC NULLS FIRST
           ) AS recency
    FROM clean
),
test AS (SELECT * FROM ordered WHERE history > 5 AND recency <= 5),
train AS (SELECT * FROM ordered WHERE history <= 5 OR recency > 5),
seen AS (SELECT DISTINCT user_id, item_id FROM train),
relevant AS (SELECT DISTINCT user_id, item_id FROM test WHERE rating >= 4),
train_stats AS (
    SELECT item_id, count(rating) AS num_ratings, avg(rating) AS avg_rating
    FROM train GROUP BY item_id
)"""


def build_standard_feedback(spark: SparkSession, data_dir: str) -> Feedback:
    """Build the user-movie feedback pairs from `build_standard_split`."""
    return Feedback.of(build_standard_split(spark, data_dir))


POOL_CTE = f"""{SPLIT_CTE},
pool AS (
    SELECT user_id, item_id FROM (SELECT DISTINCT user_id FROM relevant), train_stats
    EXCEPT SELECT * FROM seen EXCEPT SELECT * FROM relevant
),
evaluated AS (
    SELECT user_id, count(*) AS num_relevant FROM relevant
    WHERE user_id IN (SELECT user_id FROM pool) GROUP BY user_id
)"""


def load_ranking_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the stored factor tables as a pairwise ranking model."""
    user_factors = read_table(spark, data_dir, "user_factors")
    movie_factors = read_table(spark, data_dir, "movie_factors")
    return FactorModel.from_tables(user_factors, movie_factors, RANKING_MODEL)


def load_rating_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the stored factor tables as a rating model centered on the global mean rating."""
    model, global_mean = run_concurrently(
        spark,
        lambda: load_ranking_model(spark, data_dir),
        lambda: read_table(spark, data_dir, "ratings")
        .selectExpr("avg(rating)")
        .first()[0],
    )
    return replace(model, kind=RATING_MODEL, global_mean=global_mean)


# Score expressions for rows joined to the factor tables with FACTOR_JOINS.
FACTOR_JOINS = (
    "LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (item_id)"
)
MEAN_RATING = "(SELECT avg(rating) FROM ratings)"
_DOT_PRODUCT = "list_dot_product(u.factors::DOUBLE[], m.factors::DOUBLE[])"
RANKING_SCORE = f"coalesce(m.bias + {_DOT_PRODUCT}, 0)"
RATING_SCORE = (
    f"coalesce({MEAN_RATING} + u.bias + m.bias + {_DOT_PRODUCT}, {MEAN_RATING})"
)

DELIVERED_CTE = r"""
delivered AS MATERIALIZED (
    SELECT line_no, f[1]::BIGINT AS user_id, f[2]::BIGINT AS item_id,
           nullif(f[3], '')::DOUBLE AS rating, nullif(f[4], '')::BIGINT AS ts_epoch
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM rating_lines)
    WHERE regexp_full_match(raw_line, '\d{1,18}\t\d{1,18}\t(\d+(\.\d+)?)?\t\d{0,10}')
)"""

RELEASE_DATE = r"""
CASE WHEN regexp_full_match(release_date_raw, '\d{1,2}-[A-Za-z]{3}-\d{4}')
     THEN try_strptime(release_date_raw, '%d-%b-%Y')::DATE END"""

CLEANED_COLUMNS = f"""
user_id, item_id, rating::DOUBLE AS rating, make_timestamp(ts_epoch * 1000000) AS ts, title,
{RELEASE_DATE} AS release_date, year(release_date)::INT AS release_year"""
