"""Join ratings to the movie catalog, clean them and audit their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from reelrank.functions.dates import (
    epoch_to_timestamp,
    parse_release_date,
    timestamp_to_epoch,
)
from reelrank.operators.joins import can_broadcast_stored, salted_join
from reelrank.sources.storage import materialize_with_count
from reelrank.validation import require_columns

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts_epoch")


def attach_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join the catalog fields to the ratings; `in_catalog` flags the matched rows."""
    catalog = movies.selectExpr(
        "item_id", "title", "release_date_raw", "true AS in_catalog"
    )
    return salted_join(ratings, catalog, "item_id", "left").selectExpr(
        *ratings.columns,
        "title",
        "release_date_raw",
        "in_catalog IS NOT NULL AS in_catalog",
    )


def get_movie_titles(movies: DataFrame) -> DataFrame:
    """Return `item_id` and `title` for movies with a non-null title."""
    return movies.select("item_id", "title").where("title IS NOT NULL")


def join_titled_movies(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner-join to movies with a title, adding `title`. Other nulls and duplicates are kept."""
    return salted_join(df, get_movie_titles(movies), "item_id").select(
        *df.columns, "title"
    )


def filter_titled_ratings(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Filter rows like `join_titled_movies`, without adding the `title` column.

    Even if the catalog is too large to broadcast, there are usually few rated ids without a title.
    An anti join against those ids avoids shuffling the rating log.
    """
    titled_ids = get_movie_titles(movies).drop("title")
    if can_broadcast_stored(titled_ids):
        return df.join(broadcast(titled_ids), "item_id", "left_semi").select(
            *df.columns
        )
    non_null_df = df.where("item_id IS NOT NULL")
    untitled_ids = (
        non_null_df.select("item_id")
        .distinct()
        .join(titled_ids, "item_id", "left_anti")
    )
    untitled_ids, count = materialize_with_count(untitled_ids, "untitled-ids")
    return salted_join(non_null_df, untitled_ids, "item_id", "left_anti", count).select(
        *df.columns
    )


def with_release_dates(movies: DataFrame) -> DataFrame:
    """Add `release_date`, `release_year` and a `status` of parsed, missing or invalid."""
    return movies.withColumn(
        "release_date", parse_release_date("release_date_raw")
    ).selectExpr(
        "*",
        "year(release_date) AS release_year",
        """CASE WHEN release_date IS NOT NULL THEN 'parsed'
                WHEN release_date_raw IS NULL THEN 'missing'
                ELSE 'invalid' END AS status""",
    )


def enforce_types(ratings: DataFrame) -> DataFrame:
    """Cast ids to bigint and ratings to double. NaN becomes null; a null id raises an error."""
    id_casts = {
        name: F.expr(f"coalesce(bigint({name}), raise_error('a rating has no {name}'))")
        for name in ("user_id", "item_id")
    }
    return ratings.withColumns(
        {**id_casts, "rating": F.expr("nanvl(double(rating), NULL)")}
    )


def clean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ratings of titled movies with timestamps, release dates and release years.

    Dates are parsed once per movie, before the join.
    """
    require_columns(ratings, RATING_COLUMNS, "ratings")
    require_columns(movies, ("item_id", "title", "release_date_raw"), "movies")
    catalog = with_release_dates(movies.where("title IS NOT NULL"))
    return enforce_types(salted_join(ratings, catalog, "item_id")).select(
        "user_id",
        "item_id",
        "rating",
        epoch_to_timestamp("ts_epoch").alias("ts"),
        "title",
        "release_date",
        "release_year",
    )


def to_rating_log(cleaned: DataFrame, *extra_columns: str) -> DataFrame:
    """Project cleaned ratings to the four columns used for splitting and training, plus extras."""
    epoch = timestamp_to_epoch("ts").alias("ts_epoch")
    return cleaned.select("user_id", "item_id", "rating", epoch, *extra_columns)


# Maps each issue to a SQL expression for the number of affected rating rows per movie.
_QUALITY_CHECKS = {
    "null_movie": "if(item_id IS NULL, num_rows, 0)",
    "unknown_movie": "if(item_id IS NOT NULL AND is_titled IS NULL, num_rows, 0)",
    "untitled_movie": "if(NOT is_titled, num_rows, 0)",
    "null_rating": "null_ratings",
    "off_scale_rating": "off_scale",
    "null_time": "null_times",
    "repeated_row": "num_rows - distinct_rows",
    "repeated_pair": "if(item_id IS NULL, 0, num_rows - users)",
}


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count and fraction of rating rows that fail each of eight data quality checks.

    The log is scanned once and aggregated to one row per movie before the catalog join.
    """
    require_columns(ratings, RATING_COLUMNS, "ratings")
    require_columns(movies, ("item_id", "title"), "movies")
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(F.expr("count(*) AS copies"))
    per_movie = distinct_rows.groupBy("item_id").agg(
        F.expr("sum(copies) AS num_rows"),
        F.expr("count(*) AS distinct_rows"),
        F.expr("count(DISTINCT user_id) AS users"),
        F.expr("sum(if(rating IS NULL, copies, 0)) AS null_ratings"),
        F.expr("sum(if(rating NOT BETWEEN 1 AND 5, copies, 0)) AS off_scale"),
        F.expr("sum(if(ts_epoch IS NULL, copies, 0)) AS null_times"),
    )
    catalog = movies.selectExpr("item_id", "title IS NOT NULL AS is_titled")
    totals = per_movie.join(catalog, "item_id", "left").selectExpr(
        "sum(num_rows) AS all_rows",
        *(
            f"coalesce(sum({expr}), 0) AS {issue}"
            for issue, expr in _QUALITY_CHECKS.items()
        ),
    )
    return totals.unpivot(
        "all_rows", list(_QUALITY_CHECKS), "issue", "num_rows"
    ).selectExpr("issue", "num_rows", "coalesce(num_rows / all_rows, 0D) AS share")
