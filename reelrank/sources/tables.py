"""Schemas and readers for the service's tables, stored as `<name>.parquet` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelrank.validation import require_columns

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, ts_epoch bigint"
MOVIES_SCHEMA = "item_id bigint, title string, release_date_raw string"
RANK_REQUESTS_SCHEMA = (
    "request_id bigint, user_id bigint, candidate_ids array<bigint>, "
    "already_rated_ids array<bigint>, top_k int"
)
SERVED_LISTS_SCHEMA = (
    "list_id bigint, recommender string, user_id bigint, served_epoch bigint, "
    "item_ids array<bigint>"
)

# Columns required by the jobs; a table may have additional columns.
SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": "line_no bigint, file_name string, raw_line string",
    "movie_lines": "line_no bigint, file_name string, raw_line binary",
    "archive_lines": "line_no bigint, file_name string, raw_line string",
    "user_factors": "user_id bigint, bias float, factors array<float>",
    "movie_factors": "item_id bigint, bias float, factors array<float>",
    "rank_requests": RANK_REQUESTS_SCHEMA,
    "served_lists": SERVED_LISTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema, raising if a column is missing."""
    return _cast_to_schema(spark.read.parquet(table_path(data_dir, name)), name)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read ranking requests as Parquet if the path ends in `.parquet`, otherwise as JSON Lines."""
    if path.rstrip("/").endswith(".parquet"):
        return _cast_to_schema(spark.read.parquet(path), "rank_requests")
    return spark.read.json(path, RANK_REQUESTS_SCHEMA, mode="FAILFAST")


def _cast_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    column_types = dict(field.split() for field in SCHEMAS[table_name].split(", "))
    require_columns(df, column_types, f"table {table_name}")
    if dict(df.dtypes).get("rating") in ("float", "double"):
        # Spark orders NaN above every number, so it would count as a positive rating.
        df = df.withColumn("rating", expr("nanvl(rating, NULL)"))
    return df.selectExpr(
        *(f"cast({name} AS {dtype}) AS {name}" for name, dtype in column_types.items())
    )
