"""Dictionary encoding of user and movie ids to dense indices, and the inverse mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.operators.joins import salted_join
from reelrank.operators.ordering import NumberedRows, number_rows

_ID_COLUMNS = {"user": ("user_id", "user_idx"), "movie": ("item_id", "item_idx")}


def get_distinct_ids(df: DataFrame) -> DataFrame:
    """Return `side` and `id` for every distinct user and movie in `df`."""
    ids = df.selectExpr("user_id AS user", "item_id AS movie")
    return ids.unpivot([], ["user", "movie"], "side", "id").distinct()


def index_ids(ids: DataFrame) -> NumberedRows:
    """Assign distinct (`side`, `id`) rows a zero-based `idx` per side, in ascending order of id."""
    return number_rows(ids, ["id"], by="side")


def encode_ids(df: DataFrame, dictionary: NumberedRows) -> DataFrame:
    """Replace `user_id` and `item_id` with `user_idx` and `item_idx`, dropping unmatched rows."""
    for side, (id_column, _) in _ID_COLUMNS.items():
        df = _map_ids(df, dictionary, side, id_column)
    return df


def decode_ids(df: DataFrame, dictionary: NumberedRows) -> DataFrame:
    """Map indices back to ids; the inverse of `encode_ids`."""
    for side, (_, idx_column) in _ID_COLUMNS.items():
        df = _map_ids(df, dictionary, side, idx_column)
    return df


def _map_ids(
    df: DataFrame, dictionary: NumberedRows, side: str, join_key: str
) -> DataFrame:
    lookup = (
        dictionary.rows.where(f"side = '{side}'")
        .select("id", "idx")
        .toDF(*_ID_COLUMNS[side])
    )
    return salted_join(df, lookup, join_key, lookup_rows=dictionary.sizes[side]).drop(
        join_key
    )
