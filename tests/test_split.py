"""Tests for the temporal train/test split, row numbering and dense ID indexing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from reelrank.operators.indexing import (
    decode_ids,
    get_distinct_ids,
    encode_ids,
    index_ids,
)
from reelrank.operators.ordering import number_rows
from reelrank.operators.split import Split, holdout_last_n
from tests.helpers import sort_rows, make_ratings_df, rows_of, session_setting
from tests.made_up import CLEAN_RATINGS


def test_latest_rows_are_held_out_and_short_histories_stay_in_train(spark):
    split = holdout_last_n(make_ratings_df(spark, CLEAN_RATINGS), 2)
    held_out = [(1, 2), (1, 3), (2, 3), (2, 7), (3, 2), (3, 6)]
    assert rows_of(split.test, "user_id", "item_id") == held_out
    assert rows_of(split.train.union(split.test)) == sort_rows(CLEAN_RATINGS)


def test_null_timestamps_sort_last_and_duplicates_span_train_and_test(spark):
    duplicate_row = (1, 7, 4.0, 50)
    null_ts_row = (1, 1, None, None)
    split = holdout_last_n(
        make_ratings_df(spark, [null_ts_row, *[duplicate_row] * 5000]), 3
    )
    assert rows_of(split.test) == [null_ts_row, duplicate_row, duplicate_row]
    assert rows_of(split.train) == [duplicate_row] * 4998


def test_large_duplicate_group_is_spread_across_partitions(spark):
    train = holdout_last_n(make_ratings_df(spark, [(1, 7, 4.0, 50)] * 20_000)).train
    assert (
        train.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 19_000
    )


def test_split_rebuilt_from_train_and_test_has_same_pairs(spark):
    split = holdout_last_n(make_ratings_df(spark, CLEAN_RATINGS * 2), 3)
    assert rows_of(Split.of(split.train, split.test).pairs()) == rows_of(split.pairs())


@pytest.mark.parametrize("size", [0, -1])
def test_holdout_size_below_one_is_rejected(spark, size):
    with pytest.raises(ValueError, match="at least 1"):
        holdout_last_n(make_ratings_df(spark, CLEAN_RATINGS), size)


def test_row_numbers_are_contiguous_across_partitions_and_restart_per_group(spark):
    df = spark.range(3000).selectExpr("id", "id % 3 AS kind")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        ungrouped = number_rows(df, [desc("id")])
        grouped = number_rows(df, ["id"], "kind")
    assert len(ungrouped.rows.inputFiles()) > 1
    assert rows_of(ungrouped.rows, "id", "idx") == [(n, 2999 - n) for n in range(3000)]
    assert rows_of(grouped.rows, "id", "idx") == [(n, n // 3) for n in range(3000)]
    assert grouped.sizes == {0: 1000, 1: 1000, 2: 1000}


def test_id_encoding_round_trips(spark):
    ratings = make_ratings_df(spark, [*CLEAN_RATINGS, (2**62, -5, None, None)])
    id_mapping = index_ids(get_distinct_ids(ratings))
    decoded = decode_ids(encode_ids(ratings, id_mapping), id_mapping)
    assert rows_of(decoded, *ratings.columns) == rows_of(ratings)
