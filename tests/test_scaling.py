"""Tests for query plan properties that matter on a cluster: pruning, broadcasts and hot keys."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from reelrank.models.bias_baseline import fit_biases
from reelrank.operators.feedback import Feedback
from reelrank.operators.joins import salted_join
from reelrank.operators.split import holdout_last_n
from reelrank.operators.totals import rating_totals
from reelrank.queries import profiles, splits
from reelrank.sources import storage
from tests.helpers import rows_of, session_setting


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


def test_split_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 6, Partial", plan_of(splits.user_item_sets))


def test_ratings_are_not_shuffled_when_catalog_exceeds_broadcast_threshold(
    spark, plan_of
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100"):
        plan = plan_of(profiles.rating_distribution)
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_spreads_hot_keys_and_matches_plain_join(
    spark, without_broadcasts, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS item_id"
    skewed_df = spark.range(0, 9000, 1, 8).selectExpr(key_expr)
    lookup_df = spark.range(4000).selectExpr("id AS item_id", "-id AS value")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = salted_join(skewed_df, lookup_df, "item_id", how)
        rows_with_partition = joined_df.withColumn(
            "task", spark_partition_id()
        ).collect()
    assert len({row.task for row in rows_with_partition if row.item_id == 7}) > 2
    assert rows_of(joined_df) == rows_of(skewed_df.join(lookup_df, "item_id", how))


def make_feedback(ratings):
    return Feedback.of(holdout_last_n(ratings, 1))


LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    # AQE splits a skewed partition by map task, so materialized tables must keep several files.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("query", [splits.sample_negatives])
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, odd_dir, without_broadcasts, query
):
    result = query(spark, odd_dir)
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    first_shuffle_id = spark._jsc.sc().newShuffleId() + 1
    expected = rows_of(result)
    shuffle_ids = range(first_shuffle_id, spark._jsc.sc().newShuffleId())
    for shuffle_id in shuffle_ids:
        map_statuses = tracker.shuffleStatuses().apply(shuffle_id).mapStatuses()
        tracker.unregisterMapOutput(shuffle_id, 0, map_statuses[0].location())
    assert shuffle_ids and rows_of(result) == expected


def test_fit_biases_broadcasts_only_movies_once_per_iteration(spark, monkeypatch):
    broadcast_keys = []
    original_write = storage.write_parquet

    def spy_write_parquet(df, *args):
        plan = df._jdf.queryExecution().executedPlan().toString()
        broadcast_keys.append(re.findall(r"BroadcastHashJoin \[(\w+)#", plan))
        original_write(df, *args)

    monkeypatch.setattr(storage, "write_parquet", spy_write_parquet)
    columns = "id div 3 AS user_id", "id % 7 AS item_id", "double(id % 5) AS rating"
    fit_biases(
        rating_totals(spark.range(60).selectExpr(*columns), "user_id", "item_id")
    )
    assert len(broadcast_keys) > 3 and all(
        keys in ([], ["item_id"]) for keys in broadcast_keys
    )
    assert not spark.sparkContext._jsc.getPersistentRDDs()
