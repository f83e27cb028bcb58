"""Tests for the disk usage and shuffle volume of jobs."""

import re
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import RDD

from reelrank.execution import create_local_df, run_concurrently
from reelrank.models import mf, sgd
from reelrank.models.factor_model import PARAMETERS_SCHEMA, RATING_MODEL, FactorModel
from reelrank.operators.split import holdout_last_n
from reelrank.sources.storage import materialize, get_shared_root
from tests.helpers import assert_same_rows, make_ratings_df, rows_of, session_setting
from tests.made_up import generate_clustered_ratings

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FAST_SGD_SETTINGS = sgd.SgdSettings(
    learning_rate=0.05, regularization=0.02, epochs=1, rank=4
)


def test_writes_preserve_shuffle_cleanup_setting(spark):
    run_concurrently(
        spark, *[lambda: materialize(spark.range(9).repartition(2), "numbers")] * 4
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    configured_session = spark.newSession()
    configured_session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    materialize(configured_session.range(9), "numbers")
    assert configured_session.conf.get(SHUFFLE_CLEANUP_KEY, None) == "false"


def list_nonempty_shared_dirs(spark):
    return {
        path.name
        for path in Path(get_shared_root(spark)).iterdir()
        if any(path.iterdir())
    }


def test_scoring_does_not_copy_materialized_candidates(spark):
    ratings = make_ratings_df(spark, generate_clustered_ratings(users=30))
    model = mf.fit_mf(ratings, FAST_SGD_SETTINGS)
    pairs = materialize(ratings, "candidates")
    expected = model.score(pairs).collect()
    dirs_before = list_nonempty_shared_dirs(spark)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(model.score(pairs).collect(), expected)
    assert list_nonempty_shared_dirs(spark) == dirs_before


def test_variants_share_one_copy_of_the_ratings(spark, monkeypatch):
    ratings = make_ratings_df(spark, generate_clustered_ratings(users=30))
    variants = [FAST_SGD_SETTINGS, replace(FAST_SGD_SETTINGS, rank=2, epochs=5)]
    expected = [
        rows_of(mf.fit_mf(ratings, settings).parameters) for settings in variants
    ]
    original_repartition = RDD.repartitionAndSortWithinPartitions
    repartition_calls = []

    def spy_repartition(*args):
        repartition_calls.append(args)
        return original_repartition(*args)

    monkeypatch.setattr(RDD, "repartitionAndSortWithinPartitions", spy_repartition)
    assert [
        rows_of(model.parameters) for model in mf.fit_mf_variants(ratings, variants)
    ] == expected
    assert len(repartition_calls) == FAST_SGD_SETTINGS.min_blocks
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize("warm", [False, True])
def test_routing_movie_factors_reduces_shuffle_bytes_without_changing_model(
    spark, monkeypatch, warm
):
    # Synthetic data: 300 movies with two ratings each.
    ratings = make_ratings_df(
        spark, [(n % 97, n // 2, 1.0 + n % 5, 0) for n in range(600)]
    )
    settings = replace(FAST_SGD_SETTINGS, epochs=2, min_blocks=5)
    original_leaving = sgd._leaving
    grid_cls = mf.Grid
    initial_model = (
        mf.fit_mf(ratings.where("item_id < 200"), FAST_SGD_SETTINGS) if warm else None
    )

    def fit_and_count_bytes():
        bytes_sent = spark.sparkContext.accumulator(0)

        def count_outgoing_bytes(messages):
            for message in original_leaving(messages):
                bytes_sent.add(len(message[1][2]))
                yield message

        monkeypatch.setattr(sgd, "_leaving", count_outgoing_bytes)
        return (
            rows_of(mf.fit_mf(ratings, settings, start_from=initial_model).parameters),
            bytes_sent.value,
        )

    routed_params, routed_bytes = fit_and_count_bytes()
    monkeypatch.setattr(mf, "Grid", lambda *args, routed: grid_cls(*args))
    unrouted_params, unrouted_bytes = fit_and_count_bytes()
    assert routed_params == unrouted_params and 0 < routed_bytes < 0.6 * unrouted_bytes


def test_shuffle_cleanup_time_does_not_grow_exponentially(spark, monkeypatch):
    original_cleanup = RDD.cleanShuffleDependencies
    durations = []

    def timed_cleanup(rdd, blocking):
        start_time = time.monotonic()
        original_cleanup(rdd, blocking)
        durations.append(time.monotonic() - start_time)

    monkeypatch.setattr(RDD, "cleanShuffleDependencies", timed_cleanup)
    monkeypatch.setattr(sgd, "TURNS_PER_CUT", 100)
    mf.fit_mf(
        make_ratings_df(spark, generate_clustered_ratings(users=30)),
        replace(FAST_SGD_SETTINGS, epochs=14),
    )
    assert max(durations) < 10


def test_training_materializes_only_examples_and_ids(spark, monkeypatch):
    root = Path(get_shared_root(spark))
    dirs_before = list_nonempty_shared_dirs(spark)
    table_names = []

    def spy_descend(*args):
        new_dirs = list_nonempty_shared_dirs(spark) - dirs_before
        table_names.extend(
            path.name for name in new_dirs for path in (root / name).iterdir()
        )
        return sgd.descend(*args)

    monkeypatch.setattr(mf, "descend", spy_descend)
    mf.fit_mf(
        make_ratings_df(spark, generate_clustered_ratings(users=30)), FAST_SGD_SETTINGS
    )
    assert sorted(table_names) == ["examples", "ids"]


def test_fit_retains_shuffles_of_one_job_and_recovers_from_cache_loss(
    spark, monkeypatch
):
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in block_manager.diskBlockManager().localDirs()
    ]
    ratings = make_ratings_df(spark, generate_clustered_ratings(users=30))
    settings = replace(FAST_SGD_SETTINGS, epochs=2, min_blocks=4)
    original_history = sgd._TrainingState.history
    start_shuffle_ids, shuffle_counts = [], []

    def record_start_shuffle_id(*args):
        start_shuffle_ids.append(spark._jsc.sc().newShuffleId())
        return sgd.descend(*args)

    def count_retained_shuffles(state, epochs):
        result = original_history(state, epochs)
        files = (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        )
        shuffle_counts.append(
            sum(
                n > start_shuffle_ids[0]
                for n in {int(path.name.split("_")[1]) for path in files}
            )
        )
        return result

    def evict_cached_rdds(state, epochs):
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            block_manager.master().removeRdd(rdd_id, True)
        return original_history(state, epochs)

    monkeypatch.setattr(mf, "descend", record_start_shuffle_id)
    monkeypatch.setattr(sgd._TrainingState, "history", count_retained_shuffles)
    expected = rows_of(mf.fit_mf(ratings, settings).parameters)
    # The second-to-last job writes the checkpoint.
    assert shuffle_counts[-2] == 1
    monkeypatch.setattr(sgd._TrainingState, "history", evict_cached_rdds)
    assert rows_of(mf.fit_mf(ratings, settings).parameters) == expected


def make_model_for_users(spark, user_ids):
    rows = [
        ("user", user_id, 0.5, [0.25] * FAST_SGD_SETTINGS.rank) for user_id in user_ids
    ]
    parameters = create_local_df(spark, rows, PARAMETERS_SCHEMA)
    return FactorModel.from_parameters(parameters, RATING_MODEL, 3.0)
