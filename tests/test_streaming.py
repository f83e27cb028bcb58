"""Tests that streaming jobs recover from mid-batch failures with the same result as a clean run."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from reelrank.execution import create_local_df
from reelrank.sources.filesystem import list_names
from reelrank.sources.replay import ReplayInbox
from reelrank.sources.storage import get_shared_root
from reelrank.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, SERVED_LISTS_SCHEMA
from reelrank.streaming import monitoring
from reelrank.streaming.base import StreamJob, read_parquet_stream
from reelrank.streaming.ingest import DeduplicateRatings
from reelrank.streaming.monitoring import DailyActivity, LatestRatings, ListHits
from tests.helpers import make_ratings_df, rows_of, stop_at_marker
from tests.made_up import MOVIES


def inject_crash_in_second_batch(monkeypatch):
    original_catch_up = StreamJob.catch_up

    def crash_then_catch_up(job):
        if job.output.latest_version() == 1:
            with stop_at_marker(lambda path, notes: path.startswith(job.output.path)):
                original_catch_up(job)
        original_catch_up(job)

    monkeypatch.setattr(StreamJob, "catch_up", crash_then_catch_up)


def test_replayed_batch_is_not_committed_twice(spark, tmp_path):
    class CrashAfterCommitJob(DeduplicateRatings):
        def _store(self, batch, version):
            super()._store(batch, version)
            raise RuntimeError("stopped by the test")

    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    first_row = (1, None, None, None)
    second_row = (2, 2, 4.0, 0)
    make_ratings_df(spark, [first_row, first_row]).coalesce(1).write.parquet(
        f"{input_dir}/1"
    )
    stream = read_parquet_stream(spark, input_dir, RATINGS_SCHEMA, files_per_batch=1)
    with pytest.raises(Exception, match="stopped by the test"):
        CrashAfterCommitJob(stream, job_dir).catch_up()
    make_ratings_df(spark, [first_row, second_row]).write.parquet(f"{input_dir}/2")
    job = DeduplicateRatings(stream, job_dir)
    job.catch_up()
    assert rows_of(job.result()) == [first_row, second_row]


SECONDS_PER_YEAR = 365 * 24 * 3600


@pytest.mark.parametrize("log", ["visits", "events"])
def test_small_batch_prunes_log_partitions_and_cleans_up_intermediates(
    spark, tmp_path, monkeypatch, without_broadcasts, log
):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    history = [(user, 2, 5.0, user % 12 * SECONDS_PER_YEAR) for user in range(60)]
    make_ratings_df(spark, history).write.parquet(f"{input_dir}/1")
    (tmp_path / "lists").mkdir()
    served_lists = read_parquet_stream(
        spark, str(tmp_path / "lists"), SERVED_LISTS_SCHEMA
    )
    ratings = read_parquet_stream(spark, input_dir, RATINGS_SCHEMA)
    job = (
        DailyActivity(ratings, job_dir)
        if log == "visits"
        else ListHits(served_lists, ratings, job_dir)
    )
    job.catch_up()
    dirs_before = list_names(spark, get_shared_root(spark))

    files_read = set()
    original_read = DataFrameReader.parquet

    def spy_read_parquet(*args, **kwargs):
        df = original_read(*args, **kwargs)
        files_read.update(
            path for path in df.inputFiles() if f"/{log}/000000001-" in path
        )
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", spy_read_parquet)
    make_ratings_df(spark, [(3, 1, 5.0, 3 * SECONDS_PER_YEAR)]).write.parquet(
        f"{input_dir}/2"
    )
    job.catch_up()
    assert (
        len(files_read) == 1
        and len(list(tmp_path.glob(f"job/{log}/000000001-*/part=*"))) >= 12
    )
    assert list_names(spark, get_shared_root(spark)) == dirs_before


def compute_expected_top_titles(rows, titles, min_ratings, n):
    ratings_by_title = {}
    for _, movie, rating, _ in rows:
        if rating is not None and titles.get(movie) is not None:
            ratings_by_title.setdefault(titles[movie], []).append(rating)
    title_stats = (
        (-sum(ratings) / len(ratings), title, len(ratings))
        for title, ratings in ratings_by_title.items()
    )
    top_n = sorted(row for row in title_stats if row[2] >= min_ratings)[:n]
    return sorted(
        (title, rank, count, -neg_mean)
        for rank, (neg_mean, title, count) in enumerate(top_n, 1)
    )


def test_deduplicates_across_batches_using_rocksdb_state(spark, tmp_path):
    rows = [(user, 1, 5.0, 0) for user in range(5)]
    source = ReplayInbox.of_rows(make_ratings_df(spark, rows * 3), late_copies=True)
    job = DeduplicateRatings(
        read_parquet_stream(spark, source.inbox, RATINGS_SCHEMA), str(tmp_path)
    )
    for remaining_batches in (3, 2):
        source.deliver(remaining_batches)
        query = job.start()
        query.awaitTermination()
        assert query.lastProgress.numInputRows == 5 and rows_of(job.result()) == rows
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_latest_ratings_state_rows_are_bounded_by_user_groups(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    users = range(-100, 100)
    history = [(user, 2, None, timestamp) for user in users for timestamp in (5, 6)]
    make_ratings_df(spark, history).write.parquet(f"{input_dir}/1")
    inputs = read_parquet_stream(spark, input_dir, RATINGS_SCHEMA), create_local_df(
        spark, MOVIES, MOVIES_SCHEMA
    )
    job = LatestRatings(*inputs, str(tmp_path / "job"), n=1, user_groups=7)
    job.catch_up()
    # These users share a state group; only the first has a rating recent enough to be retained.
    new_ratings = [(0, 1, 4.0, None), (7, 1, 4.0, 4), (14, 2, None, 5)]
    make_ratings_df(spark, new_ratings).write.parquet(f"{input_dir}/2")
    query = job.start()
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 7
    assert rows_of(job.output.read_version(2), "user_id", "ts_epoch") == [
        (0, 6),
        (0, None),
    ]
    expected = [
        (user, 1, 2, None, 6) if user else (0, 1, 1, 4.0, None) for user in users
    ]
    assert rows_of(job.result()) == expected


def test_unmatchable_impressions_and_likes_are_filtered_before_join(
    spark, tmp_path, monkeypatch
):
    input_counts = []
    original_join = monitoring.likes_after_showings

    def count_join_inputs(impressions, likes, within):
        input_counts.append((impressions.count(), likes.count()))
        return original_join(impressions, likes, within)

    monkeypatch.setattr(monitoring, "likes_after_showings", count_join_inputs)
    served_rows = [
        (user, "made up", user, SECONDS_PER_YEAR, [1, 2, 3]) for user in range(50)
    ]
    like_rows = [
        (7, 2, 5.0, SECONDS_PER_YEAR + 1),
        *((user, 9, 5.0, SECONDS_PER_YEAR) for user in range(50)),
    ]
    create_local_df(spark, served_rows, SERVED_LISTS_SCHEMA).write.parquet(
        f"{tmp_path}/lists"
    )
    make_ratings_df(spark, like_rows).write.parquet(f"{tmp_path}/ratings")
    served_lists = read_parquet_stream(spark, f"{tmp_path}/lists", SERVED_LISTS_SCHEMA)
    ratings = read_parquet_stream(spark, f"{tmp_path}/ratings", RATINGS_SCHEMA)
    job = ListHits(served_lists, ratings, f"{tmp_path}/job")
    job.catch_up()
    assert rows_of(job.result()) == [
        (7, 2, "made up", 7, SECONDS_PER_YEAR + 1)
    ] and input_counts == [(1, 1)]
