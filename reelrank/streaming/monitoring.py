"""Streaming jobs that maintain daily activity metrics, the test set and recommendation hits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from reelrank.defaults import HOLDOUT_SIZE, LIKE_THRESHOLD, TOP_K
from reelrank.functions.arrays import index_within_run
from reelrank.functions.dates import epoch_to_date
from reelrank.functions.ratings import is_like, mean_rating
from reelrank.operators.cleaning import get_movie_titles
from reelrank.operators.joins import (
    prepare_lookup,
    broadcast_if_small,
    can_broadcast_stored,
)
from reelrank.operators.served_lists import (
    WEEK_SECONDS,
    get_like_timestamps,
    likes_after_showings,
    showings,
)
from reelrank.operators.split import TIME_ORDER, held_out
from reelrank.sources.storage import (
    materialize,
    materialize_with_count,
    scratch_folder,
    write_table,
)
from reelrank.sources.tables import RATINGS_SCHEMA
from reelrank.sources.versioned import AppendTable, KeyedTable, SnapshotTable
from reelrank.streaming.base import StreamJob
from reelrank.validation import require_at_least

_MAX_DAYS = 200 * 366
_MONTH_PARTITION_EXPR = "12 * year(rating_date) + month(rating_date)"
_PERIODS_PER_PARTITION = 4
_NUM_SALTS = 8
# Use a prime so that IDs with a constant stride are also distributed evenly.
NUM_USER_BUCKETS = 8191
_DAILY_TOTAL_COLUMNS = ("num_rows", "users", "num_ratings", "likes", "rating_sum")
_DAILY_SCHEMA = (
    "rating_date date, num_rows bigint, users bigint, num_ratings bigint, likes bigint, "
    "rating_sum double"
)
_HIT_SCHEMA = "list_id bigint, item_id bigint, recommender string, user_id bigint, liked_epoch bigint"
# Impressions have a null `liked_epoch`; likes have null `list_id`, `recommender`, `served_epoch`.
_EVENT_SCHEMA = f"{_HIT_SCHEMA}, served_epoch bigint"


class DailyActivity(StreamJob):
    """Aggregates rows, distinct users, ratings, likes and mean rating per UTC day of event time.

    Each batch logs its totals per day and user, with `users` set to 1 only on the user's first
    visit of that day. This makes all totals additive, so a late row simply updates its day. A
    batch reads only the monthly log partitions in which it has rows.
    """

    def __init__(
        self, ratings: DataFrame, folder: str, like_threshold: float = LIKE_THRESHOLD
    ):
        dated_ratings = ratings.where("ts_epoch IS NOT NULL").withColumns(
            {"rating_date": epoch_to_date("ts_epoch"), "liked": is_like(like_threshold)}
        )
        super().__init__(dated_ratings, folder)
        schema = f"user_id bigint, {_DAILY_SCHEMA}"
        self.visits = AppendTable(
            self.spark, f"{folder}/visits", schema, _MONTH_PARTITION_EXPR
        )
        self.output = SnapshotTable(self.spark, f"{folder}/days", _DAILY_SCHEMA)

    def result(self) -> DataFrame:
        return self.output.read().select("*", mean_rating()).drop("rating_sum")

    def _store(self, batch_df: DataFrame, version: int) -> None:
        keys = ["rating_date", "user_id"]
        visits = batch_df.groupBy(*keys).agg(
            expr("count(*) AS num_rows"),
            expr("count(rating) AS num_ratings"),
            expr("count_if(liked) AS likes"),
            expr("sum(rating) AS rating_sum"),
        )
        prior_visits = self.visits.read(
            before=version, parts=self.visits.parts_of(batch_df)
        )
        first_visits = prior_visits.where("users = 1").select(*keys, "users")
        # The number of dates is bounded, and only prior visits on these dates need a shuffle.
        batch_dates = broadcast_if_small(
            batch_df.select("rating_date").distinct(), _MAX_DAYS
        )
        visits = visits.join(
            first_visits.join(batch_dates, "rating_date", "left_semi"), keys, "left"
        )
        self.visits.commit(
            visits.withColumn("users", expr("int(users IS NULL)")), version
        )

        prior_totals = self.output.read(before=version)
        increments = self.visits.read_version(version).drop("user_id")
        sum_exprs = (F.sum(name).alias(name) for name in _DAILY_TOTAL_COLUMNS)
        self.output.commit(
            prior_totals.unionByName(increments).groupBy("rating_date").agg(*sum_exprs),
            version,
        )


class LatestRatings(StreamJob):
    """Maintains each user's `n` latest clean ratings, which form the current test set.

    The state holds up to `n + 1` rows per user to identify users with more than `n` ratings. A
    batch loads state only for its users' buckets and upserts only the users whose rows changed.

    Each state entry costs a Python call, so users are bucketed into `user_groups` entries. Choose
    a prime that gives at most a few thousand users per bucket, and do not change it for an
    existing `folder`.
    """

    output_mode = "update"
    remembers_every_key = True

    def __init__(
        self,
        ratings: DataFrame,
        movies: DataFrame,
        folder: str,
        n: int = HOLDOUT_SIZE,
        user_groups: int = NUM_USER_BUCKETS,
    ) -> None:
        require_at_least(1, user_groups=user_groups)
        cleaned = _filter_titled_stream(
            ratings.to(StructType.fromDDL(RATINGS_SCHEMA)), movies
        )
        prefiltered = cleaned.mapInArrow(
            partial(_prefilter_latest, n + 1), cleaned.schema
        )
        bucketed = prefiltered.withColumn("user_group", pmod("user_id", user_groups))
        schema = f"{RATINGS_SCHEMA}, recency int"
        fields = to_arrow_schema(cleaned.schema)
        updates = bucketed.groupBy("user_group").applyInPandasWithState(
            lambda key, pdf_iter, state: _merge_latest(n + 1, fields, pdf_iter, state),
            schema,
            "latest binary",
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )
        super().__init__(updates, folder)
        self.n, self.output = n, KeyedTable(
            self.spark, f"{folder}/latest", schema, ["user_id"]
        )

    def result(self) -> DataFrame:
        latest = held_out(self.output.read(), self.n)
        return latest.select("user_id", "recency", "item_id", "rating", "ts_epoch")

    def _store(self, batch_df: DataFrame, version: int) -> None:
        # Materialize first: the commit may read the batch twice, but state must update only once.
        self.output.commit(materialize(batch_df, "latest"), version)


def _filter_titled_stream(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Streaming variant of `filter_titled_ratings`, where hot keys cannot be detected up front."""
    titled_ids = get_movie_titles(movies).select("item_id")
    if can_broadcast_stored(titled_ids):
        return ratings.join(broadcast(titled_ids), "item_id", "left_semi").select(
            *ratings.columns
        )
    salted_ratings = ratings.withColumn(
        "salt", pmod(F.hash(*ratings.columns), _NUM_SALTS)
    )
    replicated_ids = titled_ids.withColumn(
        "salt", expr(f"explode(sequence(0, {_NUM_SALTS - 1}))")
    )
    return salted_ratings.join(replicated_ids, ["item_id", "salt"], "left_semi").select(
        *ratings.columns
    )


def _prefilter_latest(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep each user's latest `count` rows per Arrow batch to limit shuffle skew from hot users."""
    return (_newest(count, batch) for batch in batches)


def _newest(count: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return each user's latest `count` rows, newest first. Ties go to the later input row."""
    newest_first = rows.sort_by(
        [(key, "ascending") for key in ("user_id", *TIME_ORDER)]
    )[::-1]
    return newest_first.filter(
        index_within_run(newest_first["user_id"].to_numpy()) < count
    )


def _merge_latest(
    count: int, fields: pa.Schema, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    def build_flagged_batch(columns: list[pa.Array], is_new: bool) -> pa.RecordBatch:
        flags = pa.repeat(is_new, len(columns[0]))
        return pa.record_batch([*columns, flags], [*fields.names, "is_new"])

    retained = []
    if state.exists:
        retained = [
            build_flagged_batch(
                pa.ipc.read_record_batch(bytes(state.get[0]), fields).columns, False
            )
        ]
    for pdf in pdf_iter:
        new_columns = [pa.array(pdf[field.name], field.type) for field in fields]
        retained = [
            _newest(
                count,
                pa.concat_batches([build_flagged_batch(new_columns, True), *retained]),
            )
        ]
    (latest,) = retained
    user_ids = latest["user_id"]
    if len(changed_user_ids := user_ids.filter(latest["is_new"])):
        latest = latest.select(fields.names)
        state.update((latest.serialize().to_pybytes(),))
        rows = latest.filter(pc.is_in(user_ids, changed_user_ids))
        columns = {
            name: rows[name].to_numpy(zero_copy_only=False) for name in fields.names
        }
        yield pd.DataFrame(
            {**columns, "recency": index_within_run(columns["user_id"]) + 1}
        )


class ListHits(StreamJob):
    """Joins served lists to the likes that follow them by at most `within` seconds.

    Both inputs are unioned into one stream, so they share a checkpoint. Each batch logs its
    impressions and likes, then rejoins only the impressions it can affect: those with the same
    user and movie in a nearby period. The log is partitioned by time, and only the relevant
    partitions are read. Impressions without a nearby like, and likes without an impression, are
    filtered out before the join. A hit's timestamp can only decrease, so hits are append-only.
    """

    def __init__(
        self,
        served_lists: DataFrame,
        ratings: DataFrame,
        folder: str,
        within: int = WEEK_SECONDS,
        k: int = TOP_K,
        like_threshold: float = LIKE_THRESHOLD,
    ) -> None:
        likes = get_like_timestamps(ratings, like_threshold)
        super().__init__(
            showings(served_lists, k).unionByName(likes, allowMissingColumns=True),
            folder,
        )
        self.within = within
        partition_expr = f"coalesce(served_epoch, liked_epoch, 0) div {_PERIODS_PER_PARTITION * within}"
        self.events = AppendTable(
            self.spark, f"{folder}/events", _EVENT_SCHEMA, partition_expr
        )
        self.output = AppendTable(self.spark, f"{folder}/hits", _HIT_SCHEMA)

    def result(self) -> DataFrame:
        hits = self.output.read().groupBy(
            "list_id", "item_id", "recommender", "user_id"
        )
        return hits.agg(F.min("liked_epoch").alias("liked_epoch"))

    def _store(self, batch_df: DataFrame, version: int) -> None:
        self.events.commit(batch_df.distinct(), version)
        # A like can match impressions in its own period or the previous one.
        period_expr = f"""explode(if(
            list_id IS NULL,
            array(liked_epoch div {self.within}, liked_epoch div {self.within} - 1),
            array(served_epoch div {self.within})
        )) AS period"""
        partitions = {
            partition + offset
            for partition in self.events.parts_in(version)
            for offset in (-1, 0, 1)
        }
        prior_events = self.events.read(before=version, parts=partitions).selectExpr(
            "*", "false AS is_new"
        )
        events = prior_events.union(
            self.events.read_version(version).selectExpr("*", "true")
        )
        # Hash collisions are harmless: they only pass extra events to the exact join.
        join_key = xxhash64("user_id", "item_id", "period")
        events = events.selectExpr("*", period_expr).withColumn("key", join_key)
        can_hit = "bool_or(is_new) AND bool_or(list_id IS NULL) AND bool_or(list_id IS NOT NULL)"
        candidate_keys = (
            events.groupBy("key").agg(expr(f"{can_hit} AS can_hit")).where("can_hit")
        )
        candidate_keys, num_keys = materialize_with_count(
            candidate_keys.select("key"), "possible-hits"
        )
        affected = events.join(
            broadcast_if_small(candidate_keys, num_keys), "key", "left_semi"
        )
        with scratch_folder(self.spark, "affected") as scratch_dir:
            affected = write_table(
                affected.drop("key", "period", "is_new"), scratch_dir
            )
            impressions = affected.where("list_id IS NOT NULL").drop("liked_epoch")
            likes = affected.where("list_id IS NULL").select(
                "user_id", "item_id", "liked_epoch"
            )
            self.output.commit(
                likes_after_showings(impressions, likes, self.within).distinct(),
                version,
            )
