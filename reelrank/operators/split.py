"""Per-user temporal train/test split that holds out each user's latest rows as the test set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_first, expr

from reelrank.defaults import HOLDOUT_SIZE, LIKE_THRESHOLD
from reelrank.functions.ratings import is_like, mean_rating
from reelrank.operators.ordering import repeat_rows, top_per_group
from reelrank.validation import require_at_least, require_columns

TIME_ORDER = ("ts_epoch", "item_id", "rating")

_TRAIN_AGGREGATES = (
    "sum(in_train) AS train_rows",
    "sum(if(rating IS NULL, 0, in_train)) AS num_ratings",
    "sum(rating * in_train) AS rating_sum",
)


@dataclass(frozen=True)
class Split:
    """A train/test split represented as rows with additive weights.

    `tally` holds the rows with weight columns `in_train` and `in_test`. In a newly computed split,
    every row has train weight +1, and each test row appears again with train weight -1 and test
    weight +1. Train statistics are therefore plain sums with map-side combining, and separating
    train from test never requires shuffling a user's full history into one partition.
    """

    tally: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, train: DataFrame, test: DataFrame) -> Split:
        """Create a split from existing train and test sets, such as persisted ones."""
        return cls(
            _with_split_weights(train, 1, 0).unionByName(
                _with_split_weights(test, 0, 1)
            ),
            test,
        )

    @classmethod
    def holding_out(cls, df: DataFrame, test: DataFrame) -> Split:
        """Create a split of `df` that excludes `test`, a subset of its rows, from train."""
        return cls(
            _with_split_weights(df, 1, 0).unionByName(_with_split_weights(test, -1, 1)),
            test,
        )

    def train_copies(self, *columns: str) -> DataFrame:
        """Return the distinct train rows over `columns`, with their counts in `copies`."""
        counts = self.tally.groupBy(*columns).agg(expr("sum(in_train) AS copies"))
        return counts.where("copies > 0")

    @property
    def train(self) -> DataFrame:
        """The train set, expanded to one row per occurrence."""
        return repeat_rows(self.train_copies(*self.test.columns))

    def labelled(self) -> DataFrame:
        """Return all rows with a `split` column set to 'train' or 'test'."""
        train = self.train.selectExpr("*", "'train' AS split")
        return train.unionByName(self.test.selectExpr("*", "'test' AS split"))

    def train_ids(self) -> DataFrame:
        """Return the `side` and `id` of every user and movie in the train set."""
        ids = self.tally.selectExpr("user_id AS user", "item_id AS movie", "in_train")
        unpivoted = ids.unpivot("in_train", ["user", "movie"], "side", "id")
        counts = unpivoted.groupBy("side", "id").agg(
            expr("sum(in_train) AS train_rows")
        )
        return counts.where("train_rows > 0").drop("train_rows")

    def train_totals(self, *keys: str) -> DataFrame:
        """Compute the count, sum and mean of non-null train ratings for each key in train."""
        totals = self.tally.groupBy(*keys).agg(*map(expr, _TRAIN_AGGREGATES))
        return totals.where("train_rows > 0").select("*", mean_rating())

    def relevant(self, like_threshold: float = LIKE_THRESHOLD) -> DataFrame:
        """Collect liked test movies into a sorted `relevant` array for each user who has any."""
        liked = self.test.where(is_like(like_threshold))
        return liked.groupBy("user_id").agg(
            expr("sort_array(collect_set(item_id)) AS relevant")
        )

    def pairs(self, like_threshold: float = LIKE_THRESHOLD) -> DataFrame:
        """Return interaction flags and train totals for each user-movie pair.

        `is_seen` marks pairs with a train row, `is_positive` those with a liked train row, and
        `is_relevant` those with a liked test row. Pairs with no flag set are dropped.
        """
        weighted = self.tally.withColumn("liked", is_like(like_threshold))
        pairs = weighted.groupBy("user_id", "item_id").agg(
            expr("sum(in_train) > 0 AS is_seen"),
            expr("sum(if(liked, in_train, 0)) > 0 AS is_positive"),
            expr("sum(if(liked, in_test, 0)) > 0 AS is_relevant"),
            *map(expr, _TRAIN_AGGREGATES),
        )
        return pairs.where("is_seen OR is_relevant")

    def sizes(self, *keys: str) -> DataFrame:
        """Count `train_rows` and `test_rows` per key."""
        return self.tally.groupBy(*keys).agg(
            expr("sum(in_train) AS train_rows"), expr("sum(in_test) AS test_rows")
        )


def _with_split_weights(
    df: DataFrame, train_weight: int, test_weight: int
) -> DataFrame:
    return df.selectExpr(
        "*", f"{train_weight} AS in_train", f"{test_weight} AS in_test"
    )


def get_latest_rows(
    df: DataFrame, n: int, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return each user's latest `n` rows, with `recency` 1 for the newest. Nulls sort as newest."""
    newest_first = [desc_nulls_first(column) for column in order]
    return top_per_group(df, ["user_id"], newest_first, n, name="recency")


def held_out(latest: DataFrame, n: int) -> DataFrame:
    """Return the latest `n` rows of each user who has more than `n` rows.

    `latest` is the output of `get_latest_rows` with a limit of `n + 1`.
    """
    with_counts = latest.selectExpr(
        "*", "count(*) OVER (PARTITION BY user_id) AS _rows"
    )
    return with_counts.where(f"_rows > {n} AND recency <= {n}").drop("_rows")


def holdout_last_n(
    df: DataFrame, n: int = HOLDOUT_SIZE, order: Sequence[str] = TIME_ORDER
) -> Split:
    """Hold out each user's last `n` rows by `order`; users with at most `n` rows stay in train.

    `order` should break all ties between distinct rows so that the split is deterministic.
    """
    require_at_least(1, n=n)
    require_columns(df, ("user_id", *order), "the table to split")
    test = held_out(get_latest_rows(df, n + 1, order), n).drop("recency")
    return Split.holding_out(df, test)


def split_size_report(user_sizes: DataFrame) -> DataFrame:
    """Summarize per-user `Split.sizes` in one row, with the lowest `user_id` as an example."""
    return user_sizes.selectExpr(
        "coalesce(sum(train_rows), 0) AS train_rows",
        "coalesce(sum(test_rows), 0) AS test_rows",
        "count(*) AS users",
        "min(user_id) AS example_user_id",
        "min_by(train_rows, user_id) AS example_train_rows",
        "min_by(test_rows, user_id) AS example_test_rows",
    )


def split_health(
    df: DataFrame, n: int = HOLDOUT_SIZE, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Count cold starts, timestamp ties at the split boundary and train/test overlap in one row."""
    split = holdout_last_n(df, n)
    latest = get_latest_rows(df, n + 1).withColumn("liked", is_like(like_threshold))
    oldest_test, newest_train = (
        f"max(if(recency = {r}, ts_epoch, NULL))" for r in (n, n + 1)
    )
    per_user = latest.groupBy("user_id").agg(
        expr("1 AS users"),
        expr(f"int(count(*) <= {n}) AS users_without_test"),
        expr(
            f"int(count(*) > {n} AND count_if(liked AND recency <= {n}) = 0)"
            " AS users_without_relevant"
        ),
        expr(
            f"int(count(*) > {n} AND {oldest_test} <=> {newest_train}) AS users_tied_at_cut"
        ),
    )
    per_movie = (
        split.sizes("user_id", "item_id")
        .groupBy("item_id")
        .agg(
            expr("sum(test_rows) AS test_rows"),
            expr("if(sum(train_rows) = 0, sum(test_rows), 0) AS cold_test_rows"),
            expr("sum(if(train_rows > 0, test_rows, 0)) AS seen_test_rows"),
        )
    )
    counts = per_user.unionByName(per_movie, allowMissingColumns=True).drop(
        "user_id", "item_id"
    )
    return counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )
