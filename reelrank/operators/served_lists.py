"""Evaluation metrics for the recommendation lists that were actually served.

Rows with the same `list_id` are duplicates. Within a list, a null item still occupies a position,
a repeated item counts once per occurrence, and a null list is treated as empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr, lit, try_divide

from reelrank.defaults import LIKE_THRESHOLD, TOP_K, MIN_RATINGS
from reelrank.functions.ratings import is_like
from reelrank.operators.joins import prepare_lookup
from reelrank.operators.metrics import (
    fill_missing_settings,
    mean_metrics,
    with_precision_recall,
)
from reelrank.operators.ordering import top_per_group
from reelrank.operators.totals import rating_totals

WEEK_SECONDS = 7 * 24 * 3600


def _with_hits(lists: DataFrame, k: int | str) -> DataFrame:
    hit_items_expr = (
        f"filter(slice(item_ids, 1, {k}), item -> array_contains(relevant, item))"
    )
    return lists.selectExpr(
        "*",
        f"bigint(coalesce(array_size({hit_items_expr}), 0)) AS hits",
        "bigint(coalesce(array_size(relevant), 0)) AS num_relevant",
    )


def _distinct_top_k_lists(lists: DataFrame, k: int, *columns: str) -> DataFrame:
    return lists.selectExpr(
        "list_id", *columns, f"slice(item_ids, 1, {k}) AS item_ids"
    ).distinct()


def _join_latest_lists(lists: DataFrame, relevant: DataFrame) -> DataFrame:
    newest_first = [desc("served_epoch"), desc("list_id")]
    latest = top_per_group(lists, ["user_id", "recommender"], newest_first, 1)
    return latest.join(relevant, "user_id")


def list_metrics(lists: DataFrame, relevant: DataFrame, k: int = TOP_K) -> DataFrame:
    """Compute hits, precision and recall for each list against its user's `relevant` array."""
    joined = _distinct_top_k_lists(lists, k, "user_id").join(
        prepare_lookup(relevant), "user_id", "left"
    )
    hits = _with_hits(joined, k).select("list_id", "user_id", "hits", "num_relevant")
    return with_precision_recall(hits, k)


def metrics_by_cutoff(
    lists: DataFrame, relevant: DataFrame, cutoffs: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Compute mean metrics per recommender and cutoff `k`, using each user's latest list."""
    cutoff_col = explode(lit(list(cutoffs)))
    hits = _with_hits(
        _join_latest_lists(lists, relevant).withColumn("k", cutoff_col), "k"
    )
    settings = lists.select("recommender").distinct().withColumn("k", cutoff_col)
    return fill_missing_settings(
        settings, mean_metrics(hits, "k", by=["recommender", "k"])
    )


def metrics_by_activity(
    lists: DataFrame,
    relevant: DataFrame,
    user_sizes: DataFrame,
    k: int = TOP_K,
    regular_min_rows: int = 10,
    heavy_min_rows: int = 50,
) -> DataFrame:
    """Compute mean metrics of the latest lists per recommender and user activity segment.

    Users are segmented into cold, regular and heavy by their number of train rows.
    """
    segments = user_sizes.selectExpr(
        "user_id",
        f"""CASE WHEN train_rows < {regular_min_rows} THEN 'cold'
                 WHEN train_rows < {heavy_min_rows} THEN 'regular'
                 ELSE 'heavy' END AS segment""",
    )
    hits = _with_hits(_join_latest_lists(lists, relevant.join(segments, "user_id")), k)
    return mean_metrics(hits, k, by=["recommender", "segment"])


def paired_comparison(
    lists: DataFrame, relevant: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compare recommenders pairwise on their common users, using each user's latest lists.

    Each user contributes one row per recommender, so generating the pairs is cheap regardless
    of how many lists the user was served.
    """
    results_agg = expr("sort_array(collect_list(struct(recommender, hits))) AS results")
    by_user = _with_hits(_join_latest_lists(lists, relevant), k).groupBy(
        "user_id", "num_relevant"
    )
    recall_diffs = (
        by_user.agg(results_agg)
        .selectExpr("*", "posexplode(results) AS (place, a)")
        .selectExpr("*", "explode(slice(results, place + 2, size(results))) AS b")
        .selectExpr(
            "a.recommender AS recommender_a",
            "b.recommender AS recommender_b",
            "(a.hits - b.hits) / num_relevant AS difference",
        )
    )
    return recall_diffs.groupBy("recommender_a", "recommender_b").agg(
        expr("count(*) AS users"),
        expr("count_if(difference > 0) AS wins_a"),
        expr("count_if(difference < 0) AS wins_b"),
        expr("avg(difference) AS recall_difference"),
        expr("stddev_samp(difference) / sqrt(count(*)) AS standard_error"),
    )


def catalog_coverage(
    lists: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    k: int = TOP_K,
    tail_threshold: int = MIN_RATINGS,
) -> DataFrame:
    """Compute each recommender's catalog coverage and long-tail share of impressions."""
    # Each list has exactly one row at position 0 (null for an empty list), used to count lists.
    entries = _distinct_top_k_lists(lists, k, "recommender").selectExpr(
        "recommender", "posexplode_outer(item_ids) AS (place, item_id)"
    )
    item_counts = entries.groupBy("recommender", "item_id").agg(
        expr("count(*) AS entries"), expr("count_if(coalesce(place, 0) = 0) AS lists")
    )
    catalog = movies.join(
        rating_totals(ratings, "item_id"), "item_id", "left"
    ).selectExpr("item_id", f"coalesce(num_ratings, 0) < {tail_threshold} AS in_tail")
    totals = (
        item_counts.join(catalog, "item_id", "left")
        .groupBy("recommender")
        .agg(
            expr("sum(lists) AS num_lists"),
            expr("sum(if(in_tail IS NULL, 0, entries)) AS showings"),
            expr("count(in_tail) AS movies_shown"),
            expr("sum(if(in_tail, entries, 0)) AS tail_showings"),
        )
    )
    catalog_size = movies.selectExpr("count(*)").scalar()
    return totals.select(
        "recommender",
        "num_lists",
        "showings",
        "movies_shown",
        try_divide("movies_shown", catalog_size).alias("coverage"),
        expr("try_divide(tail_showings, showings) AS tail_share"),
    )


def showings(lists: DataFrame, k: int = TOP_K) -> DataFrame:
    """Explode each list into impressions, one per distinct movie in its first `k` positions."""
    item_expr = (
        f"explode(array_distinct(array_compact(slice(item_ids, 1, {k})))) AS item_id"
    )
    return lists.selectExpr(
        "list_id", "recommender", "user_id", "served_epoch", item_expr
    )


def get_like_timestamps(
    ratings: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return `user_id`, `item_id` and `liked_epoch` for each like, dropping rows with nulls."""
    likes = ratings.where(is_like(like_threshold))
    return likes.selectExpr("user_id", "item_id", "ts_epoch AS liked_epoch").dropna()


def likes_after_showings(
    impressions: DataFrame, likes: DataFrame, window_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Return impressions liked less than `window_seconds` later, with the earliest like time.

    This is an as-of join. For a shared account, an equi-join on user and movie would match every
    impression with every like. Instead, both inputs are unioned into one timeline of distinct
    seconds, bucketed by `window_seconds`, and a running minimum finds the next like. Each like
    is also copied into the previous bucket, since it can match impressions there too.
    """
    partition_cols = ["user_id", "item_id", "period"]
    impression_events = impressions.selectExpr(
        "user_id",
        "item_id",
        f"served_epoch div {window_seconds} AS period",
        "served_epoch AS second",
    )
    like_events = likes.selectExpr(
        "*",
        f"explode(array(liked_epoch div {window_seconds}, liked_epoch div {window_seconds} - 1)) AS period",
        "liked_epoch AS second",
    )
    timeline = (
        impression_events.unionByName(like_events, allowMissingColumns=True)
        .groupBy(*partition_cols, "second")
        .agg(
            expr("min(liked_epoch) AS liked"),
            expr("bool_or(liked_epoch IS NULL) AS asked"),
        )
    )
    next_like = f"min(liked) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY second DESC)"
    matches = timeline.selectExpr(
        "user_id",
        "item_id",
        "second AS served_epoch",
        "asked",
        f"{next_like} AS liked_epoch",
    ).where(f"asked AND liked_epoch < served_epoch + {window_seconds}")
    hits = impressions.join(
        matches.hint("merge"), ["user_id", "item_id", "served_epoch"]
    )
    return hits.select("list_id", "item_id", "recommender", "user_id", "liked_epoch")
