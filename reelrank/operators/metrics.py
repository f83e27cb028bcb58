"""Precision@K and Recall@K: per-user hit counts and mean metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, desc, expr, lit

from reelrank.defaults import TOP_K
from reelrank.functions.ratings import stable_sum
from reelrank.operators.ordering import top_per_group

METRIC_COLUMNS = ["users", "precision_at_k", "recall_at_k"]


def top_k_by_score(
    scored_df: DataFrame, k: int = TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return each user's top `k` rows by `score`, breaking ties by movie id, never by relevance."""
    return top_per_group(scored_df, [*by, "user_id"], [desc("score"), "item_id"], k)


def candidate_hits(
    scored_df: DataFrame, k: int = TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return each user's `hits` among their top `k` scored candidates, with `num_relevant`.

    A relevant candidate with a null score is not recommended, but keeps its user in the result.
    """
    return (
        top_k_by_score(
            scored_df.where("score IS NOT NULL OR is_relevant"), max(k, 1), by
        )
        .groupBy(*by, "user_id", "num_relevant")
        .agg(
            expr(f"count_if(is_relevant AND score IS NOT NULL AND rank <= {k}) AS hits")
        )
    )


def recommendation_hits(
    recommended_df: DataFrame,
    relevant_df: DataFrame,
    k: int = TOP_K,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return top-`k` `hits` and `num_relevant` for each user with at least one relevant movie.

    `relevant_df` holds distinct (`user_id`, `item_id`) rows. Users without recommendations have
    zero hits, and a relevant movie that is recommended twice counts as two hits.
    """
    join_keys = [*by, "user_id", "item_id"]
    counts_df = (
        recommended_df.where(f"rank <= {k}")
        .groupBy(*join_keys)
        .agg(expr("count(*) AS showings"))
    )
    return (
        relevant_df.join(counts_df.hint("merge"), join_keys, "left")
        .groupBy(*by, "user_id")
        .agg(
            expr("coalesce(sum(showings), 0) AS hits"), expr("count(*) AS num_relevant")
        )
    )


def with_precision_recall(hits_df: DataFrame, k: int | str = TOP_K) -> DataFrame:
    """Add `precision_at_k` and `recall_at_k`; `k` is a number or a column name.

    Precision divides by `k` even if fewer movies were recommended. Each metric is 0 when its
    denominator is 0.
    """
    return hits_df.selectExpr(
        "*",
        f"coalesce(try_divide(hits, {k}), 0D) AS precision_at_k",
        "coalesce(try_divide(hits, num_relevant), 0D) AS recall_at_k",
    )


def mean_metrics(
    hits_df: DataFrame, k: int | str = TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `users` count and macro-averaged precision and recall (0 if there are no users)."""
    num_users = count("*")
    mean_cols = (
        coalesce(stable_sum(metric) / num_users, lit(0.0)).alias(metric)
        for metric in METRIC_COLUMNS[1:]
    )
    return (
        with_precision_recall(hits_df, k)
        .groupBy(*by)
        .agg(num_users.alias("users"), *mean_cols)
    )


def fill_missing_settings(settings_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left-join `mean_metrics` output to a small settings table, filling missing metrics with 0."""
    return settings_df.join(metrics_df, settings_df.columns, "left").fillna(
        0, METRIC_COLUMNS
    )
