"""Column expressions for ratings and rating aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from reelrank.defaults import LIKE_THRESHOLD


def is_like(threshold: float = LIKE_THRESHOLD) -> Column:
    """Return whether `rating` is at least `threshold`, or null if the rating is null."""
    return expr(f"rating >= {float(threshold)!r}D")


def mean_rating() -> Column:
    """Compute `avg_rating` from the additive columns `rating_sum` and `num_ratings`."""
    return expr("try_divide(rating_sum, num_ratings) AS avg_rating")


def stable_sum(value_expr: str) -> Column:
    """Sum doubles using decimal arithmetic so the result does not depend on row order."""
    return expr(f"double(sum(try_cast({value_expr} AS decimal(38, 18))))")
