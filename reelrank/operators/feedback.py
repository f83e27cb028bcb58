"""A split aggregated to one row per user-movie pair, computed once for sampling and evaluation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.defaults import LIKE_THRESHOLD
from reelrank.operators.joins import broadcast_if_small
from reelrank.operators.ordering import NumberedRows, number_rows
from reelrank.operators.split import Split
from reelrank.operators.totals import roll_up
from reelrank.sources.storage import new_folder_path, write_with_metrics


@dataclass(frozen=True)
class Feedback:
    """Materialized `Split.pairs` for one split and like threshold, with derived tables and counts.

    `catalog` holds the training set's movies with their totals, indexed in ascending order of id.
    """

    pairs: DataFrame
    catalog: NumberedRows
    like_threshold: float
    train_rows: int
    num_positives: int

    @classmethod
    def of(cls, split: Split, like_threshold: float = LIKE_THRESHOLD) -> Feedback:
        """Compute and materialize the user-movie pairs of `split`."""
        pairs, metrics = write_with_metrics(
            split.pairs(like_threshold),
            new_folder_path(split.test.sparkSession, "pairs"),
            train_rows=expr("coalesce(sum(train_rows), 0)"),
            num_positives=expr("count_if(is_positive)"),
        )
        catalog = number_rows(roll_up(pairs.where("is_seen"), "item_id"), ["item_id"])
        return cls(pairs, catalog, like_threshold, **metrics)

    def where(self, condition: str) -> DataFrame:
        """Return `user_id` and `item_id` for the pairs whose flags satisfy `condition`."""
        return self.pairs.where(condition).select("user_id", "item_id")

    def catalog_index(self) -> DataFrame:
        """Return the training catalog's `item_id` and `idx`, hinted for a join on either column."""
        return broadcast_if_small(
            self.catalog.rows.select("item_id", "idx"), self.catalog.size
        )

    def pool_sizes(self) -> DataFrame:
        """Count the candidate negatives for each user with at least one relevant movie.

        The candidate pool is the training catalog minus the user's seen and relevant movies. Its
        size is computed by subtraction, and only users with a non-empty pool are evaluated.
        """
        indexed_pairs = self.pairs.join(self.catalog_index(), "item_id", "left")
        user_counts = indexed_pairs.groupBy("user_id").agg(
            expr(f"{self.catalog.size}L AS catalog_size"),
            expr("count_if(is_seen) AS num_seen"),
            expr("count_if(is_relevant) AS num_relevant"),
            expr(f"{self.catalog.size} - count(idx) AS pool_size"),
        )
        return user_counts.where("num_relevant > 0").selectExpr(
            "*", "pool_size > 0 AS is_evaluated"
        )

    def relevant(self) -> DataFrame:
        """Collect each user's relevant movies, if any, as a sorted array capped by holdout size."""
        relevant_movies = expr("sort_array(collect_list(item_id)) AS relevant")
        return self.where("is_relevant").groupBy("user_id").agg(relevant_movies)

    def evaluated_users(self) -> DataFrame:
        """Return the rows of `relevant` for users with a non-empty candidate pool."""
        excluded_users = self.pool_sizes().where("NOT is_evaluated")
        return self.relevant().join(excluded_users, "user_id", "left_anti")
