"""Queries for the train/test split and the indices, item sets and samples derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import indexing, negatives, split, triples
from reelrank.plans.reports import check_split
from reelrank.queries.inputs import (
    DELIVERED_CTE,
    POOL_CTE,
    SPLIT_CTE,
    load_clean_ratings,
    build_standard_feedback,
    build_standard_split,
)
from reelrank.sources.formats import RATING_FILES
from reelrank.sources.storage import materialize, new_folder_path, write_table
from reelrank.sources.tables import read_table


def holdout_last_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cleaned row as train or test and write the result partitioned by split."""
    labelled_df = build_standard_split(spark, data_dir).labelled()
    return write_table(
        labelled_df, new_folder_path(spark, "split"), partition_by="split"
    )


LABELLED_SPLIT_SQL = f"""
WITH {SPLIT_CTE}
SELECT user_id, item_id, rating, ts_epoch, 'train' AS split FROM train
UNION ALL SELECT user_id, item_id, rating, ts_epoch, 'test' FROM test"""


def holdout_in_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid rating lines into train and test, breaking timestamp ties by line number."""
    valid_df = RATING_FILES.check(read_table(spark, data_dir, "rating_lines")).valid(
        "line_no"
    )
    parsed_df = materialize(valid_df.drop("rating"), "parsed-lines")
    labelled_df = split.holdout_last_n(
        parsed_df, order=("ts_epoch", "line_no")
    ).labelled()
    return labelled_df.drop("ts_epoch")


FILE_ORDER_SPLIT_SQL = f"""
WITH {DELIVERED_CTE}
SELECT line_no, user_id, item_id,
       if(count(*) OVER (PARTITION BY user_id) > 5 AND row_number() OVER (
              PARTITION BY user_id ORDER BY ts_epoch DESC NULLS FIRST, line_no DESC
          ) <= 5, 'test', 'train') AS split
FROM delivered"""


def split_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test row counts, overall and for one example user."""
    return check_split(
        load_clean_ratings(spark, data_dir), new_folder_path(spark, "split-check")
    )


SPLIT_SIZES_SQL = f"""
WITH {SPLIT_CTE},
example AS (
    SELECT user_id, history, if(history > 5, 5, 0)::BIGINT AS held_out
    FROM ordered ORDER BY user_id LIMIT 1
)
SELECT (SELECT count(*) FROM train) AS train_rows, (SELECT count(*) FROM test) AS test_rows,
       (SELECT count(DISTINCT user_id) FROM clean) AS users,
       (SELECT user_id FROM example) AS example_user_id,
       (SELECT history - held_out FROM example) AS example_train_rows,
       (SELECT held_out FROM example) AS example_test_rows"""


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test row counts per user."""
    return build_standard_split(spark, data_dir).sizes("user_id")


USER_SPLIT_SIZES_SQL = f"""
WITH {SPLIT_CTE}
SELECT user_id, count(*) FILTER (history <= 5 OR recency > 5) AS train_rows,
       count(*) - train_rows AS test_rows
FROM ordered GROUP BY user_id"""


def split_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cold starts, timestamp ties and train/test overlaps that could bias evaluation."""
    return split.split_health(load_clean_ratings(spark, data_dir))


SPLIT_HEALTH_SQL = f"""
WITH {SPLIT_CTE}
SELECT (SELECT count(DISTINCT user_id) FROM clean) AS users,
       (SELECT count(DISTINCT user_id) FROM clean ANTI JOIN test USING (user_id))
           AS users_without_test,
       (SELECT count(DISTINCT user_id) FROM test ANTI JOIN relevant USING (user_id))
           AS users_without_relevant,
       (SELECT count(DISTINCT user_id) FROM (
           SELECT user_id, ts_epoch FROM train INTERSECT SELECT user_id, ts_epoch FROM test
       )) AS users_tied_at_cut,
       (SELECT count(*) FROM test) AS test_rows,
       (SELECT count(*) FROM test ANTI JOIN seen USING (item_id)) AS cold_test_rows,
       (SELECT count(*) FROM test JOIN seen USING (user_id, item_id)) AS seen_test_rows"""


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per movie in the training set."""
    item_totals_df = build_standard_split(spark, data_dir).train_totals("item_id")
    return item_totals_df.select("item_id", "num_ratings", "avg_rating")


TRAIN_STATS_SQL = f"WITH {SPLIT_CTE} FROM train_stats"


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean training rating, used for mean centering and as the fallback prediction."""
    return (
        build_standard_split(spark, data_dir)
        .train_totals()
        .select("num_ratings", "avg_rating")
    )


TRAIN_MEAN_SQL = f"""
WITH {SPLIT_CTE}
SELECT count(rating) AS num_ratings, avg(rating) AS avg_rating FROM train HAVING count(*) > 0"""


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mappings from training user and movie IDs to dense indices."""
    id_mapping = indexing.index_ids(build_standard_split(spark, data_dir).train_ids())
    mapping_df = write_table(
        id_mapping.rows, new_folder_path(spark, "dictionaries"), partition_by="side"
    )
    return mapping_df.select("side", "id", "idx")


DENSE_INDICES_SQL = f"""
WITH {SPLIT_CTE}
SELECT *, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx
FROM (SELECT 'user' AS side, user_id AS id FROM train UNION SELECT 'movie', item_id FROM train)"""


def encode_train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training rows as (user_idx, item_idx, rating) sparse matrix entries."""
    train_df = materialize(
        build_standard_split(spark, data_dir).train.drop("ts_epoch"), "train"
    )
    id_mapping = indexing.index_ids(indexing.get_distinct_ids(train_df))
    return indexing.encode_ids(train_df, id_mapping).select(
        "user_idx", "item_idx", "rating"
    )


ENCODED_TRAIN_SQL = f"""
WITH {SPLIT_CTE}
SELECT dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx, rating
FROM train"""


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-movie pairs with seen, positive and relevant flags."""
    pairs_df = build_standard_split(spark, data_dir).pairs()
    return pairs_df.select(
        "user_id", "item_id", "is_seen", "is_positive", "is_relevant"
    )


USER_ITEM_SETS_SQL = f"""
WITH {SPLIT_CTE}
SELECT user_id, item_id, bool_or(is_train) AS is_seen, bool_or(is_train AND liked) AS is_positive,
       bool_or(NOT is_train) AS is_relevant
FROM (
    SELECT user_id, item_id, true AS is_train, coalesce(rating >= 4, false) AS liked FROM train
    UNION ALL SELECT user_id, item_id, false, true FROM relevant
)
GROUP BY user_id, item_id"""


def unseen_pool_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's negative sampling pool size and whether the user is evaluated."""
    return build_standard_feedback(spark, data_dir).pool_sizes()


POOL_SIZES_SQL = f"""
WITH {POOL_CTE}
SELECT user_id, (SELECT count(*) FROM train_stats) AS catalog_size,
       count(*) FILTER (kind = 'seen') AS num_seen,
       count(*) FILTER (kind = 'relevant') AS num_relevant,
       count(*) FILTER (kind = 'pool') AS pool_size, pool_size > 0 AS is_evaluated
FROM (
    SELECT user_id, 'seen' AS kind FROM seen
    UNION ALL SELECT user_id, 'relevant' FROM relevant UNION ALL SELECT user_id, 'pool' FROM pool
)
GROUP BY user_id HAVING num_relevant > 0"""


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 unseen movies per evaluated user, uniformly and without replacement."""
    return negatives.negatives_of(
        negatives.sample_candidates(build_standard_feedback(spark, data_dir))
    )


def eval_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each evaluated user's candidates: relevant movies first, then negatives."""
    candidates_df = negatives.sample_candidates(
        build_standard_feedback(spark, data_dir)
    )
    return materialize(candidates_df, "candidates").drop("num_relevant")


def sample_bpr_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one epoch of (user, positive item, negative item) triples for BPR training."""
    return triples.sample_triples(build_standard_feedback(spark, data_dir))
