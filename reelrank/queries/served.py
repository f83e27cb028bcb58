"""Evaluation of lists served by external recommenders against held-out relevant items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import served_lists
from reelrank.queries.inputs import (
    SPLIT_CTE,
    load_ratings_and_movies,
    build_standard_split,
)
from reelrank.sources.tables import read_table

LIST_POSITIONS_CTE = """
lists AS (SELECT DISTINCT * FROM served_lists),
places AS (
    SELECT * EXCLUDE (item_ids), unnest(item_ids) AS item_id,
           generate_subscripts(item_ids, 1) AS place
    FROM lists
)"""

_LIST_HITS_CTE = f"""{SPLIT_CTE}, {LIST_POSITIONS_CTE},
hit_places AS (SELECT list_id, place FROM places JOIN relevant USING (user_id, item_id)),
judged AS (
    SELECT list_id, recommender, user_id, served_epoch, k,
           (SELECT count(*) FROM hit_places h WHERE h.list_id = l.list_id AND place <= k) AS hits,
           (SELECT count(*) FROM relevant r WHERE r.user_id = l.user_id) AS num_relevant
    FROM lists l, (VALUES (1), (5), (10), (20)) cutoffs(k)
),
latest AS (
    FROM judged WHERE num_relevant > 0 QUALIFY row_number() OVER (
        PARTITION BY recommender, user_id, k ORDER BY served_epoch DESC, list_id DESC
    ) = 1
)"""


def _load_lists_and_relevant(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "served_lists"),
        build_standard_split(spark, data_dir).relevant(),
    )


def list_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10 and recall@10 for each served list."""
    return served_lists.list_metrics(*_load_lists_and_relevant(spark, data_dir))


LIST_METRICS_SQL = f"""
WITH {_LIST_HITS_CTE}
SELECT list_id, user_id, hits, num_relevant, hits / 10 AS precision_at_k,
       hits / greatest(num_relevant, 1) AS recall_at_k
FROM judged WHERE k = 10"""


def mean_metrics_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precision@k and recall@k per recommender for k = 1, 5, 10 and 20."""
    return served_lists.metrics_by_cutoff(*_load_lists_and_relevant(spark, data_dir))


METRICS_BY_CUTOFF_SQL = f"""
WITH {_LIST_HITS_CTE}
SELECT recommender, k, count(hits) AS users, coalesce(avg(hits / k), 0) AS precision_at_k,
       coalesce(avg(hits / num_relevant), 0) AS recall_at_k
FROM (SELECT DISTINCT recommender, k FROM judged) LEFT JOIN latest USING (recommender, k)
GROUP BY recommender, k"""


def metrics_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precision@10 and recall@10 per recommender and user activity segment."""
    lists_df = read_table(spark, data_dir, "served_lists")
    split = build_standard_split(spark, data_dir)
    return served_lists.metrics_by_activity(
        lists_df, split.relevant(), split.sizes("user_id")
    )


METRICS_BY_ACTIVITY_SQL = f"""
WITH {_LIST_HITS_CTE}
SELECT recommender, CASE WHEN n < 10 THEN 'cold' WHEN n < 50 THEN 'regular' ELSE 'heavy' END
           AS segment,
       count(*) AS users, avg(hits / 10) AS precision_at_k, avg(hits / num_relevant) AS recall_at_k
FROM latest JOIN (SELECT user_id, count(*) AS n FROM train GROUP BY user_id) USING (user_id)
WHERE k = 10 GROUP BY ALL"""


def paired_recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommenders pairwise on shared users: wins, recall difference and standard error."""
    return served_lists.paired_comparison(*_load_lists_and_relevant(spark, data_dir))


PAIRED_COMPARISON_SQL = f"""
WITH {_LIST_HITS_CTE}
SELECT a.recommender AS recommender_a, b.recommender AS recommender_b, count(*) AS users,
       count(*) FILTER (a.hits > b.hits) AS wins_a, count(*) FILTER (a.hits < b.hits) AS wins_b,
       avg((a.hits - b.hits) / a.num_relevant) AS recall_difference,
       stddev_samp((a.hits - b.hits) / a.num_relevant) / sqrt(users) AS standard_error
FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.recommender < b.recommender
WHERE a.k = 10 AND b.k = 10 GROUP BY a.recommender, b.recommender"""


def list_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage and the long-tail share of impressions per recommender."""
    ratings_df, movies_df = load_ratings_and_movies(spark, data_dir)
    lists_df = read_table(spark, data_dir, "served_lists")
    return served_lists.catalog_coverage(lists_df, movies_df, ratings_df)


CATALOG_COVERAGE_SQL = f"""
WITH {LIST_POSITIONS_CTE},
shown AS (
    SELECT list_id, item_id,
           (SELECT count(rating) FROM ratings r WHERE r.item_id = p.item_id) < 50 AS in_tail
    FROM places p JOIN movies USING (item_id) WHERE place <= 10
)
SELECT recommender, count(DISTINCT list_id) AS num_lists, count(item_id) AS showings,
       count(DISTINCT item_id) AS movies_shown,
       movies_shown / (SELECT nullif(count(*), 0) FROM movies) AS coverage,
       avg(in_tail::INT) AS tail_share
FROM lists LEFT JOIN shown USING (list_id) GROUP BY recommender"""
