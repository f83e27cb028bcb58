"""Check each query that can be expressed in SQL against the result of that SQL in DuckDB."""

import pytest

from reelrank.queries import (
    ingest,
    profiles,
    served,
    splits,
)
from tests.helpers import (
    assert_same_rows,
    run_queries_concurrently,
    run_sql,
    session_setting,
)

EQUIVALENT_SQL = {
    ingest.read_rating_files: ingest.VALID_RATING_LINES_SQL,
    ingest.rejected_rating_lines: ingest.REJECTED_RATING_LINES_SQL,
    ingest.read_movie_files: ingest.VALID_MOVIE_LINES_SQL,
    ingest.read_cleaned_archive: ingest.VALID_ARCHIVE_RECORDS_SQL,
    ingest.clean_rating_files: ingest.CLEANED_FILES_SQL,
    ingest.export_cleaned_csv: ingest.CLEANED_HISTORY_SQL,
    ingest.attach_titles: ingest.RATINGS_WITH_TITLES_SQL,
    ingest.parse_release_dates: ingest.RELEASE_DATES_SQL,
    ingest.ratings_quality_audit: ingest.QUALITY_AUDIT_SQL,
    ingest.upsert_rating_deliveries: ingest.CURRENT_RATINGS_SQL,
    ingest.merge_catalog_deliveries: ingest.MERGED_CATALOG_SQL,
    ingest.refresh_movie_stats: ingest.REFRESHED_MOVIE_STATS_SQL,
    profiles.raw_profile_report: profiles.RAW_PROFILE_SQL,
    profiles.dataset_counts: profiles.DATASET_COUNTS_SQL,
    profiles.rating_distribution: profiles.RATING_DISTRIBUTION_SQL,
    profiles.activity_profile_report: profiles.ACTIVITY_PROFILE_SQL,
    profiles.title_stats: profiles.TITLE_STATS_SQL,
    profiles.most_rated: profiles.MOST_RATED_SQL,
    profiles.ratings_per_user: profiles.RATINGS_PER_USER_SQL,
    profiles.ratings_per_movie: profiles.RATINGS_PER_MOVIE_SQL,
    profiles.activity_histogram: profiles.ACTIVITY_HISTOGRAM_SQL,
    profiles.long_tail_profile: profiles.LONG_TAIL_SQL,
    profiles.mean_spread_by_support: profiles.MEAN_SPREAD_SQL,
    splits.holdout_last_five: splits.LABELLED_SPLIT_SQL,
    splits.holdout_in_file_order: splits.FILE_ORDER_SPLIT_SQL,
    splits.split_size_check: splits.SPLIT_SIZES_SQL,
    splits.split_report: splits.USER_SPLIT_SIZES_SQL,
    splits.split_health_report: splits.SPLIT_HEALTH_SQL,
    splits.item_stats: splits.TRAIN_STATS_SQL,
    splits.global_mean: splits.TRAIN_MEAN_SQL,
    splits.index_ids: splits.DENSE_INDICES_SQL,
    splits.encode_train_ratings: splits.ENCODED_TRAIN_SQL,
    splits.user_item_sets: splits.USER_ITEM_SETS_SQL,
    splits.unseen_pool_sizes: splits.POOL_SIZES_SQL,
    served.list_precision_recall: served.LIST_METRICS_SQL,
    served.mean_metrics_by_cutoff: served.METRICS_BY_CUTOFF_SQL,
    served.metrics_by_user_activity: served.METRICS_BY_ACTIVITY_SQL,
    served.paired_recommender_comparison: served.PAIRED_COMPARISON_SQL,
    served.list_catalog_coverage: served.CATALOG_COVERAGE_SQL,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def tables_and_results(spark, request):
    """Run all queries on one dataset. `odd_dir` disables broadcasts to cover large-table joins."""
    data_dir = request.getfixturevalue(request.param)
    threshold = "-1" if request.param == "odd_dir" else "10m"
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        return data_dir, run_queries_concurrently(spark, data_dir, EQUIVALENT_SQL)


@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(tables_and_results, query):
    data_dir, results = tables_and_results
    result = results[query].result()
    expected = run_sql(data_dir, EQUIVALENT_SQL[query])
    assert result.column_names == [column[0] for column in expected.description]
    assert_same_rows((row.values() for row in result.to_pylist()), expected.fetchall())
