"""Queries that ingest delivered files, clean ratings and incrementally update stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.execution import run_concurrently
from reelrank.operators import cleaning
from reelrank.plans.deliveries import (
    Catalog,
    CurrentRatings,
    DeliveredTable,
    MovieStats,
)
from reelrank.plans.ingest import clean_files, export_cleaned, load_files
from reelrank.queries.inputs import (
    CLEANED_COLUMNS,
    DELIVERED_CTE,
    RELEASE_DATE,
    load_ratings_and_movies,
)
from reelrank.sources.cleaned_csv import read_cleaned_csv
from reelrank.sources.formats import ARCHIVE_FILES, MOVIE_FILES, RATING_FILES
from reelrank.sources.replay import ReplayInbox, replay, unpack_lines
from reelrank.sources.storage import materialize, new_folder_path
from reelrank.sources.tables import read_table

# DuckDB renders a non-ASCII byte as \xE9. Rewriting it as a JSON \u escape decodes it as Latin-1.
_DELIVERED_MOVIES_CTE = r"""
delivered_movies AS MATERIALIZED (
    SELECT line_no, f[1]::BIGINT AS item_id, nullif(f[2], '') AS title,
           nullif(f[3], '') AS release_date_raw
    FROM (
        SELECT line_no, string_split(
            json_extract_string('"' || replace(raw_line::VARCHAR, '\x', '\u00') || '"', '$'), '|'
        ) AS f
        FROM movie_lines
    )
    WHERE len(f) >= 3 AND regexp_full_match(f[1], '\d{1,18}')
)"""


def _unpack_input_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    return unpack_lines(read_table(spark, data_dir, table_name))


def read_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the tab-separated rating files into typed rows."""
    return load_files(
        spark, _unpack_input_files(spark, data_dir, "rating_lines"), RATING_FILES
    )


VALID_RATING_LINES_SQL = (
    f"WITH {DELIVERED_CTE} SELECT * EXCLUDE (line_no) FROM delivered"
)


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return quarantined rating lines with their source file, line number and rejection reason."""
    rejected = RATING_FILES.check(
        read_table(spark, data_dir, "rating_lines"), strict
    ).rejected()
    return materialize(
        rejected.select("line_no", "file_name", "reason", "raw_line"), "quarantine"
    )


REJECTED_RATING_LINES_SQL = rf"""
WITH {DELIVERED_CTE}
SELECT line_no, file_name,
       CASE WHEN len(f) != 4 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '\d{{1,18}}') THEN 'bad_user_id'
            WHEN NOT regexp_full_match(f[2], '\d{{1,18}}') THEN 'bad_item_id'
            WHEN NOT regexp_full_match(f[3], '(\d+(\.\d+)?)?') THEN 'bad_rating'
            ELSE 'bad_time' END AS reason,
       raw_line
FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM rating_lines)
WHERE raw_line != '' AND line_no NOT IN (SELECT line_no FROM delivered)"""


def read_movie_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse id, title and raw release date from the valid lines of the Latin-1 catalog files."""
    input_path = _unpack_input_files(spark, data_dir, "movie_lines")
    return load_files(
        spark, input_path, MOVIE_FILES, new_folder_path(spark, "quarantine")
    )


VALID_MOVIE_LINES_SQL = f"""
WITH {_DELIVERED_MOVIES_CTE} SELECT * EXCLUDE (line_no) FROM delivered_movies"""


def read_cleaned_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid records of the legacy system's CSV files into typed rows."""
    input_path = _unpack_input_files(spark, data_dir, "archive_lines")
    return load_files(
        spark, input_path, ARCHIVE_FILES, new_folder_path(spark, "quarantine")
    )


VALID_ARCHIVE_RECORDS_SQL = r"""
WITH records AS (
    SELECT list_transform(
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
        lambda text: nullif(if(text[1] = '"', replace(text[2:-2], '""', '"'), text), '')
    ) AS f
    FROM archive_lines
    WHERE regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",][^,]*|),){7}')
)
SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
       try_cast(f[3] AS DOUBLE) AS rating, try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS ts,
       f[5] AS title, try_cast(f[6] AS DATE) AS release_date, try_cast(f[7] AS INT) AS release_year
FROM records
WHERE regexp_full_match(f[1], '\d{1,18}') AND regexp_full_match(f[2], '\d{1,18}')
  AND (f[3] IS NULL OR regexp_full_match(f[3], '-?\d+(\.\d+)?'))
  AND (f[4] IS NULL OR f[4] = ts::VARCHAR)
  AND (f[6] IS NULL OR f[6] = release_date::VARCHAR)
  AND (f[7] IS NULL OR regexp_full_match(f[7], '\d{4}(\.0)?'))"""


def clean_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the delivered rating and movie files, and read its CSV back."""
    input_paths = run_concurrently(
        spark,
        lambda: _unpack_input_files(spark, data_dir, "rating_lines"),
        lambda: _unpack_input_files(spark, data_dir, "movie_lines"),
    )
    output_dir = new_folder_path(spark, "cleaning")
    clean_files(
        spark, *input_paths, f"{output_dir}/cleaned", f"{output_dir}/quarantine"
    )
    return read_cleaned_csv(spark, f"{output_dir}/cleaned")


CLEANED_FILES_SQL = f"""
WITH {DELIVERED_CTE}, {_DELIVERED_MOVIES_CTE}
SELECT {CLEANED_COLUMNS} FROM delivered JOIN delivered_movies USING (item_id)
WHERE title IS NOT NULL"""


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full rating history as the cleaned CSV, and read it back."""
    output_dir = new_folder_path(spark, "cleaned")
    export_cleaned(*load_ratings_and_movies(spark, data_dir), output_dir)
    return read_cleaned_csv(spark, output_dir)


CLEANED_HISTORY_SQL = f"""
SELECT {CLEANED_COLUMNS} FROM ratings JOIN movies USING (item_id) WHERE title IS NOT NULL"""


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the raw ratings to the catalog, keeping ratings that match no movie."""
    return cleaning.attach_titles(*load_ratings_and_movies(spark, data_dir))


RATINGS_WITH_TITLES_SQL = """
SELECT user_id, r.item_id, rating::DOUBLE AS rating, ts_epoch, title, release_date_raw,
       m.item_id IS NOT NULL AS in_catalog
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id"""


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie's release date and year, with a status of parsed, missing or invalid."""
    dated_movies = cleaning.with_release_dates(read_table(spark, data_dir, "movies"))
    return dated_movies.select("item_id", "release_date", "release_year", "status")


RELEASE_DATES_SQL = f"""
SELECT item_id, {RELEASE_DATE} AS release_date, year(release_date)::INT AS release_year,
       CASE WHEN release_date_raw IS NULL THEN 'missing'
            WHEN release_date IS NULL THEN 'invalid' ELSE 'parsed' END AS status
FROM movies"""


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per data quality issue, whether cleaning would drop or keep them."""
    return cleaning.audit_ratings(*load_ratings_and_movies(spark, data_dir))


QUALITY_AUDIT_SQL = """
WITH issues(issue, num_rows) AS (
    SELECT 'null_movie', count(*) FROM ratings WHERE item_id IS NULL
    UNION ALL SELECT 'unknown_movie', count(item_id) FROM ratings ANTI JOIN movies USING (item_id)
    UNION ALL SELECT 'untitled_movie', count(*) FROM ratings JOIN movies USING (item_id)
              WHERE title IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'off_scale_rating', count(*) FROM ratings WHERE rating < 1 OR rating > 5
    UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE ts_epoch IS NULL
    UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT ratings) FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, item_id)) FROM ratings
              WHERE item_id IS NOT NULL
)
SELECT *, num_rows / (SELECT greatest(count(*), 1) FROM ratings) AS share FROM issues"""


def _merge_deliveries(
    spark: SparkSession, data_dir: str, table_cls: type[DeliveredTable]
) -> DataFrame:
    """Initialize a table from the history, then merge the files in two incremental runs.

    Both runs read the same input directory, which receives new files between runs.
    """
    table_dir = new_folder_path(spark, "delivered")
    source, _ = run_concurrently(
        spark,
        lambda: ReplayInbox.of_lines(read_table(spark, data_dir, "rating_lines")),
        lambda: table_cls(spark, table_dir).start(
            read_table(spark, data_dir, "ratings")
        ),
    )
    replay(lambda: table_cls(spark, table_dir).absorb(source.inbox), source, arrivals=2)
    return table_cls(spark, table_dir).read()


def upsert_rating_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily files and return the latest rating for each user-movie pair."""
    return _merge_deliveries(spark, data_dir, CurrentRatings)


CURRENT_RATINGS_SQL = f"""
WITH {DELIVERED_CTE},
offers AS (
    SELECT user_id, item_id, rating::DOUBLE AS rating, ts_epoch, true AS is_stored
    FROM ratings WHERE item_id IS NOT NULL
    UNION ALL SELECT user_id, item_id, rating, ts_epoch, false FROM delivered
)
SELECT user_id, item_id, rating, ts_epoch,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY user_id, item_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY ts_epoch DESC NULLS LAST, rating DESC NULLS LAST, is_stored DESC
) = 1"""


def merge_catalog_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered movie lines into the catalog and return the result."""
    catalog = Catalog(spark, new_folder_path(spark, "catalog"))
    catalog.start(read_table(spark, data_dir, "movies"))
    catalog.merge(read_table(spark, data_dir, "movie_lines"))
    return catalog.read()


MERGED_CATALOG_SQL = f"""
WITH {_DELIVERED_MOVIES_CTE},
last_lines AS (
    FROM delivered_movies QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id)
)
SELECT l.item_id, l.title, l.release_date_raw,
       CASE WHEN m.item_id IS NULL THEN 'inserted'
            WHEN l.title IS DISTINCT FROM m.title
              OR l.release_date_raw IS DISTINCT FROM m.release_date_raw THEN 'updated'
            ELSE 'kept' END AS outcome
FROM last_lines l LEFT JOIN movies m ON l.item_id = m.item_id
UNION ALL
SELECT item_id, title, release_date_raw, 'kept' FROM movies ANTI JOIN last_lines USING (item_id)"""


def refresh_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each movie's rating count and mean using only the daily files."""
    return _merge_deliveries(spark, data_dir, MovieStats).drop("rating_sum")


REFRESHED_MOVIE_STATS_SQL = f"""
WITH {DELIVERED_CTE}
SELECT item_id, count(rating) AS num_ratings, avg(rating) AS avg_rating,
       count(rating) FILTER (is_added) AS added_ratings
FROM (
    SELECT item_id, rating, false AS is_added FROM ratings WHERE item_id IS NOT NULL
    UNION ALL SELECT item_id, rating, true FROM delivered
)
GROUP BY item_id"""
