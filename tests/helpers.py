"""Test helpers for building small DataFrames and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import numpy as np
import pytest

from reelrank.execution import create_local_df
from reelrank.sources import versioned
from reelrank.sources.tables import RATINGS_SCHEMA, SCHEMAS


def make_ratings_df(spark, rows):
    return create_local_df(spark, rows, RATINGS_SCHEMA)


def sort_rows(rows):
    def sort_key(row):
        return [(v is None, round(v, 7) if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


@contextmanager
def session_setting(spark, key, value):
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def run_queries_concurrently(spark, data_dir, queries):
    """Map each query to a completed future holding its Arrow result.

    Small jobs spend most of their time waiting, so running them concurrently is faster.
    """

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


def get_sql_connection(data_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_sql(data_dir, sql):
    return get_sql_connection(data_dir).execute(sql)


def collect_parameters(df):
    """Map each (side, id) to an array of its bias followed by its factors."""
    return {
        (row.side, row.id): np.array([row.bias, *row.factors]) for row in df.collect()
    }


def assert_near_expectation(counts, expected):
    """Assert that sampled counts are within about six standard deviations of their expectation."""
    assert counts.keys() <= expected.keys()
    for key, mean in expected.items():
        assert abs(counts.get(key, 0) - mean) <= 6 * mean**0.5 + 6


@contextmanager
def stop_at_marker(should_stop):
    """Inject and expect a failure between writing a version's data files and its commit marker."""
    write_json = versioned.write_json

    def write_or_fail(spark, path, metadata):
        if should_stop(path, metadata):
            raise RuntimeError("stopped by the test")
        write_json(spark, path, metadata)

    with patch.object(versioned, "write_json", write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
