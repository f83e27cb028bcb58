"""Reports for manually validating the data or a split. Each writes to a new directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from reelrank.defaults import HOLDOUT_SIZE
from reelrank.execution import run_concurrently
from reelrank.operators import profiling
from reelrank.operators.cleaning import attach_titles
from reelrank.operators.split import holdout_last_n, split_size_report
from reelrank.operators.totals import rating_totals
from reelrank.sources.storage import materialize, write_table


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables concurrently to `output_dir/<name>` and return the persisted tables."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, table, f"{output_dir}/{name}")
        for name, table in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def profile_raw(ratings: DataFrame, movies: DataFrame, output_dir: str) -> DataFrame:
    """Write a profile of the raw ratings and previews of the inputs; return the profile."""
    ratings_preview = profiling.preview(ratings)
    return write_tables(
        output_dir,
        report=profiling.raw_profile(ratings, movies),
        ratings_preview=ratings_preview,
        movies_preview=profiling.preview(movies),
        titled_preview=attach_titles(ratings_preview, movies),
    )["report"]


def profile_activity(clean_ratings: DataFrame, output_dir: str) -> DataFrame:
    """Write the activity summary, its histograms and the title statistics; return the summary."""
    activities = materialize(profiling.activity(clean_ratings), "activity")
    return write_tables(
        output_dir,
        summary=profiling.activity_summary(activities),
        histograms=profiling.activity_histogram(activities),
        titles=rating_totals(clean_ratings, "title").drop("rating_sum"),
    )["summary"]


def check_split(
    df: DataFrame, output_dir: str, holdout_size: int = HOLDOUT_SIZE
) -> DataFrame:
    """Write per-user train and test row counts, and return a one-row summary."""
    user_sizes = holdout_last_n(df, holdout_size).sizes("user_id")
    return split_size_report(write_table(user_sizes, f"{output_dir}/user_sizes"))
