"""Streaming ingestion jobs that clean and deduplicate ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.operators.cleaning import RATING_COLUMNS, clean_ratings
from reelrank.plans.ingest import QUARANTINE_SCHEMA
from reelrank.sources.cleaned_csv import CLEANED_SCHEMA
from reelrank.sources.formats import RATING_FILES
from reelrank.sources.tables import RATINGS_SCHEMA
from reelrank.sources.versioned import AppendTable
from reelrank.streaming.base import StreamJob, deduplicate_stream


class CleanRatings(StreamJob):
    """Appends valid ratings of titled movies to the cleaned table and quarantines invalid lines."""

    def __init__(self, lines: DataFrame, movies: DataFrame, folder: str) -> None:
        super().__init__(lines, folder)
        self.movies = movies
        self.quarantine = AppendTable(
            self.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )
        self.output = AppendTable(self.spark, f"{folder}/cleaned", CLEANED_SCHEMA)

    def _store(self, batch_df: DataFrame, version: int) -> None:
        validated = RATING_FILES.check(batch_df)
        self.quarantine.commit(validated.rejected(), version)
        self.output.commit(clean_ratings(validated.valid(), self.movies), version)


class DeduplicateRatings(StreamJob):
    """Appends each distinct rating row once, regardless of how late its duplicates arrive."""

    remembers_every_key = True

    def __init__(self, ratings: DataFrame, folder: str) -> None:
        super().__init__(deduplicate_stream(ratings, RATING_COLUMNS), folder)
        self.output = AppendTable(self.spark, f"{folder}/ratings", RATINGS_SCHEMA)

    def _store(self, batch_df: DataFrame, version: int) -> None:
        self.output.commit(batch_df, version)
