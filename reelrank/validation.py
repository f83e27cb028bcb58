"""Argument checks that fail before any Spark job starts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ValueError listing any `columns` that are missing from `df`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks required columns {missing}; found {df.columns}"
        )


def require_at_least(minimum: float, **values: float) -> None:
    """Raise ValueError for the first named value below `minimum`."""
    for name, value in values.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")
