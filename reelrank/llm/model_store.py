"""Persist fitted models to shared storage so they can be reused across corpora."""

from __future__ import annotations

import io
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from reelrank.execution import create_local_df
from reelrank.sources.versioned import VersionMetadata, VersionedFolder

_ARRAYS_SCHEMA = "name string, data binary"


def find_model(
    spark: SparkSession, path: str, kind: str, version: int | None
) -> tuple[str, VersionMetadata]:
    """Return a version's folder and settings (default: latest), raising if `kind` does not match."""
    store = VersionedFolder(spark, path)
    version = store.latest_version() if version is None else version
    settings = store.notes(version)
    if (stored_kind := settings.pop("kind", None)) != kind:
        raise ValueError(f"{path} holds a model of kind {stored_kind!r}, not {kind!r}")
    return store.folder(version), settings


def save_arrays(
    spark: SparkSession,
    path: str,
    kind: str,
    arrays: Mapping[str, np.ndarray],
    **settings: Any,
) -> None:
    """Atomically save a model of bounded size as a new version under `path`."""
    rows = []
    for name, array in arrays.items():
        np.save(buffer := io.BytesIO(), array, allow_pickle=False)
        rows.append((name, buffer.getvalue()))
    with VersionedFolder(spark, path).new_version(kind=kind, **settings) as staged:
        create_local_df(spark, rows, _ARRAYS_SCHEMA).write.parquet(staged.path)


def load_arrays(
    spark: SparkSession, path: str, kind: str, version: int | None = None
) -> dict[str, Any]:
    """Load the arrays and settings written by `save_arrays`, keyed by name."""
    folder, settings = find_model(spark, path, kind, version)
    rows = spark.read.schema(_ARRAYS_SCHEMA).parquet(folder).collect()
    return settings | {name: np.load(io.BytesIO(data)) for name, data in rows}
