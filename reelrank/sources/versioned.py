"""Versioned outputs with atomic, idempotent commits.

Each version is written to a new folder and becomes visible once its commit marker is written.
A job that fails before committing leaves earlier versions untouched. A job that retries a
committed version, such as a restarted stream, finds the marker and skips the write.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from reelrank.sources.filesystem import ManagedFolder, list_names, read_json, write_json
from reelrank.sources.storage import write_parquet

VersionMetadata = dict[str, Any]
PartitionIds = set[int] | None


class PendingVersion(ManagedFolder):
    """The folder of an uncommitted version and the metadata (`notes`) to commit with it."""

    def __init__(
        self, spark: SparkSession, parent: str, version: int, metadata: VersionMetadata
    ) -> None:
        super().__init__(spark, parent, f"{version:09d}")
        self.version, self.notes = version, metadata


class VersionedFolder:
    """Numbered versions of files in any format, each with its own metadata."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def folders(self) -> dict[int, str]:
        """Map each committed version to its folder, oldest first."""
        markers = (
            name for name in list_names(self.spark, self.path) if name.endswith(".json")
        )
        return {
            int(marker.split("-")[0]): f"{self.path}/{marker.removesuffix('.json')}"
            for marker in markers
        }

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.folders(), default=None)

    def next_version(self) -> int:
        """Return the version number after the latest committed one; versions start at 0."""
        return max(self.folders(), default=-1) + 1

    def folder(self, version: int | None = None) -> str:
        """Return the folder of a committed version (default: latest)."""
        folders = self.folders()
        target_version = max(folders, default=0) if version is None else version
        if target_version not in folders:
            raise FileNotFoundError(
                f"{self.path} has no finished version {target_version}"
            )
        return folders[target_version]

    def notes(self, version: int | None = None) -> VersionMetadata:
        """Return the metadata of a committed version (default: latest)."""
        return read_json(self.spark, f"{self.folder(version)}.json")

    @contextmanager
    def new_version(
        self, version: int | None = None, **metadata: Any
    ) -> Iterator[PendingVersion]:
        """Yield a pending version (default: next) and commit it if the block succeeds."""
        target_version = self.next_version() if version is None else version
        pending = PendingVersion(self.spark, self.path, target_version, metadata)
        yield pending
        write_json(self.spark, f"{pending.path}.json", pending.notes)


class _VersionedTable(VersionedFolder):
    """A versioned Parquet table with a declared schema.

    `partition` is a SQL expression for a row's integer partition ID. Each partition of a version
    has its own folder, so a reader that passes `parts` scans only those partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition = partition

    def commit(
        self, rows: DataFrame, version: int | None = None, **metadata: Any
    ) -> None:
        """Write `rows` as a version (default: next), unless that version is already committed."""
        if version not in self.folders():
            with self.new_version(version, **metadata) as pending:
                self._write(rows, pending.path)

    def read_version(self, version: int) -> DataFrame:
        """Read the rows written in a single version."""
        return self._scan([self.folder(version)])

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the IDs of the partitions that `rows` map to."""
        return {row[0] for row in rows.selectExpr(self.partition).distinct().collect()}

    def parts_in(self, version: int) -> set[int]:
        """Return the IDs of the non-empty partitions in a version."""
        return self._parts_under(self.folder(version))

    def _parts_under(self, folder: str) -> set[int]:
        return {
            int(name.removeprefix("part=")) for name in list_names(self.spark, folder)
        }

    def _write(self, rows: DataFrame, path: str) -> None:
        rows = rows.to(self.schema)
        if self.partition:
            rows = rows.withColumn("part", expr(self.partition)).hint(
                "rebalance", "part"
            )
        write_parquet(rows, path, self.partition and "part")

    def _scan(self, folders: Sequence[str], parts: PartitionIds = None) -> DataFrame:
        if self.partition and parts is not None:
            folders = [
                f"{folder}/part={part}"
                for folder in folders
                for part in self._parts_under(folder) & parts
            ]
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _folders_before(self, version: int | None) -> dict[int, str]:
        return {
            v: path
            for v, path in self.folders().items()
            if version is None or v < version
        }


class SnapshotTable(_VersionedTable):
    """A table in which each version is a full snapshot."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally before version `before`; empty if there is none."""
        return self._scan(list(self._folders_before(before).values())[-1:])


class AppendTable(_VersionedTable):
    """An append-only table with tiered compaction.

    Every `COMPACT_EVERY` versions are also compacted into one run, every `COMPACT_EVERY` runs into
    a larger one, and so on. The number of folders a reader scans therefore grows logarithmically
    with the number of versions.
    """

    COMPACT_EVERY = 16

    def commit(
        self, rows: DataFrame, version: int | None = None, **metadata: Any
    ) -> None:
        """Append `rows` as a version (default: next), unless that version is already committed."""
        version = self.next_version() if version is None else version
        super().commit(rows, version, **metadata)
        if self._run_start(version) < version and version not in self._runs.folders():
            folders = self._cover(self._run_start(version), version + 1)
            with self._runs.new_version(version) as pending:
                self._write(self._scan(folders), pending.path)

    def read(self, before: int | None = None, parts: PartitionIds = None) -> DataFrame:
        """Read all versions, or those earlier than `before`, optionally pruned to `parts`."""
        return self._scan(self._cover(0, before), parts)

    @property
    def _runs(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/runs")

    def _run_start(self, last_version: int) -> int:
        run_length = 1
        while (last_version + 1) % (run_length * self.COMPACT_EVERY) == 0:
            run_length *= self.COMPACT_EVERY
        return last_version + 1 - run_length

    def _cover(self, first_version: int, before: int | None) -> list[str]:
        """Return the fewest folders that cover each version in the range exactly once."""
        runs = self._runs.folders()
        folders = []
        covered_from = math.inf
        for version, folder in reversed(self._folders_before(before).items()):
            if first_version <= version < covered_from:
                folders.append(runs.get(version, folder))
                covered_from = self._run_start(version) if version in runs else version
        return folders


class KeyedTable(_VersionedTable):
    """A merge-on-read table in which each version upserts by key and writes only changed rows.

    The first version in each span of `FULL_COPY_EVERY` version numbers is a full snapshot, which
    limits how many versions a reader has to merge.
    """

    FULL_COPY_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition)
        self.keys = list(keys)

    def commit(
        self, rows: DataFrame, version: int | None = None, **metadata: Any
    ) -> None:
        """Upsert `rows`, replacing all existing rows with a matching key."""
        latest_version = self.latest_version()
        version = self.next_version() if version is None else version
        if latest_version is not None and self._span(version) > self._span(
            latest_version
        ):
            rows = rows.to(self.schema)
            rows = self.read().join(rows, self.keys, "left_anti").unionByName(rows)
        super().commit(rows, version, **metadata)

    def read(self, before: int | None = None, parts: PartitionIds = None) -> DataFrame:
        """Read the current state, or that before version `before`, optionally pruned to `parts`."""
        folders = self._since_full_copy(before)
        versions = list(folders)
        snapshot_df = self._scan([folders[version] for version in versions[:1]], parts)
        delta_dfs = [
            self._scan([folders[v]], parts).withColumn("_version", lit(v))
            for v in versions[1:]
        ]
        if not delta_dfs:
            return snapshot_df
        changes_df = reduce(DataFrame.union, delta_dfs)
        latest_df = (
            changes_df.withColumn(
                "_newest", F.max("_version").over(Window.partitionBy(self.keys))
            )
            .where("_version = _newest")
            .drop("_version", "_newest")
        )
        return snapshot_df.join(changes_df, self.keys, "left_anti").unionByName(
            latest_df
        )

    def read_with_replaced(self) -> DataFrame:
        """Read the current rows plus those superseded since the last full snapshot."""
        return self._scan(list(self._since_full_copy(None).values()))

    def _since_full_copy(self, before: int | None) -> dict[int, str]:
        folders = self._folders_before(before)
        span = self._span(max(folders, default=0))
        return {
            version: path
            for version, path in folders.items()
            if self._span(version) == span
        }

    def _span(self, version: int) -> int:
        return version // self.FULL_COPY_EVERY
