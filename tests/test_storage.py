"""Tests for the shared storage directory and versioned tables."""

from types import SimpleNamespace

import pytest

from reelrank.execution import create_local_df
from reelrank.sources.filesystem import list_names
from reelrank.sources.storage import (
    materialize,
    removing_intermediates,
    scratch_folder,
    get_shared_root,
    write_table,
)
from reelrank.sources.versioned import AppendTable, KeyedTable, SnapshotTable
from tests.helpers import rows_of

SCHEMA = "key bigint, value bigint"


def test_intermediate_tables_are_written_to_shared_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_without_shared_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_list_names_preserves_special_characters_and_skips_hidden_files(
    spark, tmp_path
):
    assert list_names(spark, str(tmp_path)) == []
    for name in ("a,b", "{c} d%20", "_SUCCESS", ".hidden"):
        (tmp_path / name).touch()
    assert list_names(spark, f"{tmp_path}/") == ["a,b", "{c} d%20"]


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark, "scratch") as scratch_dir:
        write_table(spark.range(3), scratch_dir)
        assert list_names(spark, scratch_dir)
    assert not list_names(spark, scratch_dir)


def test_only_intermediates_created_inside_context_are_removed(spark):
    existing_df = materialize(spark.range(3), "earlier")
    dirs_before = list_names(spark, get_shared_root(spark))
    with removing_intermediates():
        assert materialize(existing_df, "inside").count() == 3
    assert (
        list_names(spark, get_shared_root(spark)) == dirs_before
        and existing_df.count() == 3
    )


def test_failed_commit_keeps_previous_version_current(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert rows_of(table.read()) == []
    table.commit(create_local_df(spark, [(1, 1)], SCHEMA), source="first")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.commit(spark.range(9).selectExpr("id AS key", "1 div (id - 8) AS value"))
    assert (rows_of(table.read()), table.notes()) == ([(1, 1)], {"source": "first"})
    table.commit(create_local_df(spark, [(2, 2)], SCHEMA))
    assert (rows_of(table.read()), rows_of(table.read(before=1))) == (
        [(2, 2)],
        [(1, 1)],
    )


def test_commit_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 1, 1):
        table.commit(create_local_df(spark, [(version, 0)], SCHEMA), version)
    assert rows_of(table.read()) == [(0, 0), (1, 0)]


def test_keyed_table_replaces_all_rows_per_key_across_full_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FULL_COPY_EVERY", 4)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    for version, keys in enumerate([[1, 2, 2], [2], [3, 2, 2], [], [1], [4]]):
        table.commit(create_local_df(spark, [(key, version) for key in keys], SCHEMA))
        expected.update({key: [(key, version)] * keys.count(key) for key in keys})
        assert rows_of(table.read()) == sorted(sum(expected.values(), []))
    assert rows_of(table.read_version(5)) == [(4, 5)]


def test_append_table_compacts_versions_and_prunes_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AppendTable, "COMPACT_EVERY", 2)
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition="key")
    expected = [(key, version) for key in (-1, 5) for version in range(1, 7)]
    for version in (1, 2, 3, 3, 4, 5, 6):
        table.commit(
            create_local_df(spark, [(-1, version), (5, version)], SCHEMA), version
        )
    assert rows_of(table.read()) == expected
    assert rows_of(table.read(before=3, parts={-1, 0})) == expected[:2]
    assert len(table.read(parts={5}).inputFiles()) == 3
