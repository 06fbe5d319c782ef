"""Tests that table writes are atomic and scratch files are written to shared storage."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import raise_error

from recolake.errors import (
    InvalidSettingsError,
    MissingTableError,
    ConcurrentWriteError,
)
from recolake.operators.frames import create_small_dataframe
from recolake.sources import scratch, tables
from recolake.sources.files import Location
from recolake.sources.lake import Lake
from recolake.sources.tables import Table
from tests.support import rows_of

SCHEMA = "key bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(Location.of(spark, tmp_path / "a table"), key=["key"])


def draft(table, rows):
    return table.draft(create_small_dataframe(table.spark, rows, SCHEMA))


def test_missing_table_raises_on_read_but_not_on_read_or_empty(table):
    with pytest.raises(MissingTableError):
        table.read()
    assert table.read_or_empty(SCHEMA).isEmpty()


def test_corrupt_table_is_not_treated_as_empty(table, tmp_path):
    table.overwrite(draft(table, [(1, "a")]))
    shutil.copytree(tmp_path / "a table/_versions", tmp_path / "damaged/_versions")
    with pytest.raises(AnalysisException):
        Table(Location.of(table.spark, tmp_path / "damaged")).read_or_empty(SCHEMA)


def test_readers_see_only_committed_writes(table):
    table.overwrite(draft(table, [(1, "old")]))
    snapshot_df = table.read()
    staged_write = draft(table, [(2, "new")])
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            table.draft(snapshot_df.withColumn("value", raise_error("stop") + 1))
        )
    assert rows_of(table.read()) == [(1, "old")]
    table.overwrite(staged_write)
    assert rows_of(table.read()) == [(2, "new")]
    assert rows_of(snapshot_df) == [(1, "old")]


@pytest.mark.parametrize("first_rows", [3, 200])
def test_upserts_replace_by_key_and_are_compacted(table, monkeypatch, first_rows):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    expected = dict.fromkeys(range(first_rows), "first")
    table.overwrite(draft(table, expected.items()))
    for step in range(4):
        updates = {1: f"step {step}", -step: "added"}
        assert len(table.add(draft(table, updates.items())).folders) <= 3
        expected |= updates
    assert rows_of(table.read()) == sorted(expected.items())
    assert table.count() == len(expected)
    keys_df = create_small_dataframe(table.spark, [(1,), (2,), (999,)], "key bigint")
    assert rows_of(table.read_keys(keys_df)) == [(1, "step 3"), (2, "first")]
    assert table.read_added(1, 5, SCHEMA).count() == 8
    assert table.read_added(0, 5, SCHEMA) is None


@pytest.mark.parametrize("change", ["add", "overwrite"])
def test_write_based_on_stale_version_is_rejected(table, change):
    base_version = table.overwrite(draft(table, [(1, "old")]))
    table.add(draft(table, [(1, "newest")]), base_version)
    with pytest.raises(ConcurrentWriteError):
        getattr(table, change)(draft(table, [(1, "stale")]), base_version)
    assert rows_of(table.read()) == [(1, "newest")]


def test_copied_table_reads_its_own_files(table, tmp_path):
    table.overwrite(draft(table, [(1, "a")]))
    shutil.copytree(tmp_path / "a table", tmp_path / "copy")
    table_copy = Table(Location.of(table.spark, tmp_path / "copy"))
    assert rows_of(table_copy.read()) == [(1, "a")]
    assert all(
        folder.startswith(table_copy.location.uri)
        for folder in table_copy.folders_in_use()
    )


def test_branch_writes_do_not_modify_source_table(spark):
    lake = Lake(spark)
    lake["gold_notes"].overwrite(draft(lake["gold_notes"], [(1, "a")]))
    branch_table = lake.branch("gold_notes")["gold_notes"]
    branch_table.add(draft(branch_table, [(1, "b")]))
    assert rows_of(branch_table.read()) == [(1, "a"), (1, "b")]
    assert rows_of(lake["gold_notes"].read()) == [(1, "a")]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location.of(spark, tmp_path / "record")
    location.create_text("first")
    with pytest.raises(FileExistsError):
        location.create_text("second")
    assert location.read_text() == "first"


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_brief_scratch_deletes_only_files_written_in_its_scope(spark):
    unscoped = scratch.write_scratch(spark.range(3))
    with scratch.brief_scratch(spark):
        scoped = scratch.write_scratch(spark.range(3))
    assert [Location(spark, output.uri).exists() for output in (unscoped, scoped)] == [
        True,
        False,
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettingsError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
