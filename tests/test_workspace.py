"""Tests that stages run in dependency order, resume after a failure and are rebuilt when stale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from recolake.errors import InvalidSettingsError, MissingTableError
from recolake.session import session_settings
from recolake.settings import SETTINGS_CONFIG_KEY, AlsSettings, Settings
from recolake.sources.files import Location
from recolake.sources.lake import Lake
from recolake.sources.scratch import write_scratch
from recolake.stages.whole_lake import PRODUCT_STAGES, STAGES
from recolake.stages.workspace import Workspace, stage
from tests.support import rows_of, write_tables

FAILING = set()


@stage("ratings")
def demo_copy(table, ratings):
    return table.draft(ratings)


@stage(demo_copy, uses=["neighbours"])
def demo_marked(table, ratings, neighbours):
    staged_write = table.draft(ratings.withColumn("mark", lit(neighbours)))
    if "demo_marked" in FAILING:
        raise OSError("stopped after writing, before the commit")
    return staged_write


@stage(demo_marked)
def demo_total(table, marked):
    return table.draft(marked.agg(F.sum("mark").alias("total")))


@stage(demo_copy)
def demo_aside(table, ratings):
    return table.draft(ratings.select("user_id"))


@pytest.fixture
def data_dir(tmp_path):
    FAILING.clear()
    return write_tables(tmp_path / "inputs", ratings=[(1, 1, 4.0, 0)])


def test_failure_blocks_only_downstream_stages_and_next_run_resumes(spark, data_dir):
    workspace = Workspace(spark, data_dir)
    FAILING.add("demo_marked")
    with pytest.raises(OSError):
        workspace.build([demo_total, demo_aside])
    assert (
        workspace.lake["demo_marked"].latest()
        is workspace.lake["demo_total"].latest()
        is None
    )

    FAILING.clear()
    restarted_workspace = Workspace(spark, data_dir)
    assert restarted_workspace.build([demo_total, demo_aside]) == [
        "demo_marked",
        "demo_total",
    ]
    assert restarted_workspace.build([demo_total, demo_aside]) == []


def test_changed_settings_and_inputs_invalidate_downstream_stages(spark, data_dir):
    assert rows_of(Workspace(spark, data_dir).read(demo_total)) == [(1000,)]
    workspace = Workspace(spark, data_dir, settings=Settings(neighbours=5))
    assert workspace.build([demo_total]) == ["demo_marked", "demo_total"]
    assert workspace.build([demo_total], redo=[demo_copy]) == ["demo_copy"]

    workspace.land_inputs()
    write_tables(data_dir, ratings=[(1, 1, 4.0, 0), (2, 1, 4.0, 0)])
    assert rows_of(workspace.read(demo_total)) == [(10,)]


def test_stages_in_one_run_read_same_table_version(spark, data_dir):
    workspace = Workspace(spark, data_dir)
    workspace.build([demo_copy])

    @stage(demo_copy)
    def demo_earlier(table, ratings):
        # Simulate a concurrent streaming write during the run.
        upstream_table = workspace.lake["demo_copy"]
        upstream_table.add(upstream_table.draft(ratings), revision="one more row")
        return table.draft(ratings)

    @stage(demo_earlier, demo_copy)
    def demo_later(table, _, ratings):
        return table.draft(ratings)

    assert workspace.read(demo_later).count() == 1
    assert workspace.read(demo_later).count() == 2


def test_new_file_in_input_dir_triggers_rebuild(spark, data_dir, tmp_path):
    ratings = Workspace(spark, data_dir).raw["ratings"]
    workspace = Workspace(spark, str(tmp_path / "folders"))
    for expected in (1, 2):
        ratings.write.mode("append").parquet(str(tmp_path / "folders/ratings.parquet"))
        assert workspace.read(demo_copy).count() == expected
    assert workspace.build([demo_copy]) == []


def test_missing_input_raises_unless_previously_landed(
    spark, data_dir, tmp_path, caplog
):
    lake = Lake(spark)
    workspace_without_inputs = Workspace(spark, str(tmp_path / "nothing"), lake)
    with pytest.raises(MissingTableError, match="ratings.parquet"):
        workspace_without_inputs.build([demo_copy])
    Workspace(spark, data_dir, lake).land_inputs()
    assert workspace_without_inputs.read(demo_copy).count() == 1
    assert "The input ratings is missing" in caplog.text


def test_settings_are_loaded_from_session_config(spark):
    with session_settings(
        spark, {SETTINGS_CONFIG_KEY: '{"als": {"rank": 8}, "neighbours": 3}'}
    ):
        assert Settings.of(spark) == Settings(als=AlsSettings(rank=8), neighbours=3)
    with session_settings(spark, {SETTINGS_CONFIG_KEY: '{"rnak": 8}'}), pytest.raises(
        InvalidSettingsError
    ):
        Settings.of(spark)
    assert Settings.of(spark) == Settings()


def test_scratch_files_are_deleted_after_stage_commits(spark, data_dir):
    scratch_outputs = []

    @stage("ratings")
    def demo_detour(table, ratings):
        scratch_outputs.append(write_scratch(ratings))
        return table.draft(scratch_outputs[0].frame)

    workspace = Workspace(spark, data_dir)
    assert rows_of(workspace.read(demo_detour)) == rows_of(workspace.raw["ratings"])
    assert not Location(spark, scratch_outputs[0].uri).exists()
