"""Tests for disk usage and cleanup of shuffle, scratch and table files."""

import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from recolake.plans import als, audience, evaluation, hybrid, neighbours, serving
from recolake.queries.hybrid import collab_candidates
from recolake.queries.lake import lake_metrics
from recolake.queries.similarity import synopsis_neighbours
from recolake.session import SHUFFLE_CLEANUP_SETTING, brief_shuffles, session_settings
from recolake.sources.files import resolve_task_path
from recolake.sources.lake import Lake
from recolake.sources.scratch import get_scratch_folder
from recolake.stages import bronze, gold, silver, whole_lake
from recolake.stages.workspace import Workspace, stage
from tests.support import rows_of


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file for folder in local_dirs for file in Path(folder).glob("*/shuffle_*.data")
    }


def find_leaked_shuffle_files(spark, files_before):
    """Return new shuffle files that remain after waiting up to 10 seconds for Spark's cleanup."""
    deadline = time.monotonic() + 10
    while (
        files := list_shuffle_files(spark) - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return files


def list_scratch_files(spark):
    return set(Path(resolve_task_path(get_scratch_folder(spark).uri)[1]).rglob("*"))


def get_shuffled_columns(df):
    """Return the set of column names for each shuffle in the DataFrame's physical plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def get_compression_codecs(df):
    footers = [pq.read_metadata(resolve_task_path(uri)[1]) for uri in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_stage_cleans_up_shuffle_files(spark, empty_dir):
    shuffled_df = spark.range(1000).repartition(3)

    @stage()
    def silver_numbers(table):
        return table.draft(shuffled_df)

    before = list_shuffle_files(spark)
    stored_df = Workspace(spark, empty_dir, Lake(spark)).read(silver_numbers)
    assert not find_leaked_shuffle_files(spark, before)
    assert stored_df.count() == 1000


def test_overlapping_jobs_restore_shuffle_cleanup_setting(spark):
    first = brief_shuffles(spark)
    second = brief_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


@pytest.mark.parametrize("table", [bronze.bronze_movies, bronze.bronze_ratings])
def test_tables_use_zstd_compression(spark, awkward_dir, table):
    assert get_compression_codecs(Workspace(spark, awkward_dir).read(table)) == {"ZSTD"}


def test_coverage_does_not_shuffle_score_columns(spark, awkward_dir, no_broadcasts):
    input_dfs = Workspace(spark, awkward_dir).read_all(
        silver.silver_rating_split,
        gold.gold_hybrid_recommendations,
        gold.gold_hybrid_lists,
    )
    shuffled_columns = set().union(
        *get_shuffled_columns(evaluation.candidate_coverage(*input_dfs))
    )
    assert "rec_rank" in shuffled_columns and not shuffled_columns & set(
        hybrid.SCORE_COLUMNS
    )


def test_training_stores_ratings_only_in_blocks(spark, awkward_dir, request):
    input_dfs = Workspace(spark, awkward_dir).read_all(
        silver.silver_rating_split, gold.gold_user_means
    )
    request.getfixturevalue("large_data_plans")
    before = list_scratch_files(spark)
    als.TrainingSet(*input_dfs)
    new_files = list_scratch_files(spark) - before
    schemas = [pq.read_schema(file) for file in new_files if file.suffix == ".parquet"]
    assert {"user", "movie"} <= {file.name for file in new_files}
    assert not any("rating_norm" in schema.names for schema in schemas)


def test_large_seed_filter_does_not_shuffle_vectors(
    spark, awkward_dir, request, monkeypatch
):
    index_df = Workspace(spark, awkward_dir).read(gold.gold_vector_index)
    seeds_df = index_df.select("movie_id").where("movie_id % 3 = 0")
    shuffled_columns = set()
    write_scratch = neighbours.write_scratch

    def spy_write_scratch(df):
        shuffled_columns.update(*get_shuffled_columns(df))
        return write_scratch(df)

    request.getfixturevalue("large_data_plans")
    monkeypatch.setattr(neighbours, "write_scratch", spy_write_scratch)
    neighbours.build_neighbour_lists(index_df, 5, seeds=seeds_df)
    assert (
        "movie_id" in shuffled_columns and "synopsis_embedding" not in shuffled_columns
    )


def test_serving_materializes_only_requested_ranks(spark, large_data_plans):
    lists_df = spark.range(60).selectExpr(
        "id DIV 20 AS user_id",
        "id AS movie_id",
        "id % 20 + 1 AS rec_rank",
        "1 / 3 AS hybrid_score",
    )
    requests_df = spark.createDataFrame(
        [(1, "hybrid", 0, 5), (2, "hybrid", 0, 7), (3, "hybrid", None, 20)],
        "request_id bigint, serve_mode string, user_id bigint, top_k int",
    )
    before = list_scratch_files(spark)
    assert rows_of(serving.serve_from_stored_lists(requests_df, lists_df)) == [
        (request, n, 0, n + 1, 0.3333)
        for request, top_k in [(1, 5), (2, 7)]
        for n in range(top_k)
    ]
    tables = [
        pq.read_table(f)
        for f in list_scratch_files(spark) - before
        if f.suffix == ".parquet"
    ]
    assert sum(len(table) for table in tables if "rec_rank" in table.column_names) == 7


def test_lake_evaluation_persists_only_metrics(spark, awkward_dir, monkeypatch):
    Workspace(spark, awkward_dir).build(whole_lake.PRODUCT_STAGES)
    cleanup_flags = []
    write_parquet = DataFrameWriter.parquet

    def spy_write_parquet(writer, path):
        cleanup_flags.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    before = list_scratch_files(spark)
    assert lake_metrics(spark, awkward_dir).count()
    new_files = [
        f for f in list_scratch_files(spark) - before if f.suffix == ".parquet"
    ]
    assert sum(pq.read_metadata(f).num_rows for f in new_files) == len(
        whole_lake.EVALUATION_STAGES
    )
    assert set(cleanup_flags) == {"true"}


def test_candidates_shuffle_histories_and_factors_once(
    spark, awkward_dir, no_broadcasts
):
    shuffles = get_shuffled_columns(collab_candidates(spark, awkward_dir))
    assert [
        sum(name in columns for columns in shuffles) for name in ("seen", "vector")
    ] == [1, 1]


def test_user_scoring_inputs_do_not_leak_shuffle_files(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir)
    split_df = workspace.read(silver.silver_rating_split)
    neighbour_lists = gold.refresh_and_load_neighbours(workspace)
    before = list_shuffle_files(spark)
    users = audience.build_user_scoring_inputs(
        split_df, workspace.settings.blend, neighbours=neighbour_lists
    )
    assert users.rows and not find_leaked_shuffle_files(spark, before)
