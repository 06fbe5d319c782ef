"""Tests that streaming queries recover from mid-batch failures and produce the same tables."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from recolake.plans.serving import compute_movie_popularity
from recolake.sources.lake import Lake
from recolake.sources.raw import RawTables
from recolake.sources.tables import Table
from recolake.stages import bronze
from recolake.stages.workspace import Workspace
from recolake.streaming import landed, monthly, ratings
from recolake.streaming.runs import replay_as_stream, watch
from tests.made_up import START
from tests.support import assert_same_rows, run_reference_sql, make_input_df, rows_of


@pytest.fixture
def workspace(spark, awkward_dir):
    return Workspace(spark, awkward_dir)


@pytest.fixture
def stream_of(spark, awkward_dir, tmp_path):
    """Return a function that streams an input table in two micro-batches, second half first."""

    def create_stream(name):
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        for index, batch in enumerate(
            [table[len(table) // 2 :], table[: len(table) // 2]]
        ):
            pq.write_table(batch, tmp_path / f"{index}.parquet")
        return watch(spark, str(tmp_path), name, files_per_batch=1)

    return create_stream


@contextmanager
def stop_after_first(method, folder=""):
    """Fail the stream right after a table write, before Spark commits the micro-batch."""
    original_method = getattr(Table, method)

    def write_then_fail(table, *args, **kwargs):
        original_method(table, *args, **kwargs)
        if table.location.uri.endswith(folder):
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, method, write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            yield


def test_summary_is_recomputed_when_ratings_are_overwritten(workspace):
    lake = workspace.branch(bronze.bronze_ratings).lake
    ratings.USER_PROFILES.refresh(lake)
    table = lake["bronze_ratings"]
    table.overwrite(table.draft(table.read().where("user_id = 3")))
    ratings.USER_PROFILES.refresh(lake)
    profiles = lake["live_user_profiles"].read().select("user_id", "rating_count")
    assert rows_of(profiles) == [(3, table.count())]


def test_monthly_totals_are_idempotent_on_batch_replay(spark, awkward_dir, stream_of):
    lake, stream = Lake(spark), stream_of("ratings")
    with stop_after_first("overwrite"):
        monthly.track_monthly_ratings(stream, lake).awaitTermination()
    monthly.track_monthly_ratings(stream, lake).awaitTermination()
    expected = run_reference_sql(awkward_dir, "stream_monthly_ratings")
    assert_same_rows(lake[monthly.MONTHLY_TABLE].read(), expected)


def test_running_stream_processes_new_files(spark, tmp_path):
    lake = Lake(spark)
    stream = watch(spark, str(tmp_path), "ratings", files_per_batch=10)
    query = monthly.track_monthly_ratings(stream, lake, every="100 milliseconds")
    try:
        for count in (1, 2):
            rating_df = make_input_df(spark, "ratings", [(1, 1, 4.0, 0)])
            rating_df.write.mode("append").parquet(str(tmp_path))
            query.processAllAvailable()
            assert rows_of(lake[monthly.MONTHLY_TABLE].read()) == [
                (1970, 1, count, 4.0)
            ]
    finally:
        query.stop()


def test_restart_ingests_only_new_files(spark):
    lake = Lake(spark)
    for file_ids in ([1, 2], [1, 2, 3]):
        files = [
            (n, "ratings.csv", START, "header\n1,2,3,4\n1,2,9,5\n") for n in file_ids
        ]
        lake.landing.land(make_input_df(spark, "csv_files", files))
        landed.ingest_landed_ratings(lake, files_per_batch=1).awaitTermination()
        summary_df = landed.summarize_loaded_files(landed.loaded_ratings(lake))
        assert rows_of(summary_df) == [(file_id, 2, 1, 5) for file_id in file_ids]


@pytest.mark.parametrize("files", [1, 8])
def test_replay_produces_requested_number_of_batches(spark, workspace, tmp_path, files):
    workspace.raw["ratings"].repartition(files).write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    lake = Lake(spark)
    stream = replay_as_stream(
        RawTables(spark, str(tmp_path)), "ratings", lake, batches=4
    )
    query = monthly.track_monthly_ratings(stream, lake)
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (
        len(batch_sizes) == 4 and sum(batch_sizes) == workspace.raw["ratings"].count()
    )
