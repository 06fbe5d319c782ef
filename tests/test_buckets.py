"""Cleaned ratings are bucketed into few files, so per-user reads and merges open only a subset."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from recolake.limits import TASK_ROWS
from recolake.operators.frames import create_small_dataframe
from recolake.plans.ratings import RATING_SCHEMA
from recolake.session import session_settings
from recolake.sources.tables import Table
from recolake.stages import bronze
from recolake.stages.workspace import Workspace
from tests.made_up import movie
from tests.support import rows_of, write_tables

SHARED_ACCOUNT_ID = 0


@pytest.fixture
def workspace(spark, tmp_path):
    ratings = [(1 + n // 5, n % 997, 3.0, 50) for n in range(2000)]
    ratings += [(SHARED_ACCOUNT_ID, n, 3.0, 50) for n in range(1000)]
    catalog = [movie(n) for n in range(1000)]
    links = [(n, None, str(n)) for n in range(1000)]
    data_dir = write_tables(
        tmp_path, ratings=ratings, movies_metadata=catalog, links=links
    )
    return Workspace(spark, data_dir)


@pytest.fixture
def table(spark, workspace):
    with session_settings(spark, {TASK_ROWS.setting: 200}):
        workspace.build([bronze.bronze_ratings])
        yield workspace.lake["bronze_ratings"]


def read_users_by_file(table):
    files = Path(table.folders_in_use()[0].removeprefix("file:")).rglob("*.parquet")
    return {file: pq.read_table(file)["user_id"].to_pylist() for file in files}


def rating(spark, rating_value, rated_at):
    return create_small_dataframe(
        spark, [(1, 0, 0, rating_value, rated_at)], RATING_SCHEMA
    )


@pytest.mark.parametrize("adaptive", [True, False])
def test_file_count_is_independent_of_session_config(spark, workspace, adaptive):
    settings = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.shuffle.partitions": 200,
    }
    workspace.build([bronze.bronze_movies])
    with session_settings(spark, settings):
        workspace.build([bronze.bronze_ratings])
    assert len(read_users_by_file(workspace.lake["bronze_ratings"])) == 1


def test_skewed_user_is_written_by_multiple_tasks(table):
    for _ in ("as built", "as compacted"):
        users_per_file = read_users_by_file(table).values()
        assert (
            16 <= len(users_per_file) <= 24
            and sum(1 in users for users in users_per_file) == 1
        )
        assert max(users.count(SHARED_ACCOUNT_ID) for users in users_per_file) < 300
        table.compact()
