"""Tests that builds do not duplicate their largest datasets or accumulate intermediate files."""

import math
import shutil
import threading

import numpy as np
import pytest

from recolake.operators import fusion, matching
from recolake.plans import hybrid, neighbours
from recolake.plans.als import FactorModel
from recolake.session import session_settings
from recolake.sources.files import tasks_can_open
from recolake.sources.lake import Lake
from recolake.stages import gold, silver
from recolake.stages.workspace import Workspace, stage
from tests.support import rows_of
from tests.test_disk_use import list_scratch_files, get_shuffled_columns

TABLE = "gold_neighbour_lists"


def make_neighbour_lists(spark, num_ids, lengths):
    """Generate random ranked lists of 64-bit IDs.

    Return the lists keyed by source, the same lists as a DataFrame packed for fusion,
    and a three-partition DataFrame of all IDs.
    """
    rng = np.random.default_rng(0)
    ids = rng.integers(-(2**63), 2**63, num_ids)
    rankings = {
        n: rng.permutation(ids)[:length].tolist() for n, length in enumerate(lengths)
    }
    lists_df = spark.createDataFrame(
        rankings.items(), "list_key string, ids array<bigint>"
    )
    ids_df = spark.createDataFrame(ids.tolist(), "bigint").repartition(3)
    return rankings, lists_df.withColumn("ids", fusion.packed_ids("ids")), ids_df


def fuse_single_source_lists(lists_df, num_sources):
    """Run fusion with one source per owner and return the ranked IDs for each source."""
    sources_df = lists_df.sparkSession.range(num_sources)
    routes_df = sources_df.selectExpr(
        "id AS source", "string(id) AS list_key", "1D AS weight"
    )
    owners_df = sources_df.selectExpr("id", "array(id) AS sources", "array(id) AS seen")
    fused_df = fusion.OwnerBlocks(owners_df, "id", routes_df, lists_df, 2).best_fused(
        1000
    )
    ids_by_source = {source: [] for source in range(num_sources)}
    for owner, _, id_ in sorted(fused_df.select("owner", "rank", "id").collect()):
        ids_by_source[owner].append(id_)
    return ids_by_source


def test_blend_avoids_copying_lists_and_shuffles_users_once(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir)
    split_df, factors_df = workspace.read_all(
        silver.silver_rating_split, gold.gold_als_model
    )
    neighbour_lists = gold.refresh_and_load_neighbours(workspace)
    before = list_scratch_files(spark)
    blended_df = hybrid.blend(
        split_df, FactorModel(factors_df), neighbour_lists, workspace.settings.blend
    )
    assert not [
        path
        for path in list_scratch_files(spark) - before
        if path.name.startswith("lists")
    ]
    assert sorted(
        "seen" in columns for columns in get_shuffled_columns(blended_df)
    ) == [False, True]
    assert rows_of(blended_df) == rows_of(workspace.read(gold.gold_hybrid_lists))


@pytest.mark.parametrize("members", [1, 256, 257, 3000])
def test_stored_lists_are_bit_packed_and_readable_after_lake_move(
    spark, tmp_path, members
):
    rankings, lists_df, ids_df = make_neighbour_lists(
        spark, members, [1000, 0, 1, 7, 8, 9]
    )
    table = Lake(spark, str(tmp_path / "first"))[TABLE]
    table.overwrite(fusion.stage_ranked_lists(table, lists_df, ids_df))
    moved_path = shutil.move(tmp_path / "first", tmp_path / "100% moved")
    stored_df = Lake(spark, str(moved_path)).branch(TABLE)[TABLE].read()
    assert fuse_single_source_lists(stored_df, len(rankings)) == rankings
    for size, length in stored_df.select("size", "length").collect():
        assert size <= (members - 1).bit_length() * math.ceil(length / 8)


def test_staging_ranked_lists_rejects_unknown_ids(spark):
    _, lists_df, ids_df = make_neighbour_lists(spark, 10, [10])
    with pytest.raises(Exception, match="not among the members"):
        fusion.stage_ranked_lists(Lake(spark)[TABLE], lists_df, ids_df.limit(9))


def test_lists_can_be_stored_on_hadoop_only_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.footprint.link./lake"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    rankings, lists_df, ids_df = make_neighbour_lists(spark, 50, [20, 30])
    table = Lake(spark, "viewfs://footprint/lake")[TABLE]
    assert not tasks_can_open(table.location.uri)
    table.overwrite(fusion.stage_ranked_lists(table, lists_df, ids_df))
    assert fuse_single_source_lists(table.read(), len(rankings)) == rankings


def test_stored_vectors_are_searched_in_place(
    spark, awkward_dir, either_plan, monkeypatch
):
    index_df = Workspace(spark, awkward_dir).read(gold.gold_vector_index)
    assert 0 < neighbours.select_nonzero_vectors(index_df).count() < index_df.count()
    copies, store_corpus = [], matching.store_corpus

    def spy_store_corpus(corpus_df, search):
        copies.append(corpus_df)
        return store_corpus(corpus_df, search)

    monkeypatch.setattr(matching, "store_corpus", spy_store_corpus)
    in_place_rows = rows_of(neighbours.synopsis_neighbours(index_df, 5))
    assert not copies
    assert in_place_rows == rows_of(
        neighbours.synopsis_neighbours(index_df.repartition(2), 5)
    )
    assert len(copies) == 1


def test_neighbour_search_respects_filter_on_stored_vectors(spark, awkward_dir):
    index_df = Workspace(spark, awkward_dir).read(gold.gold_vector_index)
    neighbours_df = neighbours.synopsis_neighbours(
        index_df.where("movie_id % 2 = 0"), 5
    )
    assert {row.neighbour_id % 2 for row in neighbours_df.collect()} == {0}


@pytest.mark.parametrize("limit, overlap", [(0, False), (2**40, True)])
def test_stages_run_sequentially_on_large_inputs(spark, awkward_dir, limit, overlap):
    second_started = threading.Event()
    observed_overlap = []

    @stage("links")
    def silver_first(table, links):
        observed_overlap.append(second_started.wait(60 if overlap else 3))
        return table.draft(links)

    @stage("links")
    def silver_second(table, links):
        second_started.set()
        return table.draft(links)

    with session_settings(spark, {"spark.recolake.overlapBytes": limit}):
        built = Workspace(spark, awkward_dir, Lake(spark)).build(
            [silver_first, silver_second]
        )
    assert built == ["silver_first", "silver_second"]
    assert observed_overlap == [overlap]
