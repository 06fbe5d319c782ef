"""Tests for exact and approximate nearest neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

from recolake.limits import BLOCK_BYTES
from recolake.operators import matching
from recolake.operators.arrow import matrix_to_list_column, normalize_rows
from recolake.operators.blocks import hash_to_block
from recolake.operators.fusion import ID_DTYPE
from recolake.operators.scorers import NO_MATCH
from recolake.plans import neighbours
from recolake.queries import similarity
from recolake.session import session_settings
from recolake.settings import BlendSettings
from recolake.stages.gold import gold_neighbour_lists, gold_vector_index
from recolake.stages.workspace import Workspace
from tests.brute_force import group_rows_by
from tests.support import rows_of


def make_embeddings_df(spark, vectors):
    column = matrix_to_list_column(np.asarray(vectors, np.float32))
    table = pa.table(
        {"movie_id": np.arange(len(vectors)), "synopsis_embedding": column}
    )
    return spark.createDataFrame(table)


def compute_recall(neighbours_df, ids, vectors):
    """Validate the approximate neighbour lists and return their recall against exact search."""
    unit_vectors = normalize_rows(np.asarray(vectors, np.float32).astype(float))
    nonzero = unit_vectors.any(axis=1)
    index_by_id = {movie: index for index, movie in enumerate(np.asarray(ids)[nonzero])}
    cosines = unit_vectors[nonzero] @ unit_vectors[nonzero].T
    np.fill_diagonal(cosines, -np.inf)
    k, hits = min(20, len(index_by_id) - 1), 0
    for movie, rows in group_rows_by(
        neighbours_df.orderBy("neighbour_rank"), "movie_id"
    ).items():
        assert [row["neighbour_rank"] for row in rows] == list(range(1, len(rows) + 1))
        assert len({row["neighbour_id"] for row in rows}) == len(rows) <= 20
        assert rows == sorted(
            rows, key=lambda row: (-row["similarity"], row["neighbour_id"])
        )
        expected = cosines[
            index_by_id[movie], [index_by_id[row["neighbour_id"]] for row in rows]
        ]
        np.testing.assert_allclose(
            [row["similarity"] for row in rows], expected, atol=1e-9
        )
        hits += np.sum(expected >= np.sort(cosines[index_by_id[movie]])[-k] - 1e-5)
    return hits / (k * len(index_by_id))


def test_approximate_neighbours_on_unclustered_vectors_with_duplicates(spark, request):
    vectors = np.random.default_rng(0).normal(size=(900, 24))
    vectors[::3], vectors[[1, 5]] = vectors[0], 0
    embeddings = make_embeddings_df(spark, vectors)
    neighbours_df = neighbours.find_approximate_synopsis_neighbours(embeddings, 20)
    assert compute_recall(neighbours_df, range(900), vectors) >= 0.8

    expected = rows_of(neighbours_df)
    request.getfixturevalue("large_data_plans")
    actual = neighbours.find_approximate_synopsis_neighbours(
        embeddings.repartition(3), 20
    )
    assert rows_of(actual) == expected


def test_approximate_neighbours_in_tiny_catalogs(spark):
    def search(vectors):
        return neighbours.find_approximate_synopsis_neighbours(
            make_embeddings_df(spark, vectors), 20
        )

    assert search([[0, 0]]).isEmpty()
    assert search([[0, 0], [0, 1]]).isEmpty()
    small_catalog = [[1, 0], [0, 1], [-1, 0], [0, 0], [1, 1]]
    assert compute_recall(search(small_catalog), range(5), small_catalog) == 1


def test_neighbour_lists_support_approximate_search(spark, sample_dir):
    index = Workspace(spark, sample_dir).read(gold_vector_index)
    exact, approx = (
        {key: set(np.frombuffer(ids, ID_DTYPE)) for key, ids in lists.collect()}
        for lists in (
            neighbours.build_neighbour_lists(index, 50, recall)
            for recall in (None, 0.8)
        )
    )
    assert approx.keys() == exact.keys()
    synopsis_keys = exact.keys() - {
        row.list_key for row in neighbours.find_genre_neighbours(index, 1).collect()
    }
    assert (
        0.75
        < np.mean([len(approx[key] & exact[key]) / 50 for key in synopsis_keys])
        < 1
    )


@pytest.mark.parametrize("seen, seeds", [(20_000, 20), (1, 10**6), (1, 20)])
def test_blocks_fit_histories_and_neighbour_lists_without_overpartitioning(
    spark, seen, seeds
):
    byte_limit = 4_000_000
    lists = neighbours.NeighbourLists(None, None, length=1000)
    sources = transform(
        sequence(lit(1), lit(20)), lambda n: (20 * col("id") + n) % seeds
    )
    users_df = spark.range(4000).select(
        "id", sources.alias("sources"), array_repeat("id", seen).alias("seen")
    )
    with session_settings(spark, {BLOCK_BYTES.setting: byte_limit}):
        num_blocks = lists.blocks_for(users_df, "id", 4000, BlendSettings())
    num_lists = size(array_distinct(flatten(collect_list("sources"))))
    block_sizes = rows_of(
        users_df.groupBy(hash_to_block("id", num_blocks)).agg(
            count("*") * 8 * seen, num_lists * 16_000
        )
    )
    max_bytes = max(max(row[1:]) for row in block_sizes)
    assert max_bytes < 3 * byte_limit
    assert (
        max_bytes > byte_limit / 4
        or num_blocks <= spark.sparkContext.defaultParallelism
    )
    assert max(history_bytes for _, history_bytes, _ in block_sizes) <= byte_limit


def test_exact_neighbours_are_correct_after_multilevel_merge(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr(matching, "MERGE_FAN_IN", 2)
    vectors = np.random.default_rng(0).integers(-1, 2, size=(120, 3)).astype(float)
    cosines = (normalize_rows(vectors) @ normalize_rows(vectors).T).round(9)
    movies = np.flatnonzero(vectors.any(axis=1)).tolist()
    expected = [
        (movie, rank, neighbour, cosines[movie, neighbour])
        for movie in movies
        for rank, neighbour in enumerate(
            sorted(movies, key=lambda m: (-cosines[movie, m], m))[:7], 1
        )
    ]
    assert (
        rows_of(neighbours.synopsis_neighbours(make_embeddings_df(spark, vectors), 7))
        == expected
    )


@given(
    st.lists(
        st.sampled_from([NO_MATCH, -2.5, 0.0, 0.3, 0.3 + 1e-12, 0.3 + 2e-9, 7.0]),
        min_size=1,
    ),
    st.integers(1, 12),
)
def test_top_k_columns_breaks_ties_by_index(scores, limit):
    columns, _, match_counts = matching.top_k_columns(np.array([scores]), limit)
    valid_indices = [index for index, score in enumerate(scores) if score != NO_MATCH]
    expected = sorted(
        valid_indices, key=lambda index: (-round(scores[index], 9), index)
    )[:limit]
    assert columns[0, : match_counts[0]].tolist() == expected


@pytest.mark.parametrize("limit", [1, 20, 2500])
def test_pruning_long_rows_preserves_top_k(limit):
    rng = np.random.default_rng(0)
    width = (
        matching.LONG_ROW_THRESHOLD + matching.LONG_ROW_THRESHOLD_PER_MATCH * limit + 1
    )
    rows = np.array(
        [
            rng.normal(size=width),
            np.linspace(0, 1, width),
            rng.integers(0, 3, width) + rng.normal(size=width) * 1e-12,
            np.where(rng.random(width) < 0.0005, 1.0, NO_MATCH),
            np.full(width, NO_MATCH),
        ]
    )
    search = matching.SearchSpec(
        lambda corpus: lambda queries: rows.copy(), limit, "id", row_bytes=0
    )
    results = search.run(
        pa.table({"id": range(len(rows))}), pa.table({"id": range(width)})
    )
    for scores, matches in zip(rows.round(9), results, strict=True):
        top_indices = np.argsort(-scores, kind="stable")[:limit]
        assert (
            matches.ids.tolist()
            == top_indices[scores[top_indices] != NO_MATCH].tolist()
        )


@pytest.mark.parametrize("score", [np.nan, 1e30])
def test_top_k_columns_rejects_nan_and_out_of_range_scores(score):
    with pytest.raises(ValueError):
        matching.top_k_columns(np.array([[0.0, score]]), 1)
