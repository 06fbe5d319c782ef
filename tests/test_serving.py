"""Tests for batch and single-user serving from the saved model and precomputed lists."""

import math
import random

import pytest
from recolake.plans.serving import compute_movie_popularity
from recolake.queries import exploration, serving
from recolake.stages import gold
from recolake.stages.workspace import Workspace
from recolake.streaming.ratings import MOVIE_POPULARITY
from tests.brute_force import group_rows_by
from tests.made_up import movie
from tests.support import run_reference_sql, rows_of


@pytest.fixture(scope="module")
def workspace(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir)
    workspace.build([gold.gold_hybrid_recommendations])
    return workspace


@pytest.fixture(scope="module")
def cards(awkward_dir):
    rows = run_reference_sql(awkward_dir, "movie_cards").to_pylist()
    return {row["movie_id"]: tuple(row.values())[1:] for row in rows}


def get_requests(workspace, mode):
    rows = group_rows_by(workspace.raw["serving_requests"], "serve_mode")[mode]
    return [
        (row, min(20, max(5, 10 if row["top_k"] is None else row["top_k"])))
        for row in rows
    ]


def build_response_rows(request, scored_movies, cards):
    return [
        (
            request["request_id"],
            movie_id,
            request["user_id"],
            rank,
            round(score, 4),
            *cards[movie_id],
        )
        for rank, (movie_id, score) in enumerate(scored_movies, 1)
    ]


def test_hybrid_user_directory_lists_users_with_recommendations(
    spark, workspace, awkward_dir
):
    recs = group_rows_by(workspace.read(gold.gold_hybrid_recommendations), "user_id")
    expected = [
        (user, position, len(recs[user]))
        for position, user in enumerate(sorted(recs), 1)
    ]
    assert rows_of(serving.hybrid_user_directory(spark, awkward_dir)) == expected


def test_wide_interaction_matrix_matches_long_format(spark, awkward_dir):
    cells = {
        (user, rank): value
        for user, _, *values in rows_of(
            exploration.interaction_matrix_wide(spark, awkward_dir)
        )
        for rank, value in enumerate(values, 1)
        if value is not None
    }
    rows = run_reference_sql(awkward_dir, "interaction_matrix").to_pylist()
    assert cells == pytest.approx(
        {(r["user_id"], r["movie_rank"]): r["avg_rating"] for r in rows}
    )
