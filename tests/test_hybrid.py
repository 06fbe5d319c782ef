"""Tests for candidates, hybrid lists and evaluation against brute force on the saved model."""

from functools import cache

import pytest

from recolake.errors import NoActiveUsersError
from recolake.plans import hybrid
from recolake.plans.evaluation import (
    candidate_coverage,
    grade,
    compute_sampled_ranking_metrics,
)
from recolake.plans.neighbours import NeighbourLists, build_neighbour_lists
from recolake.queries import evaluation
from recolake.queries import hybrid as hybrid_queries
from recolake.settings import BlendSettings
from recolake.sources.scratch import materialize
from recolake.stages import gold
from recolake.stages.workspace import Workspace
from tests import brute_force
from tests.brute_force import group_rows_by, group_movies_by_user
from tests.support import run_reference_sql, rows_of

# Small enough that every limit affects the result and content-only candidates can reach the top k.
SMALL_BLEND_SETTINGS = BlendSettings(
    list_length=8, collab_limit=6, collab_weight=0.5, seed_limit=3
)
SMALL_NEIGHBOUR_COUNT = 9


@cache
def all_candidates(spark, data_dir, settings=BlendSettings(), neighbours=1000):
    """Return each active user's ranked candidates before top-k truncation."""
    factors = brute_force.Factors(Workspace(spark, data_dir).read(gold.gold_als_model))
    seen = group_movies_by_user(run_reference_sql(data_dir, "seen_movies"))
    seeds = group_rows_by(
        run_reference_sql(data_dir, "seed_movies").sort_by("seed_rank"), "user_id"
    )

    def load_neighbours(query_name):
        ranked = group_rows_by(
            run_reference_sql(data_dir, query_name).sort_by("neighbour_rank"),
            "movie_id",
        )
        return {
            m: [row["neighbour_id"] for row in rows[:neighbours]]
            for m, rows in ranked.items()
        }

    weighted_lists = [
        (0.7, load_neighbours("synopsis_neighbours")),
        (0.3, load_neighbours("genre_neighbours")),
    ]
    blended = {}
    for user in sorted(seen):
        candidates = factors.candidates(user, seen[user], settings.collab_limit)
        user_seeds = [row["movie_id"] for row in seeds[user][: settings.seed_limit]]
        content_scores = brute_force.compute_content_scores(
            user_seeds, seen[user], weighted_lists
        )
        collab_scores = {movie: score for movie, _, score in candidates}
        blended[user] = brute_force.blend(
            collab_scores, content_scores, settings.collab_weight
        )
    return blended


def cut(candidates, top_k):
    return sorted(
        (user, movie, rank, *(pytest.approx(score, abs=1e-7) for score in scores))
        for user, ranked in candidates.items()
        for rank, (movie, *scores) in enumerate(ranked[:top_k], 1)
    )


def expected_coverage(data_dir, candidates, top_k):
    test_rows = group_rows_by(
        run_reference_sql(data_dir, "chronological_split"), "split_name"
    )["test"]
    targets = [
        r for r in test_rows if r["rating"] >= 3 and candidates.get(r["user_id"])
    ]
    candidate_hits = [
        (rank, collab, content)
        for target in targets
        for rank, (movie, collab, content, _) in enumerate(
            candidates[target["user_id"]], 1
        )
        if movie == target["movie_id"]
    ]
    top_k_hits = [hit for hit in candidate_hits if hit[0] <= top_k]
    return {
        "total_test_items": len(targets),
        "unique_test_users": len({target["user_id"] for target in targets}),
        "candidate_coverage": len(candidate_hits) / len(targets),
        "any_hybrid_coverage": len(top_k_hits) / len(targets),
        "collab_only_coverage": sum(hit[1] > 0 for hit in top_k_hits) / len(targets),
        "content_only_coverage": sum(hit[2] > 0 for hit in top_k_hits) / len(targets),
        "top_k_coverage": len(top_k_hits) / len(targets),
        "avg_rank_in_top_k": sum(hit[0] for hit in top_k_hits) / len(top_k_hits),
    }


def expected_metrics(data_dir, pool, recommendations, hits_need_score=False):
    scores = {
        user: {row["movie_id"]: row["hybrid_score"] for row in user_rows}
        for user, user_rows in group_rows_by(recommendations, "user_id").items()
    }
    positives = group_movies_by_user(run_reference_sql(data_dir, "liked_test_movies"))
    pools = group_movies_by_user(pool)
    assert (
        positives.keys() - pools.keys()
    ), "some user should be too heavy to get a pool"
    return pytest.approx(
        brute_force.compute_sampled_metrics(positives, pools, scores, hits_need_score)
    )


def test_low_errors_and_high_hit_rates_get_good_grades():
    expected_grades = ["excellent", "good", "fair", "poor"]
    assert [grade("rmse", value) for value in (0.7, 0.9, 1.1, 1.3)] == expected_grades
    assert [
        grade("hit_at_20", value) for value in (0.35, 0.25, 0.15, 0.05)
    ] == expected_grades
    assert grade("rmse", None) is grade("mae", 0.5) is None


def test_raises_when_no_active_users(spark, empty_dir):
    with pytest.raises(NoActiveUsersError):
        hybrid_queries.gold_hybrid_recommendations(spark, empty_dir)
