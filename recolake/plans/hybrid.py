"""Generate and blend collaborative and content-based candidates for every active user.

Each source yields thousands of candidates per user, but only twenty are kept. Candidates are
therefore generated, normalized and blended within each block of users, and exploded into rows only
after top-k selection.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recolake.errors import NoActiveUsersError
from recolake.operators.arrow import lists
from recolake.operators.blocks import (
    MAX_PARTITIONS,
    estimate_num_blocks,
    flat_map_batches,
)
from recolake.operators.frames import explode_with_rank
from recolake.operators.fusion import ListBlock
from recolake.operators.matching import MATCH_BYTES
from recolake.operators.scored import (
    ScoredIds,
    top_k_indices,
    find_sorted_indices,
    normalize_scores,
)
from recolake.plans.audience import build_user_scoring_inputs
from recolake.plans.neighbours import NeighbourLists
from recolake.plans.predictors import Predictor
from recolake.settings import BlendSettings
from recolake.sources.scratch import materialize, get_scratch_folder

SCORE_COLUMNS = ("collab_score", "content_score", "hybrid_score")
LIMIT_COLUMNS = ("collab_limit", "seed_limit")

_CANDIDATE_SCHEMA = (
    "user_id bigint, candidate_rank int, movie_id bigint, "
    "predicted_rating double, collab_score double"
)
_BLENDED_SCHEMA = (
    "user_id bigint, collab_limit int, seed_limit int, liked_candidates bigint, "
    "movie_id array<bigint>, "
    "collab_score array<double>, content_score array<double>, hybrid_score array<double>"
)


class CollabCandidates(NamedTuple):
    """A user's collaborative candidates, in descending score order."""

    ids: np.ndarray
    # `lifts` is the predicted rating minus the user's mean; `scores` normalizes it for blending.
    lifts: np.ndarray
    scores: np.ndarray


def generate_collab_candidates(
    split: DataFrame, predictor: Predictor, settings: BlendSettings
) -> DataFrame:
    """Return each active user's top unseen movies by predicted rating, with scores in [0, 1]."""
    users = build_user_scoring_inputs(split, settings, predictor=predictor)
    depth = settings.collab_depth
    num_partitions = min(
        estimate_num_blocks(split.sparkSession, users.rows, depth * MATCH_BYTES),
        MAX_PARTITIONS,
    )
    # Repartition first so the factor join and the ranking run in the same task.
    partitioned_users = users.frame.drop("liked").repartition(num_partitions, "user_id")
    queries, get_matches = predictor.ranking(partitioned_users, depth)

    def generate_candidates(block: pa.Table) -> Iterator[tuple]:
        user_columns = (block[name].to_pylist() for name in ("user_id", "user_mean"))
        for user_id, mean, ranked, seen in zip(
            *user_columns, get_matches(block), lists(block["seen"])
        ):
            ids, lifts, scores = _select_collab_candidates(ranked, seen, settings)
            yield user_id, np.arange(
                1, len(ids) + 1, dtype=np.int32
            ), ids, lifts + mean, scores

    return flat_map_batches(queries, generate_candidates, _CANDIDATE_SCHEMA)


def content_recommendations(
    split: DataFrame, neighbours: NeighbourLists, settings: BlendSettings
) -> DataFrame:
    """Return each active user's top unseen movies by fusing their seed movies' neighbour lists."""
    users = build_user_scoring_inputs(split, settings, neighbours=neighbours)
    blocks = neighbours.for_owners(
        users.frame.drop("liked"), "user_id", users.rows, settings
    )
    return blocks.best_fused(settings.list_length).select(
        col("owner").alias("user_id"),
        col("rank").alias("rec_rank"),
        col("id").alias("movie_id"),
        col("score").alias("raw_score"),
        col("scaled").alias("content_score"),
        col("candidates").alias("candidate_count"),
    )


def blend(
    split: DataFrame,
    predictor: Predictor,
    neighbours: NeighbourLists,
    settings: BlendSettings,
    collab_limits: Sequence[int] = (),
    seed_limits: Sequence[int] = (),
) -> DataFrame:
    """Return one row per active user with hybrid results as arrays for `explode_recommendations`.

    `liked_candidates` counts the user's liked test movies in the full candidate set, which is
    discarded after top-k selection. With multiple limits, each combination gets its own rows, all
    computed in a single pass.
    """
    collab_limits = collab_limits or [settings.collab_limit]
    seed_limits = seed_limits or [settings.seed_limit]
    variants = [replace(settings, collab_limit=limit) for limit in collab_limits]
    max_settings = replace(
        settings, collab_limit=max(collab_limits), seed_limit=max(seed_limits)
    )
    # Once the factor join is materialized, the input user rows and its shuffle are not needed.
    with get_scratch_folder(split.sparkSession).short_lived() as folder:
        users = build_user_scoring_inputs(
            split, max_settings, predictor, neighbours, folder / "users"
        )
        if not users.rows:
            raise NoActiveUsersError(
                "No user has enough ratings to be given a hybrid list."
            )
        queries, get_matches = predictor.ranking(users.frame, max_settings.collab_depth)
        queries = materialize(queries)

    def blend_block(block: pa.Table, neighbour_block: ListBlock) -> Iterator[tuple]:
        movie_lists = (lists(block[name]) for name in ("sources", "seen", "liked"))
        user_ids = block["user_id"].to_pylist()
        for user_id, ranked, seeds, seen, liked in zip(
            user_ids, get_matches(block), *movie_lists
        ):
            candidate_sets = [
                _select_collab_candidates(ranked, seen, variant) for variant in variants
            ]
            for seed_limit in seed_limits:
                fused = neighbour_block.fuse(seeds[:seed_limit], seen)
                content_misses = liked[neighbour_block.scores_of(liked) == 0]
                for collab_limit, collab in zip(collab_limits, candidate_sets):
                    num_hits = (
                        len(liked)
                        - len(content_misses)
                        + (find_sorted_indices(content_misses, collab.ids) >= 0).sum()
                    )
                    hybrid_list = _build_hybrid_list(
                        collab, fused, neighbour_block, settings
                    )
                    yield user_id, collab_limit, seed_limit, num_hits, *hybrid_list

    return neighbours.for_owners(queries, "user_id", users.rows, max_settings).apply(
        blend_block, _BLENDED_SCHEMA
    )


def explode_recommendations(blended: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the output of `blend` into one row per user and movie."""
    exploded = explode_with_rank(blended, "rec_rank", "movie_id", *SCORE_COLUMNS)
    return exploded.select(
        "user_id", "movie_id", "rec_rank", *SCORE_COLUMNS, *extra_columns
    )


def _select_collab_candidates(
    ranked: ScoredIds, seen: np.ndarray, settings: BlendSettings
) -> CollabCandidates:
    """Select the top unseen movies, normalizing over all unseen movies within `collab_depth`."""
    unseen_indices = np.flatnonzero(
        find_sorted_indices(seen, ranked.ids[: settings.collab_depth]) < 0
    )
    top_indices = unseen_indices[: settings.collab_limit]
    lifts = ranked.scores[top_indices]
    return CollabCandidates(
        ranked.ids[top_indices],
        lifts,
        normalize_scores(lifts, among=ranked.scores[unseen_indices]),
    )


def _build_hybrid_list(
    collab: CollabCandidates,
    fused: ScoredIds,
    neighbour_block: ListBlock,
    settings: BlendSettings,
) -> tuple[np.ndarray, ...]:
    """Return the top movie ids with their collaborative, content and hybrid scores.

    A movie missing from one candidate source scores 0 for that source.
    """
    ids = collab.ids
    collab_scores = collab.scores
    weight = settings.collab_weight
    # Content-only candidates score below 1 - weight, so they rarely reach the top k.
    if np.count_nonzero(weight * collab_scores >= 1 - weight) < settings.list_length:
        content_only = np.setdiff1d(fused.ids, ids, assume_unique=True)
        ids = np.concatenate([ids, content_only])
        collab_scores = np.concatenate([collab_scores, np.zeros(len(content_only))])

    raw_scores = neighbour_block.scores_of(ids)
    content_scores = np.where(
        raw_scores > 0, normalize_scores(raw_scores, among=fused.scores), 0.0
    )
    hybrid_scores = weight * collab_scores + (1 - weight) * content_scores
    top_indices = top_k_indices(
        settings.list_length, ids, hybrid_scores, collab_scores, content_scores
    )
    return (
        ids[top_indices],
        collab_scores[top_indices],
        content_scores[top_indices],
        hybrid_scores[top_indices],
    )
