"""Aggregate each active user's scoring inputs into one row of bounded size."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    first,
    sort_array,
    struct,
    when,
)

from recolake.limits import HISTORY_ROWS
from recolake.operators.arrow import lists
from recolake.operators.blocks import flat_map_batches
from recolake.operators.frames import union_all
from recolake.operators.fusion import ListBlock
from recolake.operators.scored import EMPTY_IDS
from recolake.plans.neighbours import NeighbourLists
from recolake.plans.predictors import Predictor
from recolake.plans.ratings import RATING_KEY
from recolake.plans.split import (
    is_liked_test,
    is_training,
    filter_to_active_users,
    seed_movies,
)
from recolake.session import brief_shuffles
from recolake.settings import BlendSettings
from recolake.sources.files import Location
from recolake.sources.scratch import Written, write_parquet, write_scratch


def build_user_scoring_inputs(
    split: DataFrame,
    settings: BlendSettings,
    predictor: Predictor | None = None,
    neighbours: NeighbourLists | None = None,
    target: Location | None = None,
) -> Written:
    """Write one row per active user for scoring with `predictor`, `neighbours` or both.

    Columns: `user_id`, `user_mean`, the sorted ids of the movies `seen` in training and `liked` in
    the test period and, if `neighbours` is given, the seed movies in rank order as `sources`.
    Output goes to the new directory `target`, or to the scratch directory by default.

    Histories too long for one row are first semi-joined to the user's possible candidate movies.
    Other movies cannot affect any score, so the scores are unchanged.
    """
    active_ratings = filter_to_active_users(split)
    has_long_history = col("user_event_count") > HISTORY_ROWS.of(split.sparkSession)
    history = active_ratings.where(~has_long_history)
    long_histories = active_ratings.where(has_long_history)
    if not long_histories.isEmpty():
        # Always keep each user's first row so that the semi join drops no users.
        first_rows = long_histories.where(col("row_num") == 1).select(*RATING_KEY)
        keys_to_keep = [first_rows]
        if predictor:
            keys_to_keep.append(
                _get_collab_candidate_movies(
                    first_rows.select("user_id"), predictor, settings
                )
            )
        if neighbours:
            keys_to_keep.append(
                _get_seed_neighbour_movies(
                    _collect_user_seeds(long_histories, settings), neighbours, settings
                )
            )
        history = history.unionByName(
            long_histories.join(union_all(keys_to_keep), RATING_KEY, "semi")
        )

    users = history.groupBy("user_id").agg(
        first("user_mean").alias("user_mean"),
        _collect_movie_ids_where(is_training()).alias("seen"),
        _collect_movie_ids_where(is_liked_test()).alias("liked"),
    )
    if neighbours:
        users = users.join(_collect_user_seeds(active_ratings, settings), "user_id")
    with brief_shuffles(split.sparkSession):
        return write_parquet(users, target) if target else write_scratch(users)


def _collect_movie_ids_where(condition: Column) -> Column:
    return sort_array(collect_list(when(condition, col("movie_id"))))


def _collect_user_seeds(ratings: DataFrame, settings: BlendSettings) -> DataFrame:
    ranked_seed_ids = sort_array(collect_list(struct("seed_rank", "movie_id")))[
        "movie_id"
    ]
    return (
        seed_movies(ratings, settings.seed_limit)
        .groupBy("user_id")
        .agg(ranked_seed_ids.alias("sources"))
    )


def _get_collab_candidate_movies(
    users: DataFrame, predictor: Predictor, settings: BlendSettings
) -> DataFrame:
    """Return all of the predictor's possible candidate movies for each user."""
    queries, find_matches = predictor.ranking(users, settings.collab_depth)

    def rank_candidates(block: pa.Table) -> Iterator[tuple]:
        return zip(
            block["user_id"].to_pylist(),
            (matches.ids for matches in find_matches(block)),
        )

    return flat_map_batches(queries, rank_candidates, "user_id bigint, movie_id bigint")


def _get_seed_neighbour_movies(
    seeds: DataFrame, neighbours: NeighbourLists, settings: BlendSettings
) -> DataFrame:
    """Return every movie in the neighbour lists of each user's seed movies."""

    def iter_neighbour_ids(
        block: pa.Table, neighbour_lists: ListBlock
    ) -> Iterator[tuple]:
        for user_id, seed_ids in zip(
            block["user_id"].to_pylist(), lists(block["sources"])
        ):
            yield user_id, neighbour_lists.fuse(seed_ids, seen=EMPTY_IDS).ids

    users = write_scratch(seeds)
    blocks = neighbours.for_owners(users.frame, "user_id", users.rows, settings)
    ids_by_user = blocks.apply(iter_neighbour_ids, "user_id bigint, ids array<bigint>")
    return ids_by_user.select("user_id", explode("ids").alias("movie_id"))
