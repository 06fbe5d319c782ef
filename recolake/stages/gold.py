"""Gold layer: the trained model, the vector index, and hybrid recommendations for active users."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from recolake.operators.fusion import stage_ranked_lists
from recolake.plans import hybrid
from recolake.plans.als import FactorModel, TrainingSet
from recolake.plans.evaluation import COMPARED_SEED_LIMITS, compute_prediction_errors
from recolake.plans.neighbours import NeighbourLists, build_neighbour_lists
from recolake.plans.split import is_training, seed_movies, compute_user_means
from recolake.plans.vector_index import build_index
from recolake.settings import AlsSettings, BlendSettings, SplitSettings
from recolake.sources.scratch import Written, materialize
from recolake.sources.tables import Table
from recolake.stages.bronze import bronze_movies, bronze_ratings
from recolake.stages.silver import (
    silver_genres_tfidf,
    silver_rating_split,
    silver_synopsis_embeddings,
)
from recolake.stages.workspace import Workspace, stage


@stage(bronze_ratings, uses=["split"])
def gold_user_means(table: Table, ratings: DataFrame, split: SplitSettings) -> Written:
    """Compute the per-user means used to centre the ratings."""
    return table.draft(compute_user_means(ratings, split))


@stage(silver_rating_split, gold_user_means, uses=["als"])
def gold_als_model(
    table: Table, split: DataFrame, means: DataFrame, als: AlsSettings
) -> Written:
    """Train and save the ALS model, recording its hyperparameters and holdout RMSE."""
    draft = table.draft(TrainingSet(split, means).fit(als))
    holdout_metrics = compute_prediction_errors(
        split.where(~is_training()), FactorModel(draft.frame)
    ).first()
    return draft.reporting(
        holdout_rmse=holdout_metrics.rmse,
        evaluated_rows=holdout_metrics.evaluated_rows,
        **asdict(als)
    )


@stage(bronze_movies, silver_genres_tfidf, silver_synopsis_embeddings)
def gold_vector_index(
    table: Table, movies: DataFrame, genre_vectors: DataFrame, embeddings: DataFrame
) -> Written:
    """Index every cleaned movie with its metadata, genre vector and synopsis embedding."""
    return table.draft(
        build_index(movies, genre_vectors, embeddings), points_upserted=count("*")
    )


@stage(
    gold_vector_index,
    silver_rating_split,
    uses=["blend", "neighbours", "synopsis_recall"],
)
def gold_neighbour_lists(
    table: Table,
    index: DataFrame,
    split: DataFrame,
    blend: BlendSettings,
    neighbours: int,
    synopsis_recall: float | None,
) -> Written:
    """Precompute the nearest neighbours of each distinct seed movie, for reuse across users."""
    seeds = seed_movies(split, max(blend.seed_limit, *COMPARED_SEED_LIMITS))
    seed_ids = materialize(seeds.select("movie_id").distinct())
    neighbour_lists = build_neighbour_lists(
        index, neighbours, synopsis_recall, seed_ids
    )
    return stage_ranked_lists(table, neighbour_lists, index.select("movie_id"))


@stage(
    silver_rating_split,
    gold_als_model,
    gold_vector_index,
    gold_neighbour_lists,
    uses=["blend", "neighbours"],
)
def gold_hybrid_lists(
    table: Table,
    split: DataFrame,
    factors: DataFrame,
    index: DataFrame,
    lists: DataFrame,
    blend: BlendSettings,
    neighbours: int,
) -> Written:
    """Build one row per active user with their recommendations and count of liked candidates."""
    neighbour_lists = NeighbourLists(index, lists, neighbours)
    return table.draft(
        hybrid.blend(split, FactorModel(factors), neighbour_lists, blend)
    )


@stage(gold_hybrid_lists)
def gold_hybrid_recommendations(table: Table, blended: DataFrame) -> Written:
    """Explode the hybrid lists into the serving format: one row per user and movie."""
    return draft_recommendations(table, blended)


def refresh_and_load_neighbours(workspace: Workspace) -> NeighbourLists:
    """Load the lake's neighbour lists, rebuilding them first if they are stale."""
    index, lists = workspace.read_all(gold_vector_index, gold_neighbour_lists)
    return NeighbourLists(index, lists, workspace.settings.neighbours)


def draft_recommendations(table: Table, blended: DataFrame) -> Written:
    """Stage recommendations sorted by user within each file, for data skipping on user lookups."""
    recommendations = hybrid.explode_recommendations(
        blended.sortWithinPartitions("user_id")
    )
    return table.draft(recommendations, users_written=count_if(col("rec_rank") == 1))
