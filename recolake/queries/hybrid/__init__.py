"""Generate candidates for each active user and blend them into top-20 recommendations."""

from pyspark.sql import DataFrame, SparkSession

from recolake.plans import hybrid
from recolake.plans.als import FactorModel
from recolake.plans.predictors import MovieBias
from recolake.stages import gold
from recolake.stages.silver import silver_rating_split
from recolake.stages.workspace import Workspace


def collab_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate up to 2000 unseen ALS candidates per active user, with normalized scores."""
    workspace = Workspace(spark, data_dir)
    split, factors = workspace.read_all(silver_rating_split, gold.gold_als_model)
    return hybrid.generate_collab_candidates(
        split, FactorModel(factors), workspace.settings.blend
    )


def content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 unseen movies most similar to each active user's seed movies."""
    workspace = Workspace(spark, data_dir)
    workspace.build([silver_rating_split, gold.gold_neighbour_lists])
    split = workspace.read(silver_rating_split)
    neighbours = gold.refresh_and_load_neighbours(workspace)
    return hybrid.content_recommendations(split, neighbours, workspace.settings.blend)


def gold_hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend collaborative and content scores 3:1 and store each active user's top 20."""
    workspace = Workspace(spark, data_dir)
    return workspace.rebuild(gold.gold_hybrid_lists, gold.gold_hybrid_recommendations)
