"""Find similar movies with nearest-neighbour search."""

from pyspark.sql import DataFrame, SparkSession

from recolake.plans import neighbours
from recolake.stages import gold, silver
from recolake.stages.workspace import Workspace

APPROXIMATE_NEIGHBOURS = 20


def synopsis_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's exact 1000 nearest neighbours by synopsis embedding cosine similarity."""
    workspace = Workspace(spark, data_dir)
    embeddings = workspace.read(silver.silver_synopsis_embeddings)
    return neighbours.synopsis_neighbours(embeddings, workspace.settings.neighbours)


def genre_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's exact 1000 nearest neighbours by genre vector cosine similarity."""
    workspace = Workspace(spark, data_dir)
    vectors = workspace.read(silver.silver_genres_tfidf)
    return neighbours.genre_neighbours(vectors, workspace.settings.neighbours)


def synopsis_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate synopsis neighbours per movie when all-pairs search is too expensive."""
    embeddings = Workspace(spark, data_dir).read(silver.silver_synopsis_embeddings)
    return neighbours.find_approximate_synopsis_neighbours(
        embeddings, APPROXIMATE_NEIGHBOURS
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 'more like this' results per movie from its synopsis and genre neighbours."""
    workspace = Workspace(spark, data_dir)
    index = workspace.read(gold.gold_vector_index)
    settings = workspace.settings
    neighbours_df = neighbours.build_neighbour_lists(
        index, settings.neighbours, settings.synopsis_recall
    )
    neighbour_lists = neighbours.NeighbourLists(
        index, neighbours_df, settings.neighbours
    )
    return neighbours.find_similar_movies(neighbour_lists, settings.blend)
