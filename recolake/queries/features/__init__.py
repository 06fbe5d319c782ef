"""Build movie feature vectors and maintain the vector index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recolake.plans import genre_vectors
from recolake.plans.embeddings import SYNOPSIS_DIMENSIONS
from recolake.sources.vector_server import FileCollection, ServerCollection, publish
from recolake.stages import bronze, gold, silver
from recolake.stages.workspace import Workspace

COLLECTION_SETTING = "spark.recolake.vectorCollection"


def silver_genres_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each clean movie's genres as a hashed TF-IDF vector of 1000 dimensions."""
    return Workspace(spark, data_dir).rebuild(silver.silver_genres_tfidf)


def genre_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute human-readable TF-IDF weights per movie and genre name."""
    return genre_vectors.compute_genre_term_weights(
        Workspace(spark, data_dir).read(bronze.bronze_movies)
    )


def silver_synopsis_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each clean movie's whole overview as a unit vector of 384 dimensions."""
    return Workspace(spark, data_dir).rebuild(silver.silver_synopsis_embeddings)


def gold_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the similarity search index of movie metadata, genre and synopsis vectors."""
    return Workspace(spark, data_dir).rebuild(gold.gold_vector_index)


def publish_to_vector_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the vector index to the configured collection in batches of 256.

    If `spark.recolake.vectorCollection` has no URL, the requests are written to a new outbox
    directory in the lake instead of being sent. Each point's receipt records its `destination`.
    """
    workspace = Workspace(spark, data_dir)
    url = spark.conf.get(COLLECTION_SETTING, None)
    outbox = FileCollection((workspace.lake.root / "outbox").fresh("movies").uri)
    index = workspace.read(gold.gold_vector_index)
    receipts = publish(
        index, ServerCollection(url) if url else outbox, SYNOPSIS_DIMENSIONS
    )
    return receipts.withColumn("destination", lit("server" if url else "outbox"))
