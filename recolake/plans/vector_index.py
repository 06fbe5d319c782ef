"""Build the vector index: one table of clean movies with details, genre and synopsis vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall, format_string, raise_error, size, when

from recolake.operators.joins import broadcast_if_small
from recolake.plans.embeddings import SYNOPSIS_DIMENSIONS, Encoder
from recolake.plans.genre_vectors import GENRE_DIMENSIONS, with_genre_vectors
from recolake.plans.movies import MOVIE_DETAIL_COLUMNS
from recolake.sources.scratch import materialize


def build_index(
    movies: DataFrame, genre_vectors: DataFrame, embeddings: DataFrame
) -> DataFrame:
    """Build one index row per movie that has both vectors. A dimension mismatch fails the job."""
    return _validate_vector_dimensions(
        movies.join(genre_vectors, "movie_id").join(embeddings, "movie_id")
    )


def upsert_index(index: DataFrame, updates: DataFrame, encode: Encoder) -> DataFrame:
    """Upsert the materialized `updates` into the index by `movie_id`.

    Only the updates are encoded. All genre weights are recomputed, because they depend
    on the whole catalog.
    """
    updated_ids = broadcast_if_small(updates.select("movie_id"))
    unchanged = index.drop("genre_slots", "genre_weights").join(
        updated_ids, "movie_id", "left_anti"
    )
    merged = unchanged.unionByName(
        updates.join(materialize(encode(updates)), "movie_id")
    )
    return _validate_vector_dimensions(with_genre_vectors(merged))


def _validate_vector_dimensions(index: DataFrame) -> DataFrame:
    def validate_column(is_valid: Column, name: str, dimensions: int) -> Column:
        message = f"The {name} of movie %d does not have {dimensions} dimensions."
        error = raise_error(format_string(message, "movie_id"))
        return when(is_valid, col(name)).otherwise(error).alias(name)

    slots_valid = forall(
        "genre_slots", lambda slot: slot.between(0, GENRE_DIMENSIONS - 1)
    )
    weights_valid = size("genre_weights") == size("genre_slots")
    embedding_valid = size("synopsis_embedding") == SYNOPSIS_DIMENSIONS
    return index.select(
        "movie_id",
        *MOVIE_DETAIL_COLUMNS,
        "genre_slots",
        validate_column(slots_valid & weights_valid, "genre_weights", GENRE_DIMENSIONS),
        validate_column(embedding_valid, "synopsis_embedding", SYNOPSIS_DIMENSIONS),
    )
