"""Silver layer: movie features and the train/test split of the ratings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from recolake.errors import MissingTableError
from recolake.plans.embeddings import (
    Encoder,
    make_model_encoder,
    make_word_vector_encoder,
)
from recolake.plans.genre_vectors import with_genre_vectors
from recolake.plans.split import chronological_split, is_training
from recolake.settings import SplitSettings
from recolake.sources.scratch import Written
from recolake.sources.sentence_model import SentenceModel
from recolake.sources.tables import Table
from recolake.stages.bronze import bronze_movies, bronze_ratings
from recolake.stages.workspace import stage


def make_text_encoder(
    word_vectors: DataFrame | None, sentence_model: str | None
) -> Encoder:
    """Create an encoder from the pretrained sentence model if configured, else from word vectors."""
    if sentence_model:
        return make_model_encoder(partial(SentenceModel, sentence_model))
    if word_vectors is None:
        raise MissingTableError(
            "Overviews need the input word_vectors, or the setting sentence_model."
        )
    return make_word_vector_encoder(word_vectors)


@stage(bronze_movies)
def silver_genres_tfidf(table: Table, movies: DataFrame) -> Written:
    """Compute a sparse TF-IDF genre vector for each movie."""
    vectors = with_genre_vectors(movies.select("movie_id", "genre_list"))
    return table.draft(vectors.drop("genre_list"))


@stage(bronze_movies, "word_vectors", uses=["sentence_model"])
def silver_synopsis_embeddings(
    table: Table,
    movies: DataFrame,
    word_vectors: DataFrame | None,
    sentence_model: str | None,
) -> Written:
    """Embed each movie's overview as a unit vector."""
    return table.draft(make_text_encoder(word_vectors, sentence_model)(movies))


@stage(bronze_ratings, uses=["split"])
def silver_rating_split(
    table: Table, ratings: DataFrame, split: SplitSettings
) -> Written:
    """Assign each rating to the train or test set and centre it on the user's mean."""
    return table.draft(
        chronological_split(ratings, split), train_rows=count_if(is_training())
    )
