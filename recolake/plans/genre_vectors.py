"""Compute TF-IDF weights for movie genres: hashed for search, and by name for reporting."""

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    col,
    count,
    explode,
    log,
    size,
    struct,
    unwrap_udt,
    zip_with,
)

from recolake.functions.arrays import literal_array, array_or_empty
from recolake.operators.joins import join_lookup
from recolake.operators.sizing import materialize_if_large

GENRE_DIMENSIONS = 1000


def with_genre_vectors(movies: DataFrame) -> DataFrame:
    """Add a sparse TF-IDF vector: `genre_slots` (ascending indices) and nonzero `genre_weights`.

    Each weight is tf * ln((N + 1) / (df + 1)). Only one count per hash bucket is collected to the
    driver, and the movies are never shuffled.
    """
    hashing_tf = HashingTF(
        numFeatures=GENRE_DIMENSIONS, inputCol="_names", outputCol="_counts"
    )
    with_terms = movies.withColumn(
        "_names", array_compact(array_or_empty("genre_list"))
    )
    hashed = hashing_tf.transform(with_terms).withColumn(
        "_counts", unwrap_udt("_counts")
    )

    # Append a sentinel index to every movie so the same pass also computes N.
    indices = explode(array_append("_counts.indices", GENRE_DIMENSIONS))
    doc_freqs = dict(
        hashed.select(indices.alias("slot")).groupBy("slot").count().collect()
    )
    movie_count = doc_freqs.get(GENRE_DIMENSIONS, 0)
    idf = literal_array(
        [
            math.log((movie_count + 1) / (doc_freqs.get(i, 0) + 1))
            for i in range(GENRE_DIMENSIONS)
        ],
        "double",
    )
    entries = zip_with(
        "_counts.indices",
        "_counts.values",
        lambda index, tf: struct(
            index.alias("slot"), (tf * idf[index]).alias("weight")
        ),
    )
    return hashed.withColumn(
        "_entries", F.filter(entries, lambda entry: entry["weight"] > 0)
    ).select(
        *movies.columns,
        col("_entries.slot").alias("genre_slots"),
        col("_entries.weight").alias("genre_weights"),
    )


def compute_genre_term_weights(movies: DataFrame) -> DataFrame:
    """Compute TF-IDF weights per movie and genre name, without hash collisions."""
    term_count = size("genre_list") - size(array_remove("genre_list", col("genre")))
    terms = movies.withColumn("genre", explode(array_distinct("genre_list"))).select(
        "movie_id", "genre", term_count.alias("term_count")
    )
    doc_freqs = materialize_if_large(
        terms.groupBy("genre").agg(count("*").alias("movie_count"))
    )
    weight = col("term_count") * log((movies.count() + 1) / (col("movie_count") + 1))
    return join_lookup(terms, doc_freqs, "genre").select(
        *terms.columns, "movie_count", weight.alias("weight")
    )
