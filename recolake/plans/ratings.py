"""Validate and deduplicate ratings, keeping the latest row per user and catalog movie."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from recolake.functions.numbers import whole_number
from recolake.operators.audit import build_cleaning_audit
from recolake.operators.buckets import BucketLayout
from recolake.operators.joins import join_lookup
from recolake.operators.sizing import materialize_if_large

RATING_KEY = ["user_id", "movie_id"]
RATING_SCHEMA = "user_id bigint, movie_id bigint, source_movie_id bigint, rating float, rated_at bigint"
CHANGE_SCHEMA = f"{RATING_SCHEMA}, previous_rating float"

# Valid rating range, inclusive.
MIN_RATING, MAX_RATING = 0.5, 5.0


def is_valid_rating() -> Column:
    """Check that a raw rating has non-null user and movie ids and a value in the valid range."""
    return isnotnull("user_id") & isnotnull("movie_id") & _is_rating_in_range()


def build_movie_id_mapping(links: DataFrame) -> DataFrame:
    """Map each `source_movie_id` to its smallest linked catalog `movie_id`."""
    return (
        links.groupBy(col("movie_id").alias("source_movie_id"))
        .agg(F.min(whole_number(col("tmdb_id"))).alias("movie_id"))
        .dropna()
    )


def build_clean_movie_id_mapping(links: DataFrame, movies: DataFrame) -> DataFrame:
    """Restrict `build_movie_id_mapping` to clean movies, so that ratings need only one join."""
    mapping = materialize_if_large(build_movie_id_mapping(links))
    return materialize_if_large(
        join_lookup(mapping, movies.select("movie_id"), "movie_id", "left_semi")
    )


def select_valid_ratings(
    ratings: DataFrame, mapping: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Select valid ratings whose movie is in `mapping` and map them to catalog ids."""
    valid = _select_with_source_id(ratings.where(is_valid_rating()), *extra_cols)
    return join_lookup(valid, mapping, "source_movie_id")


def latest_ratings(valid: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest rating per user, movie and any extra grouping columns in `within`.

    Partial aggregation removes duplicates before the shuffle, however many there are.
    """
    return (
        valid.groupBy(*within, *RATING_KEY)
        .agg(F.max(dedup_priority()).alias("kept"))
        .select(
            *within,
            *RATING_KEY,
            bitwise_not("kept.reversed_source").alias("source_movie_id"),
            "kept.rating",
            "kept.rated_at",
        )
    )


def clean_ratings(
    ratings: DataFrame, links: DataFrame, movies: DataFrame, buckets: BucketLayout
) -> DataFrame:
    """Return the latest valid rating per user and clean movie, bucketed by user.

    Ids are mapped before deduplication, because two source ids can refer to the same movie.
    """
    return buckets.arrange(
        select_valid_ratings(ratings, build_clean_movie_id_mapping(links, movies)),
        latest_ratings,
    )


def dedup_priority() -> Column:
    """Return a sort key whose maximum is the latest row, then highest rating, then lowest source id."""
    return struct(
        "rated_at", "rating", bitwise_not("source_movie_id").alias("reversed_source")
    )


def detect_rating_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return clean `incoming` rows that are new or supersede existing ones, with `previous_rating`."""
    previous = existing.select(
        *RATING_KEY,
        dedup_priority().alias("to_beat"),
        col("rating").alias("previous_rating"),
    )
    return (
        incoming.join(previous, RATING_KEY, "left")
        .where(isnull("previous_rating") | (dedup_priority() > col("to_beat")))
        .drop("to_beat")
    )


def audit_ratings(ratings: DataFrame, links: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the raw rows that `clean_ratings` keeps and those dropped by each rule."""
    catalog_ids = movies.select("movie_id", lit(True).alias("in_catalog"))
    mapping = join_lookup(
        materialize_if_large(build_movie_id_mapping(links)),
        catalog_ids,
        "movie_id",
        "left",
    )
    mapped = join_lookup(
        _select_with_source_id(ratings),
        materialize_if_large(mapping),
        "source_movie_id",
        "left",
    )
    rejection_reason = (
        when(isnull("movie_id"), "unmapped")
        .when(isnull("user_id") | isnull("rating"), "missing_value")
        .when(~_is_rating_in_range(), "out_of_range")
    )
    group_counts = mapped.groupBy(
        rejection_reason.alias("rejection"),
        *(when(rejection_reason.isNull(), col(name)) for name in RATING_KEY),
        isnotnull("in_catalog").alias("is_written"),
    ).agg(count("*").alias("copies"))
    return build_cleaning_audit(
        group_counts, ["unmapped", "missing_value", "out_of_range"], "not_in_catalog"
    )


def _select_with_source_id(ratings: DataFrame, *extra_cols: Column) -> DataFrame:
    source_id = col("movie_id").alias("source_movie_id")
    return ratings.select("user_id", source_id, "rating", "rated_at", *extra_cols)


def _is_rating_in_range() -> Column:
    return col("rating").between(MIN_RATING, MAX_RATING)
