"""Clean the raw, all-string catalog into one typed row per movie."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from recolake.functions.genres import genre_names
from recolake.functions.numbers import decimal_number, parse_digits
from recolake.operators.audit import build_cleaning_audit
from recolake.operators.joins import join_lookup
from recolake.operators.ranking import first_per_group

MOVIE_DETAIL_COLUMNS = ("title", "genre_list", "release_date", "runtime", "overview")

# Valid runtime range for a feature film, in minutes.
MIN_RUNTIME, MAX_RUNTIME = 30, 300

# Deduplication keeps each movie's first row ordered by these raw strings, ascending, nulls last.
_DEDUP_ORDER_COLUMNS = ("title", "overview", "runtime", "release_date", "genres")


def clean_movies(catalog: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per movie with a numeric id, a valid runtime, a title and an overview.

    The overview is checked after deduplication, so a movie is dropped if its selected row has
    none, even when a duplicate does. With `within`, each group of rows, such as a file, is cleaned
    independently.
    """
    valid = catalog.where(_rejection_reason().isNull()).withColumn(
        "movie_id", _parse_movie_id()
    )
    dedup_order = [asc_nulls_last(name) for name in _DEDUP_ORDER_COLUMNS]
    return (
        first_per_group(valid, [*within, "movie_id"], dedup_order)
        .where(_has_text(col("overview")))
        .select(
            *within,
            "movie_id",
            "title",
            genre_names(col("genres")).alias("genre_list"),
            "release_date",
            decimal_number(col("runtime"), "float").alias("runtime"),
            trim("overview").alias("overview"),
        )
    )


def clean_delivered_movies(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Clean each delivered catalog file independently, keeping its `file_id` and `delivered_at`."""
    per_file = clean_movies(records, within=["file_id"])
    return join_lookup(
        per_file, deliveries.select("file_id", "delivered_at"), "file_id"
    )


def get_latest_movies(delivered: DataFrame) -> DataFrame:
    """Return each movie's most recently delivered row from `clean_delivered_movies` output."""
    latest = first_per_group(
        delivered, ["movie_id"], [desc("delivered_at"), desc("file_id")]
    )
    return latest.select("movie_id", *MOVIE_DETAIL_COLUMNS)


def upsert_movie_corrections(movies: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert the latest delivered rows into the clean movies, keyed on `movie_id`."""
    unchanged = movies.join(
        delivered.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    return unchanged.unionByName(get_latest_movies(delivered))


def audit_movies(catalog: DataFrame) -> DataFrame:
    """Count the raw rows that `clean_movies` keeps and the rows that each of its rules drops."""
    rejection = _rejection_reason()
    # Only the first two deduplication sort columns determine which overview is kept.
    selected_row = F.min(
        struct("title", isnull("overview").alias("absent"), "overview")
    )
    groups = catalog.groupBy(
        rejection.alias("rejection"), when(rejection.isNull(), _parse_movie_id())
    ).agg(
        count("*").alias("copies"),
        _has_text(selected_row["overview"]).alias("is_written"),
    )
    return build_cleaning_audit(
        groups, ["bad_id", "bad_runtime", "no_title"], "no_overview"
    )


def parse_catalog_genres(catalog: DataFrame) -> DataFrame:
    """Return each raw row's id and genre names, which are null if the genres cannot be parsed."""
    return catalog.select("id", genre_names(col("genres")).alias("genre_list"))


def _parse_movie_id() -> Column:
    return parse_digits(col("id"))


def _has_text(text: Column) -> Column:
    return coalesce(trim(text) != "", lit(False))


def _rejection_reason() -> Column:
    """Return the first validation rule that a raw row fails, or null if it passes."""
    runtime = decimal_number(col("runtime"))
    return (
        when(_parse_movie_id().isNull(), "bad_id")
        .when(
            runtime.isNull() | ~runtime.between(MIN_RUNTIME, MAX_RUNTIME), "bad_runtime"
        )
        .when(isnull("title"), "no_title")
    )
