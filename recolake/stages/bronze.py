"""Bronze layer: cleaned, typed movies and ratings."""

from pyspark.sql import DataFrame

from recolake.operators.buckets import BucketLayout
from recolake.plans.movies import clean_movies, upsert_movie_corrections
from recolake.plans.ratings import RATING_KEY, clean_ratings
from recolake.sources.lake import (
    LATE_LINKS_TABLE,
    LATE_MOVIES_TABLE,
    LATE_RATINGS_TABLE,
)
from recolake.sources.scratch import Written
from recolake.sources.tables import Table
from recolake.stages.workspace import Arrivals, stage


@stage("movies_metadata", Arrivals(LATE_MOVIES_TABLE))
def bronze_movies(table: Table, catalog: DataFrame, later: DataFrame | None) -> Written:
    """Build one typed row per movie, using its most recently delivered record."""
    movies = clean_movies(catalog)
    rows_before = catalog.count()
    if later is not None:
        movies = upsert_movie_corrections(movies, later)
        rows_before = rows_before + later.count()
    return _with_dropped_row_metrics(table.draft(movies), rows_before)


@stage(
    "ratings",
    "links",
    bronze_movies,
    Arrivals(LATE_RATINGS_TABLE),
    Arrivals(LATE_LINKS_TABLE),
)
def bronze_ratings(
    table: Table,
    ratings: DataFrame,
    links: DataFrame,
    movies: DataFrame,
    later_ratings: DataFrame | None,
    later_links: DataFrame | None,
) -> Written:
    """Keep the latest rating per user and valid movie, across exported and late-arriving data."""
    ratings = _union_late_arrivals(ratings, later_ratings)
    links = _union_late_arrivals(links, later_links)
    layout = BucketLayout(table.spark, RATING_KEY, ratings.count())
    draft = table.draft_buckets(clean_ratings(ratings, links, movies, layout), layout)
    return _with_dropped_row_metrics(draft, layout.rows)


def _union_late_arrivals(base_df: DataFrame, later: DataFrame | None) -> DataFrame:
    return base_df if later is None else base_df.unionByName(later)


def _with_dropped_row_metrics(draft: Written, rows_before: int) -> Written:
    return draft.reporting(
        rows_before=rows_before, rows_dropped=rows_before - draft.rows
    )
