"""Reports on raw ratings by genre and title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
)

from recolake.functions.numbers import finite_or_null
from recolake.functions.scores import round_score
from recolake.operators.distributions import compute_box_plot_stats
from recolake.operators.frames import combine_summaries, with_share
from recolake.operators.ranking import top_rows
from recolake.plans.merged import MergedTables
from recolake.sources.scratch import materialize

TOP_N = 10
TOP_SHARE_GENRES = 8
BOX_PLOT_GENRES = 12
MIN_RATINGS_FOR_BEST = 50
OTHER_GENRES = "Others"


def count_genre_mentions(tables: MergedTables) -> DataFrame:
    """Count the occurrences of each genre in the genre lists of the merged ratings."""
    counts = tables.ratings.groupBy("movie_id").agg(count("*").alias("n"))
    return tables.by_catalog_value(counts, _explode_genres(tables)).withColumnRenamed(
        "n", "mention_count"
    )


def get_top_genres(tables: MergedTables, top_n: int = TOP_N) -> DataFrame:
    """Return the top genres by mention count."""
    return _rank_top_genres(count_genre_mentions(tables), top_n, "genre_rank")


def compute_genre_shares(
    tables: MergedTables, top_n: int = TOP_SHARE_GENRES
) -> DataFrame:
    """Compute each top genre's share of mentions, with all other genres combined in one row."""
    mentions = materialize(count_genre_mentions(tables))
    top_genres = _rank_top_genres(mentions, top_n, "slice_rank")
    totals = combine_summaries(
        mentions.agg(F.sum("mention_count").alias("overall")),
        top_genres.agg(F.sum("mention_count").alias("named")),
    )
    other_genres = totals.dropna().select(
        lit(top_n + 1), lit(OTHER_GENRES), col("overall") - col("named")
    )
    return with_share(top_genres.union(other_genres), "mention_count", "mention_share")


def summarize_ratings_by_genre(
    tables: MergedTables, top_n: int = BOX_PLOT_GENRES
) -> DataFrame:
    """Compute rating box plot statistics for the most mentioned genres, highest median first."""
    value = finite_or_null("rating").cast("double").alias("value")
    counts = tables.ratings.groupBy("movie_id", value).agg(count("*").alias("n"))
    genre_counts = materialize(tables.by_catalog_value(counts, _explode_genres(tables)))
    mentions = genre_counts.groupBy("genre").agg(F.sum("n").alias("mention_count"))
    top_genre_counts = genre_counts.join(
        broadcast(_rank_top_genres(mentions, top_n, "place")), "genre", "left_semi"
    )
    stats = compute_box_plot_stats(
        top_genre_counts.dropna().withColumnRenamed("genre", "series")
    )
    return top_rows(stats, [desc("median"), "series"], top_n, "list_position").select(
        col("series").alias("genre"),
        "list_position",
        col("count").alias("rating_count"),
        col("mean").alias("mean_rating"),
        "q1",
        col("median").alias("median_rating"),
        *("q3", "whisker_low", "whisker_high"),
    )


def get_most_rated_titles(tables: MergedTables, top_n: int = TOP_N) -> DataFrame:
    """Return the titles with the most ratings. Movies that share a title are counted together."""
    counts = tables.ratings.groupBy("movie_id").agg(
        count(finite_or_null("rating")).alias("n")
    )
    title_counts = tables.by_catalog_value(
        counts, tables.catalog.select("tmdb_id", "title").dropna()
    )
    return top_rows(title_counts, [desc("n"), "title"], top_n, "title_rank").select(
        "title_rank", "title", col("n").alias("rating_count")
    )


def get_best_rated_movies(
    tables: MergedTables, top_n: int = TOP_N, min_ratings: int = MIN_RATINGS_FOR_BEST
) -> DataFrame:
    """Return the top movies by mean rating among those with at least `min_ratings` ratings.

    A movie with several titles appears once per title.
    """
    means = (
        tables.ratings.dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(
            avg(finite_or_null("rating")).alias("avg_rating"),
            count(finite_or_null("rating")).alias("rating_count"),
        )
        .where(col("rating_count") >= min_ratings)
    )
    # Every movie yields at least one row, so the limit can be applied before joining titles.
    sort_order = [round_score("avg_rating").desc(), "movie_id"]
    with_titles = tables.with_titles(
        materialize(means.orderBy(*sort_order).limit(top_n))
    )
    return top_rows(
        with_titles, [*sort_order, asc_nulls_last("title")], top_n, "list_position"
    ).select("list_position", "movie_id", "title", "avg_rating", "rating_count")


def _explode_genres(tables: MergedTables) -> DataFrame:
    return tables.catalog.select("tmdb_id", explode("genre_list").alias("genre"))


def _rank_top_genres(mentions: DataFrame, top_n: int, rank_column: str) -> DataFrame:
    top_genres = top_rows(
        mentions, [desc("mention_count"), "genre"], top_n, rank_column
    )
    return top_genres.select(rank_column, "genre", "mention_count")
