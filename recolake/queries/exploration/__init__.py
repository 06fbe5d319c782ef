"""Exploratory queries that profile the raw inputs before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from recolake.plans import activity, catalog_reports, data_quality, rating_stats
from recolake.plans.merged import MergedTables
from recolake.sources.raw import RawTables


def merged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw ratings with links and movie metadata, adding genre, time and numeric features."""
    return _load_merged_tables(spark, data_dir).rows()


def input_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema and size of the three raw inputs and the merged table."""
    return data_quality.build_shape_report(*RawTables(spark, data_dir).sources())


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column for the raw inputs and the merged table."""
    return data_quality.build_missing_value_report(
        *RawTables(spark, data_dir).sources()
    )


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicate rows in the raw ratings and catalog."""
    raw = RawTables(spark, data_dir)
    return data_quality.duplicate_rows(raw["ratings"], raw["movies_metadata"])


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each ratings column."""
    return rating_stats.describe_columns(_load_raw_ratings(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating matrix in one row: size, sparsity, activity and rating range."""
    return activity.summarize_dataset(_load_raw_ratings(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by star value."""
    return rating_stats.count_ratings_by_value(_load_raw_ratings(spark, data_dir))


def rating_bias_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize positivity bias: mean, median, and the shares of high and low ratings."""
    return rating_stats.summarize_rating_bias(_load_raw_ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rating histogram with ten equal-width bins."""
    return rating_stats.compute_rating_histogram(_load_raw_ratings(spark, data_dir))


def rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed rating density at 200 points."""
    return rating_stats.estimate_rating_density(_load_raw_ratings(spark, data_dir))


def implicit_feedback_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of positive and negative feedback using a 3.5-star threshold."""
    return rating_stats.compute_implicit_feedback_shares(
        _load_raw_ratings(spark, data_dir)
    )


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per year."""
    return rating_stats.aggregate_ratings_by_year(_load_merged_tables(spark, data_dir))


def approx_yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, distinct movies and median rating per year in a single pass."""
    return rating_stats.estimate_yearly_stats(_load_raw_ratings(spark, data_dir))


def long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies and all users by rating count."""
    return activity.rank_by_rating_count(_load_raw_ratings(spark, data_dir))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60-bin histograms of rating counts per user and per movie, with mean and median."""
    return activity.compute_activity_histogram(_load_raw_ratings(spark, data_dir))


def cold_start_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of users and movies with fewer than 5, 10 and 20 ratings."""
    return activity.compute_cold_start_shares(_load_raw_ratings(spark, data_dir))


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ratings received by the most and least rated movies."""
    return activity.compute_popularity_concentration(_load_raw_ratings(spark, data_dir))


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format mean ratings for the 40 most active users and 40 most rated movies."""
    return activity.interaction_matrix(_load_raw_ratings(spark, data_dir))


def interaction_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the interaction matrix to one row per user and one column per movie for a heatmap."""
    return activity.pivot_interaction_matrix(interaction_matrix(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by rating count."""
    return catalog_reports.get_top_genres(_load_merged_tables(spark, data_dir))


def genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of the eight most frequent genres and of all others combined."""
    return catalog_reports.compute_genre_shares(_load_merged_tables(spark, data_dir))


def rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating distribution and mean for each of the twelve most frequent genres."""
    return catalog_reports.summarize_ratings_by_genre(
        _load_merged_tables(spark, data_dir)
    )


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by rating count."""
    return catalog_reports.get_most_rated_titles(_load_merged_tables(spark, data_dir))


def best_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by mean rating among those with at least 50 ratings."""
    return catalog_reports.get_best_rated_movies(_load_merged_tables(spark, data_dir))


def _load_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir)["ratings"]


def _load_merged_tables(spark: SparkSession, data_dir: str) -> MergedTables:
    return MergedTables(*RawTables(spark, data_dir).sources())
