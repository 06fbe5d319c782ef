"""Distribution statistics for raw ratings, by value and over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    month,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
    year,
)

from recolake.functions.dates import utc_date
from recolake.functions.numbers import finite_or_null
from recolake.operators import distributions
from recolake.operators.distributions import (
    quantile_bounds,
    coarsen_to_bounds,
    range_partition_by_value,
    compute_quantiles,
    count_values,
)
from recolake.operators.frames import (
    combine_summaries,
    create_small_dataframe,
    union_with_label,
    with_share,
)
from recolake.plans.merged import MergedTables
from recolake.sources.scratch import materialize

HIGH_RATING, LOW_RATING = 4.0, 2.0
IMPLICIT_LIKE_THRESHOLD = 3.5
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
RATING_BINS = 10
DENSITY_POINTS = 200

# HLL sketches with 2**14 registers have about 0.8% error; the median's rank error is at most 0.1%.
_SKETCH_BITS = 14
_MEDIAN_ACCURACY = 1000


def describe_columns(df: DataFrame) -> DataFrame:
    """Compute summary statistics and exact quartiles of each numeric column's finite values.

    The first pass also bounds the quartiles, so the second shuffles only the values near them.
    """
    values = {name: finite_or_null(name).cast("double") for name in df.columns}
    summaries = union_with_label(
        "series", {name: _summarize_column(df, value) for name, value in values.items()}
    )
    rows = summaries.collect()
    counts = {
        row.series: count_values(df, coarsen_to_bounds(values[row.series], row.bounds))
        for row in rows
    }
    quartiles = compute_quantiles(
        range_partition_by_value(union_with_label("series", counts)), **QUARTILES
    )
    stats = create_small_dataframe(df.sparkSession, rows, summaries.schema)
    return stats.join(quartiles, "series", "left").select(
        col("series").alias("column_name"),
        *(
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        ),
    )


def count_ratings_by_value(ratings: DataFrame) -> DataFrame:
    """Return the count and share of each rating value."""
    finite_ratings = ratings.where(finite_or_null("rating").isNotNull())
    counts = finite_ratings.groupBy("rating").agg(count("*").alias("rating_count"))
    return with_share(counts, "rating_count", "rating_share")


def summarize_rating_bias(ratings: DataFrame) -> DataFrame:
    """Return one row with the mean, the median and the shares of all rows rated high and low."""
    rating = finite_or_null("rating")
    shares = ratings.agg(
        count("*").alias("total_rows"),
        avg(rating).alias("mean_rating"),
        try_divide(count_if(rating >= HIGH_RATING), count("*")).alias("high_share"),
        try_divide(count_if(rating <= LOW_RATING), count("*")).alias("low_share"),
    )
    median = compute_quantiles(
        range_partition_by_value(_count_rating_values(ratings)), median_rating=0.5
    ).drop("series")
    return combine_summaries(shares, median).select(
        "total_rows", "mean_rating", "median_rating", "high_share", "low_share"
    )


def compute_rating_histogram(
    ratings: DataFrame, num_bins: int = RATING_BINS
) -> DataFrame:
    """Count ratings in equal-width bins."""
    histogram = distributions.compute_histogram(
        materialize(_count_rating_values(ratings)), num_bins
    )
    return histogram.drop("series").withColumnRenamed("n", "rating_count")


def estimate_rating_density(
    ratings: DataFrame, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate a smooth density curve between the minimum and maximum rating."""
    density = distributions.estimate_density(
        materialize(_count_rating_values(ratings)), num_points
    )
    return density.drop("series").withColumnRenamed("grid_value", "grid_rating")


def implicit_label() -> Column:
    """Return 1 for ratings at or above `IMPLICIT_LIKE_THRESHOLD`, otherwise 0."""
    return (
        when(finite_or_null("rating") >= IMPLICIT_LIKE_THRESHOLD, 1)
        .otherwise(0)
        .alias("implicit_label")
    )


def compute_implicit_feedback_shares(ratings: DataFrame) -> DataFrame:
    """Compute the class balance of the binary implicit feedback labels."""
    counts = ratings.groupBy(implicit_label()).agg(count("*").alias("row_count"))
    return with_share(counts, "row_count", "row_share")


def aggregate_ratings_by_year(merged: MergedTables) -> DataFrame:
    """Compute the yearly count and mean of the merged ratings, along with the overall mean."""
    counts = merged.ratings.groupBy("movie_id", "rating_year").agg(
        count(finite_or_null("rating")).alias("rating_count"),
        F.sum(finite_or_null("rating")).alias("stars"),
    )
    yearly_totals = (
        merged.with_copies(counts)
        .groupBy("rating_year")
        .agg(
            *(
                F.sum(col(name) * col("copies")).alias(name)
                for name in ("rating_count", "stars")
            )
        )
    )
    overall_mean = yearly_totals.agg(
        try_divide(F.sum("stars"), F.sum("rating_count"))
    ).scalar()
    return yearly_totals.dropna(subset="rating_year").select(
        "rating_year",
        "rating_count",
        try_divide("stars", "rating_count").alias("avg_rating"),
        overall_mean.alias("overall_mean"),
    )


def aggregate_ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and mean per calendar month, for batch or streaming input."""
    rating_date = utc_date(col("rated_at"))
    return (
        ratings.where(rating_date.isNotNull() & finite_or_null("rating").isNotNull())
        .groupBy(
            year(rating_date).alias("rating_year"),
            month(rating_date).alias("rating_month"),
        )
        .agg(count("*").alias("rating_count"), avg("rating").alias("avg_rating"))
    )


def estimate_yearly_stats(ratings: DataFrame) -> DataFrame:
    """Estimate distinct users, distinct movies and median rating per year in a single pass."""

    def approx_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_BITS))

    median = percentile_approx(
        finite_or_null("rating").cast("double"), 0.5, _MEDIAN_ACCURACY
    )
    return (
        ratings.withColumn("rating_year", year(utc_date(col("rated_at"))))
        .dropna(subset="rating_year")
        .groupBy("rating_year")
        .agg(
            count("*").alias("row_count"),
            approx_distinct("user_id").alias("approx_users"),
            approx_distinct("movie_id").alias("approx_movies"),
            median.alias("approx_median"),
        )
    )


def _count_rating_values(ratings: DataFrame) -> DataFrame:
    return union_with_label(
        "series", {"rating": count_values(ratings, finite_or_null("rating"))}
    )


def _summarize_column(df: DataFrame, value: Column) -> DataFrame:
    return df.select(value.alias("value")).agg(
        count("value").alias("value_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        quantile_bounds(col("value"), QUARTILES.values()).alias("bounds"),
    )
