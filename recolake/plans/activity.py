"""Reports on the distribution of raw ratings across users and movies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    first,
    floor,
    format_string,
    greatest,
    least,
    lit,
    struct,
    try_divide,
)

from recolake.functions.numbers import finite_or_null, safe_divide, sparsity, total
from recolake.operators import distributions
from recolake.operators.distributions import (
    range_partition_by_value,
    compute_quantiles,
    count_values,
)
from recolake.operators.frames import expand_rows, combine_summaries, union_with_label
from recolake.operators.ranking import RangePartitionedRows, number_rows, top_rows

ENTITY_TYPES = ("user", "movie")
ACTIVITY_BINS = 60
COLD_START_THRESHOLDS = (5, 10, 20)
MATRIX_SIZE = 40


def count_ratings_per_entity(ratings: DataFrame, side: str) -> DataFrame:
    """Count the finite ratings of each user or movie, keyed by `entity_id`. Counts may be 0."""
    return (
        ratings.dropna(subset=f"{side}_id")
        .groupBy(col(f"{side}_id").alias("entity_id"))
        .agg(count(finite_or_null("rating")).alias("rating_count"))
    )


def summarize_dataset(ratings: DataFrame) -> DataFrame:
    """Return one row with the rating matrix size and sparsity, mean activity and rating stats."""
    rating = finite_or_null("rating").cast("double")
    rating_stats = ratings.agg(
        count("*").alias("total_ratings"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
        avg(rating).alias("mean_rating"),
    )
    entity_stats = [
        count_ratings_per_entity(ratings, side).agg(
            count("*").alias(f"total_{side}s"),
            avg("rating_count").alias(f"avg_per_{side}"),
        )
        for side in ENTITY_TYPES
    ]
    count_columns = ("total_ratings", "total_users", "total_movies")
    return combine_summaries(rating_stats, *entity_stats).select(
        *count_columns,
        sparsity(*map(col, count_columns)).alias("sparsity"),
        *("avg_per_user", "avg_per_movie", "min_rating", "max_rating", "mean_rating"),
    )


def rank_by_rating_count(ratings: DataFrame) -> DataFrame:
    """Rank users and movies separately by descending rating count."""
    counts = union_with_label(
        "side", {side: count_ratings_per_entity(ratings, side) for side in ENTITY_TYPES}
    )
    return number_rows(
        counts, [desc("rating_count"), "entity_id"], "tail_rank", by=["side"]
    )


def compute_activity_histogram(
    ratings: DataFrame, bins: int = ACTIVITY_BINS
) -> DataFrame:
    """Compute histograms of rating counts per user and per movie, with their means and medians."""
    counts = {
        side: count_values(count_ratings_per_entity(ratings, side), col("rating_count"))
        for side in ENTITY_TYPES
    }
    partitioned = range_partition_by_value(union_with_label("series", counts))
    means = partitioned.rows.groupBy("series").agg(
        distributions.mean().alias("mean_count")
    )
    stats = means.join(compute_quantiles(partitioned, median_count=0.5), "series")
    histogram = distributions.compute_histogram(partitioned.rows, bins).join(
        stats, "series"
    )
    return histogram.withColumnsRenamed({"series": "side", "n": "entity_count"})


def compute_cold_start_shares(
    ratings: DataFrame, thresholds: Sequence[int] = COLD_START_THRESHOLDS
) -> DataFrame:
    """Compute the count and share of users and movies with fewer ratings than each threshold."""

    def summarize_below_threshold(side: str, threshold: int) -> Column:
        cold_count = count_if(col("rating_count") < threshold)
        return struct(
            cold_count.alias(f"cold_{side}s"),
            try_divide(cold_count, count("*")).alias(f"cold_{side}_share"),
        ).alias(f"{side}_{threshold}")

    summaries = (
        count_ratings_per_entity(ratings, side).agg(
            *(summarize_below_threshold(side, n) for n in thresholds)
        )
        for side in ENTITY_TYPES
    )
    rows = [
        {"threshold": n, **{side: col(f"{side}_{n}") for side in ENTITY_TYPES}}
        for n in thresholds
    ]
    return expand_rows(combine_summaries(*summaries), rows).select(
        "threshold", "user.*", "movie.*"
    )


def compute_popularity_concentration(ratings: DataFrame) -> DataFrame:
    """Compute each movie popularity band's share of all rating rows.

    Movies with equal counts are interchangeable, so only the distinct counts are sorted.
    """
    counts = union_with_label(
        "series",
        {
            "movie": count_values(
                count_ratings_per_entity(ratings, "movie"), col("rating_count")
            )
        },
    )
    cumulative_counts = RangePartitionedRows(
        counts, [desc("value")], by=["series"]
    ).running_total("n")
    num_movies = col("total")
    hundredth, tenth, half = (floor(num_movies / divisor) for divisor in (100, 10, 2))
    # Each band is a rank range with an exclusive lower bound and an inclusive upper bound.
    bands = {
        "top_1": (lit(0), hundredth),
        "top_10": (lit(0), tenth),
        "top_2_to_10": (hundredth, tenth),
        "top_11_to_50": (tenth, half),
        "bottom_50": (num_movies - half, num_movies),
    }

    def summarize_band(lower: Column, upper: Column) -> Column:
        start = col("running") - col("n")
        end = col("running")
        overlap = greatest(least(end, upper) - greatest(start, lower), lit(0))
        return struct(
            total(overlap).alias("movie_count"),
            total(overlap * col("value").cast("bigint")).alias("rating_count"),
        )

    summary = combine_summaries(
        cumulative_counts.agg(
            *(summarize_band(*bounds).alias(band) for band, bounds in bands.items())
        ),
        ratings.agg(count("*").alias("rows")),
    )
    rows = [{"band": band, "held": col(band), "rows": col("rows")} for band in bands]
    return expand_rows(summary, rows).select(
        "band", "held.*", safe_divide("held.rating_count", "rows").alias("rating_share")
    )


def interaction_matrix(ratings: DataFrame, size: int = MATRIX_SIZE) -> DataFrame:
    """Return the mean rating per rated pair among the most active users and most rated movies."""
    cells = ratings.where(finite_or_null("rating").isNotNull())
    for side in ENTITY_TYPES:
        key = f"{side}_id"
        counts = ratings.dropna(subset=key).groupBy(key).count()
        top_entities = top_rows(
            counts, [desc("count"), key], size, f"{side}_rank"
        ).drop("count")
        cells = cells.join(broadcast(top_entities), key)
    return cells.groupBy("user_id", "movie_id", "user_rank", "movie_rank").agg(
        avg("rating").alias("avg_rating")
    )


def pivot_interaction_matrix(cells: DataFrame, size: int = MATRIX_SIZE) -> DataFrame:
    """Pivot `interaction_matrix` to one row per user and one column per movie, named by rank."""
    column_name = format_string("movie_%02d", "movie_rank")
    return (
        cells.withColumn("movie", column_name)
        .groupBy("user_id", "user_rank")
        .pivot("movie", [f"movie_{rank:02d}" for rank in range(1, size + 1)])
        .agg(first("avg_rating"))
    )
