"""Serve recommendation requests in batch and build the option lists for UI selectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    greatest,
    least,
    lit,
    log1p,
    nullif,
    rint,
    sort_array,
    struct,
    substring,
)

from recolake.functions.arrays import literal_array
from recolake.functions.genres import genre_text
from recolake.operators.frames import (
    combine_summaries,
    create_small_dataframe,
    explode_with_rank,
)
from recolake.operators.joins import broadcast_if_small, join_details, join_lookup
from recolake.operators.ranking import number_rows, top_per_group
from recolake.operators.sizing import materialize_if_large
from recolake.plans.als import FactorModel
from recolake.plans.movies import MOVIE_DETAIL_COLUMNS
from recolake.plans.ratings import RATING_KEY
from recolake.plans.split import is_active
from recolake.sources.scratch import materialize

CARD_COLUMNS = (
    "title",
    "release_date",
    "runtime_minutes",
    "genre_text",
    "overview_short",
)

# Bounds and default for a request's `top_k`.
MIN_LENGTH, DEFAULT_LENGTH, MAX_LENGTH = 5, 10, 20

# Over-fetch factor and minimum candidate count for on-demand ranking, before dropping rated movies.
CANDIDATES_PER_PLACE, MIN_CANDIDATES = 6, 100

LIKED_BUCKET_GROWTH_FACTOR = 32
USER_HISTORY_LIMIT = 10
DISPLAY_DECIMALS = 4
MAX_DISPLAY_CHARS = 240


def with_list_length(requests: DataFrame) -> DataFrame:
    """Add a `length` column: `top_k` clamped to the allowed range, or the default if null."""
    requested_length = coalesce("top_k", lit(DEFAULT_LENGTH))
    length = least(greatest(requested_length, lit(MIN_LENGTH)), lit(MAX_LENGTH))
    return requests.withColumn("length", length)


def list_length(top_k: int | None) -> int:
    """Return the list length for a single request, using the same rules as `with_list_length`."""
    return DEFAULT_LENGTH if top_k is None else min(max(top_k, MIN_LENGTH), MAX_LENGTH)


def filter_requests_by_mode(requests: DataFrame, mode: str) -> DataFrame:
    """Filter requests to one serving mode and add their list `length`."""
    return with_list_length(requests.where(col("serve_mode") == mode))


def get_liked_count_buckets(max_liked: int) -> list[tuple[int, int]]:
    """Return inclusive bucket ranges for the number of liked movies, up to `max_liked`.

    Each liked movie can occupy a result slot, which increases the search depth. Requests are
    searched per bucket so that a few with very many likes do not increase the depth for the rest.
    """
    buckets = [(0, min(max_liked, LIKED_BUCKET_GROWTH_FACTOR))]
    while (upper_bound := buckets[-1][1]) < max_liked:
        buckets.append(
            (upper_bound + 1, min(max_liked, upper_bound * LIKED_BUCKET_GROWTH_FACTOR))
        )
    return buckets


def movie_cards(movies: DataFrame) -> DataFrame:
    """Select and format the movie columns displayed in result lists."""
    return movies.select(
        "movie_id",
        "title",
        "release_date",
        rint("runtime").cast("int").alias("runtime_minutes"),
        genre_text("genre_list").alias("genre_text"),
        substring("overview", 1, MAX_DISPLAY_CHARS).alias("overview_short"),
    )


def with_movie_cards(results: DataFrame, movies: DataFrame) -> DataFrame:
    """Join the movie card columns onto each result row."""
    enriched = join_details(results, movie_cards(movies), "movie_id")
    return enriched.select(*results.columns, *CARD_COLUMNS)


def serve_from_stored_lists(
    requests: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Serve hybrid requests from each user's top precomputed recommendations."""
    hybrid_requests = filter_requests_by_mode(requests, "hybrid").select(
        "request_id", "user_id", "length"
    )
    max_lengths = hybrid_requests.groupBy("user_id").agg(
        F.max("length").alias("longest")
    )
    top_recs = (
        recommendations.join(broadcast_if_small(max_lengths), "user_id")
        .where(col("rec_rank") <= col("longest"))
        .select(
            *RATING_KEY,
            "rec_rank",
            F.round("hybrid_score", DISPLAY_DECIMALS).alias("shown"),
        )
    )
    results = join_lookup(hybrid_requests, materialize_if_large(top_recs), "user_id")
    return results.where(col("rec_rank") <= col("length")).select(
        "request_id",
        "movie_id",
        "user_id",
        "rec_rank",
        col("shown").alias("hybrid_score"),
    )


def serve_from_model(
    requests: DataFrame, model: FactorModel, ratings: DataFrame
) -> DataFrame:
    """Serve on-demand requests with the model's top movies that the user has not rated.

    Each user is scored once, at the maximum list length, regardless of their number of requests.
    """
    model_requests = filter_requests_by_mode(requests, "als_model").select(
        "request_id", "user_id", "length"
    )
    users = materialize(model_requests.select("user_id").dropna().distinct())
    max_depth = max(CANDIDATES_PER_PLACE * MAX_LENGTH, MIN_CANDIDATES)
    rated = join_lookup(ratings.select(*RATING_KEY), users, "user_id", "left_semi")
    prediction = F.round("predicted_rating", DISPLAY_DECIMALS).alias("predicted_rating")
    candidate = struct(col("rec_rank").alias("place"), "movie_id", prediction)
    candidates = (
        model.top_movies(max_depth, users)
        .join(rated, RATING_KEY, "left_anti")
        .groupBy("user_id")
        .agg(sort_array(collect_list(candidate)).alias("offers"))
    )

    depth = greatest(CANDIDATES_PER_PLACE * col("length"), lit(MIN_CANDIDATES))
    top_candidates = F.slice(
        F.filter("offers", lambda x: x["place"] <= depth), 1, col("length")
    )
    rec_lists = (
        join_lookup(model_requests, materialize(candidates), "user_id")
        .withColumn("offers", top_candidates)
        .select("request_id", "user_id", "offers.movie_id", "offers.predicted_rating")
    )
    return explode_with_rank(
        rec_lists, "rec_rank", "movie_id", "predicted_rating"
    ).select("request_id", "movie_id", "user_id", "rec_rank", "predicted_rating")


def serve_single_user(
    user_id: int, length: int, model: FactorModel, user_ratings: DataFrame
) -> DataFrame:
    """Serve a single user as `serve_from_model` does, without a shuffle or a write."""
    candidates = model.top_movies_of(
        user_id, max(CANDIDATES_PER_PLACE * length, MIN_CANDIDATES)
    )
    is_candidate = array_contains(
        literal_array([m for m, _ in candidates], "bigint"), col("movie_id")
    )
    rated_ids = {
        row.movie_id
        for row in user_ratings.where(is_candidate).select("movie_id").collect()
    }
    top_recs = [candidate for candidate in candidates if candidate[0] not in rated_ids][
        :length
    ]
    return create_small_dataframe(
        user_ratings.sparkSession,
        [
            (movie_id, user_id, rank, rating)
            for rank, (movie_id, rating) in enumerate(top_recs, 1)
        ],
        "movie_id bigint, user_id bigint, rec_rank int, predicted_rating double",
    ).withColumn("predicted_rating", F.round("predicted_rating", DISPLAY_DECIMALS))


def get_user_history(
    ratings: DataFrame, movies: DataFrame, limit: int = USER_HISTORY_LIMIT
) -> DataFrame:
    """Return each user's most recent ratings with movie details."""
    order = [desc_nulls_last("rated_at"), "movie_id"]
    recent = top_per_group(ratings, ["user_id"], order, limit, "history_rank").select(
        "user_id", "history_rank", "movie_id", "rating", "rated_at"
    )
    display_cols = ("title", "release_date", "genre_text")
    details = movie_cards(movies).select("movie_id", *display_cols)
    return join_details(recent, details, "movie_id").select(
        *recent.columns, *display_cols
    )


def popularity_score() -> Column:
    """Return `avg_rating` weighted by `log1p(rating_count)`."""
    return (col("avg_rating") * log1p("rating_count")).alias("popularity_score")


def compute_movie_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every rated movie with its popularity score and details."""
    rating_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("rating_count"), avg("rating").alias("avg_rating")
    )
    return rating_stats.join(movies, "movie_id").select(
        *rating_stats.columns,
        popularity_score(),
        *MOVIE_DETAIL_COLUMNS,
        genre_text("genre_list").alias("genre_text"),
    )


def build_user_directory(ratings: DataFrame) -> DataFrame:
    """List all users in id order, flagging those eligible for hybrid recommendations."""
    numbered = number_rows(
        ratings.groupBy("user_id").count(), ["user_id"], "list_position"
    )
    return numbered.select(
        "user_id", "list_position", is_active("count").alias("hybrid_eligible")
    )


def get_users_with_recommendations(recommendations: DataFrame) -> DataFrame:
    """List users who have stored hybrid recommendations in id order, with their list lengths."""
    lengths = recommendations.groupBy("user_id").agg(count("*").alias("list_length"))
    numbered = number_rows(lengths, ["user_id"], "list_position")
    return numbered.select("user_id", "list_position", "list_length")


def build_movie_labels(movies: DataFrame) -> DataFrame:
    """Build a unique display label for every movie, numbered in title order."""
    release_date = coalesce(nullif("release_date", lit("")), lit("unknown"))
    label = concat("title", lit(" ("), release_date, lit(") - "), "movie_id")
    labelled = movies.select("movie_id", label.alias("movie_label"), "title")
    return number_rows(labelled, ["title", "movie_id"], "list_position").drop("title")


def get_distinct_genres(movies: DataFrame) -> DataFrame:
    """Return the catalog's distinct genres, numbered in alphabetical order."""
    genres = movies.select(explode("genre_list").alias("genre")).distinct()
    return number_rows(genres, ["genre"], "list_position")


def compute_catalog_counts(
    ratings: DataFrame, recommendations: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return one row with counts of users, users with hybrid recommendations, and movies."""
    return combine_summaries(
        ratings.agg(count_distinct("user_id").alias("total_users")),
        recommendations.agg(count_distinct("user_id").alias("hybrid_users")),
        movies.agg(count("*").alias("total_movies")),
    )
