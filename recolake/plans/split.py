"""Split each user's ratings chronologically and select users and movies for downstream steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    greatest,
    least,
    lit,
    stddev_pop,
    when,
)

from recolake.functions.randomness import draw, uniform
from recolake.functions.scores import scaled
from recolake.operators.ranking import top_per_group, with_group_aggregates
from recolake.settings import SplitSettings

# Minimum number of rated movies for a user to be active and get hybrid recommendations.
MIN_INTERACTIONS = 5

# Minimum rating for a held-out movie to count as liked, and the maximum positives per user.
LIKED_RATING_THRESHOLD = 3.0
POSITIVES_PER_USER = 3

# Sample sizes for trial runs and quick evaluations.
USER_SAMPLE_SIZE = 400
TEST_SAMPLE_FRACTION = 0.2


def is_training() -> Column:
    """Check whether a row belongs to the training set."""
    return col("split_name") == "train"


def is_liked_test() -> Column:
    """Check whether a row is in the test set and rated at least `LIKED_RATING_THRESHOLD`."""
    return ~is_training() & (col("rating") >= LIKED_RATING_THRESHOLD)


def is_active(count_col: str) -> Column:
    """Check whether the interaction count in `count_col` qualifies for hybrid recommendations."""
    return col(count_col) >= MIN_INTERACTIONS


def chronological_split(
    ratings: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Split each user's ratings chronologically into train and test sets, and mean-centre them.

    Every user has at least one training row, and users with two or more ratings have a test row.
    """
    numbered = with_group_aggregates(
        ratings.select("user_id", "movie_id", "rating", "rated_at"),
        "user_id",
        {"user_event_count": count("*"), "user_mean": avg("rating")},
        numbering=("row_num", [asc_nulls_first("rated_at"), "movie_id"]),
    )
    event_count = col("user_event_count")
    cutoff = greatest(
        lit(1), least(event_count - 1, floor(event_count * settings.train_share))
    )
    split_name = when(col("row_num") <= cutoff, "train").otherwise("test")
    split = numbered.withColumns({"eval_cutoff": cutoff, "split_name": split_name})
    if settings.mean_of_training_only:
        training_mean = avg(when(is_training(), col("rating")))
        split = with_group_aggregates(
            split.drop("user_mean"), "user_id", {"user_mean": training_mean}
        )
    return split.select(
        *("user_id", "movie_id", "rating", "rated_at"),
        *("user_event_count", "row_num", "eval_cutoff", "split_name", "user_mean"),
        (col("rating") - col("user_mean")).alias("rating_norm"),
    )


def compute_user_means(
    ratings: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Compute the per-user mean used to centre ratings."""
    if settings.mean_of_training_only:
        ratings = chronological_split(ratings, settings).where(is_training())
    return ratings.groupBy("user_id").agg(avg("rating").alias("user_mean"))


def get_active_users(ratings: DataFrame) -> DataFrame:
    """Return users with enough ratings for hybrid recommendations."""
    return (
        ratings.groupBy("user_id")
        .agg(
            count("*").alias("interaction_count"),
            F.max("rated_at").alias("last_rated_at"),
        )
        .where(is_active("interaction_count"))
    )


def sample_users(users: DataFrame, size: int = USER_SAMPLE_SIZE) -> DataFrame:
    """Return a deterministic random sample of up to `size` users."""
    return users.orderBy(draw("user_id"), "user_id").limit(size)


def sample_test_rows(
    split: DataFrame, fraction: float = TEST_SAMPLE_FRACTION
) -> DataFrame:
    """Return a deterministic sample that includes each test row with probability `fraction`."""
    sampled = split.where(~is_training() & (uniform("user_id", "movie_id") < fraction))
    return sampled.select("user_id", "movie_id", "rating", "user_mean", "rating_norm")


def filter_to_active_users(split: DataFrame) -> DataFrame:
    """Filter to active users. Each row already has `user_event_count`, so no join is needed."""
    return split.where(is_active("user_event_count"))


def seen_movies(split: DataFrame) -> DataFrame:
    """Return active users' training movies, which are excluded from their recommendations."""
    training = filter_to_active_users(split).where(is_training())
    return training.select(
        "user_id", "movie_id", col("eval_cutoff").alias("seen_count")
    )


def seed_movies(split: DataFrame, limit: int) -> DataFrame:
    """Return each active user's top-rated training movies, breaking ties by most recent rating."""
    order = [desc("rating"), desc_nulls_last("rated_at"), "movie_id"]
    training = filter_to_active_users(split).where(is_training())
    seeds = top_per_group(training, ["user_id"], order, limit, "seed_rank")
    return seeds.select("user_id", "seed_rank", "movie_id", "rating")


def liked_test_movies(split: DataFrame, limit: int = POSITIVES_PER_USER) -> DataFrame:
    """Return each active user's top-rated liked test movies as positives for ranking evaluation."""
    order = [desc("rating"), desc_nulls_last("rated_at"), desc("movie_id")]
    liked = filter_to_active_users(split).where(is_liked_test())
    positives = top_per_group(liked, ["user_id"], order, limit, "positive_rank")
    return positives.select("user_id", "positive_rank", "movie_id", "rating")


def normalize_scores_per_user(scores: DataFrame, score_col: str) -> DataFrame:
    """Add `scaled_score`, which normalizes `score_col` to [0, 1] per user."""
    moments = {"_mean": avg(score_col), "_deviation": stddev_pop(score_col)}
    scaled_score = scaled(col(score_col), col("_mean"), col("_deviation"))
    return with_group_aggregates(scores, "user_id", moments).select(
        *scores.columns, scaled_score.alias("scaled_score")
    )
