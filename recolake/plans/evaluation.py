"""Evaluate the model and the hybrid recommendations on each user's held-out latest ratings."""

from bisect import bisect
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    signum,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from recolake.errors import NoRecommendationsError
from recolake.functions.numbers import safe_divide, sparsity, total
from recolake.functions.scores import round_score, rank_discount
from recolake.operators.frames import (
    combine_summaries,
    create_small_dataframe,
    union_all,
)
from recolake.plans.als import FactorModel
from recolake.plans.hybrid import (
    LIMIT_COLUMNS,
    SCORE_COLUMNS,
    blend,
    explode_recommendations,
)
from recolake.plans.neighbours import NeighbourLists
from recolake.plans.pools import NEGATIVES
from recolake.plans.predictors import Predictor, error_aggregates
from recolake.plans.ratings import RATING_KEY
from recolake.plans.split import is_liked_test, is_training, liked_test_movies
from recolake.session import brief_shuffles
from recolake.settings import BlendSettings
from recolake.sources.scratch import brief_scratch, new_scratch_path, write_parquet

HIT_RANKS = (1, 5, 10, 20)
TOP_K = 20

# Sentinels: the score of a pool movie that was not recommended, and the rank of a positive
# without a pool.
UNLISTED_SCORE = -1.0
MISSED_RANK = NEGATIVES + 1

COMPARED_COLLAB_LIMITS = (1000, 2000)
COMPARED_SEED_LIMITS = (10, 20)

# Heuristic grade thresholds and labels for each metric.
GRADE_SCALES = {
    "rmse": ((0.8, 1.0, 1.2), ("excellent", "good", "fair", "poor")),
    "hit_at_20": ((0.1, 0.2, 0.3), ("poor", "fair", "good", "excellent")),
}


def grade(metric: str, value: float | None) -> str | None:
    """Return the grade for a value, or None if it is missing or the metric has no thresholds."""
    if metric not in GRADE_SCALES or value is None:
        return None
    thresholds, labels = GRADE_SCALES[metric]
    return labels[bisect(thresholds, value)]


def compute_prediction_errors(test: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row with the prediction count and error metrics for the test set."""
    predictions = model.predict(test.select(*RATING_KEY, "rating"))
    metrics = error_aggregates(col("predicted_rating") - col("rating"))
    return predictions.agg(*(expr.alias(name) for name, expr in metrics.items()))


def evaluate_model(split: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row with rating matrix statistics, test errors and the number of users covered."""
    per_movie = split.groupBy("movie_id").agg(
        F.count("*").alias("ratings"),
        count_if(col("row_num") == 1).alias("first_ratings"),
    )
    num_users = total("first_ratings")
    num_movies = F.count("*")
    num_ratings = total("ratings")
    matrix_stats = per_movie.agg(
        num_users.alias("num_users"),
        num_movies.alias("num_items"),
        num_ratings.alias("num_ratings"),
        sparsity(num_ratings, num_users, num_movies).alias("sparsity"),
    )
    # Every user with factors can get recommendations, so count them without generating any.
    user_coverage = model.factors.agg(
        count_if(col("side") == "user").alias("users_with_recs")
    )
    return combine_summaries(
        matrix_stats,
        compute_prediction_errors(split.where(~is_training()), model),
        user_coverage,
    )


def compute_sampled_ranking_metrics(
    split: DataFrame,
    pool: DataFrame,
    recommendations: DataFrame,
    hits_need_score: bool = False,
) -> DataFrame:
    """Return one row with Hit@K and NDCG, ranking each user's positives within their pool.

    Only users with recommendations are evaluated. Unscored movies tie and are ordered by id, so an
    unscored positive can count as a hit by chance unless `hits_need_score` is set.
    """
    if recommendations.isEmpty():
        raise NoRecommendationsError("There are no hybrid recommendations to evaluate.")
    positives = liked_test_movies(split).select(
        *RATING_KEY, lit(True).alias("is_positive")
    )
    # Collect each short list into a map so the join, window and aggregation share one shuffle.
    entries = collect_list(struct("movie_id", round_score("hybrid_score")))
    score_maps = recommendations.groupBy("user_id").agg(
        map_from_entries(entries).alias("scores")
    )
    # Pools are also small, so shuffle them as id arrays instead of one row per movie.
    pools = (
        positives.unionByName(pool.where(~col("is_positive")))
        .groupBy("user_id")
        .agg(
            array(_collect_pool_movie_ids(True), _collect_pool_movie_ids(False)).alias(
                "members"
            )
        )
    )
    pool_movies = (
        pools.join(score_maps, "user_id")
        .select("user_id", "scores", inline("members"))
        .withColumn("movie_id", explode("movie_ids"))
        .select(
            *positives.columns,
            try_element_at("scores", "movie_id").alias("hybrid_score"),
        )
    )

    has_score = isnotnull("hybrid_score")
    score = coalesce("hybrid_score", lit(UNLISTED_SCORE))
    rank_window = Window.partitionBy("user_id").orderBy(score.desc(), "movie_id")
    pool_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_rankable = bool_or(~col("is_positive")).over(pool_window)
    if hits_need_score:
        is_rankable &= has_score
    ranked = pool_movies.withColumn(
        "rank", when(is_rankable, row_number().over(rank_window)).otherwise(MISSED_RANK)
    )

    rank = col("rank")
    gains = {f"hit_at_{k}": count_if(rank <= k) for k in HIT_RANKS}
    gains[f"ndcg_at_{TOP_K}"] = F.sum(when(rank <= TOP_K, rank_discount(rank)))
    per_user = (
        ranked.where("is_positive")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("positives"),
            count_if(has_score).alias("listed"),
            *(gain.alias(name) for name, gain in gains.items()),
        )
    )
    return per_user.agg(
        total("positives").alias("positives_evaluated"),
        F.count("*").alias("users_evaluated"),
        safe_divide(F.sum("listed"), F.sum("positives")).alias("positive_scored_rate"),
        safe_divide(count_if(col("listed") > 0), F.count("*")).alias(
            "user_retrieval_rate"
        ),
        *(safe_divide(F.sum(name), F.sum("positives")).alias(name) for name in gains),
    )


def _collect_pool_movie_ids(is_positive: bool) -> Column:
    """Return an aggregate that collects a pool's positive or negative `movie_ids`."""
    ids = collect_list(when(col("is_positive") == is_positive, col("movie_id")))
    return struct(lit(is_positive).alias("is_positive"), ids.alias("movie_ids"))


def candidate_coverage(
    split: DataFrame,
    recommendations: DataFrame,
    blended: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute coverage of liked test movies at each stage, overall or grouped by `by`.

    Only users with recommendations are included. `blended` is the `blend` output that
    `recommendations` was exploded from.
    """
    targets = split.where(is_liked_test()).select(*RATING_KEY)
    per_user = (
        blended.where(size("movie_id") > 0)
        .join(targets.groupBy("user_id").agg(F.count("*").alias("targets")), "user_id")
        .select(*by, "targets", "liked_candidates")
    )
    # Only a flag per source is needed; the scores themselves would dominate the shuffle size.
    source_flags = (
        (col(f"{source}_score") > 0).alias(f"by_{source}")
        for source in ("collab", "content")
    )
    recommended = recommendations.select(*by, *RATING_KEY, "rec_rank", *source_flags)
    # Use an inner join because Spark would push a semi join below the projection above.
    hits = recommended.join(targets.distinct(), RATING_KEY)
    coverage_counts = {
        "candidate_coverage": F.sum("liked_candidates"),
        "any_hybrid_coverage": F.count("rec_rank"),
        "collab_only_coverage": count_if("by_collab"),
        "content_only_coverage": count_if("by_content"),
        "top_k_coverage": count_if(col("rec_rank") <= TOP_K),
    }
    mean_rank = avg(when(col("rec_rank") <= TOP_K, col("rec_rank")))
    return (
        union_all([per_user, hits])
        .groupBy(*by)
        .agg(
            total("targets").alias("total_test_items"),
            F.count("targets").alias("unique_test_users"),
            *(
                safe_divide(count, F.sum("targets")).alias(name)
                for name, count in coverage_counts.items()
            ),
            coalesce(mean_rank, lit(0.0)).alias("avg_rank_in_top_k"),
        )
    )


def compare_blend_limits(
    split: DataFrame,
    predictor: Predictor,
    neighbours: NeighbourLists,
    settings: BlendSettings,
    collab_limits: Sequence[int] = COMPARED_COLLAB_LIMITS,
    seed_limits: Sequence[int] = COMPARED_SEED_LIMITS,
) -> DataFrame:
    """Compute coverage of liked test movies for each pair of collaborative and seed limits."""
    spark = split.sparkSession
    output_path = new_scratch_path(spark, "rows")
    # Coverage only checks whether a score is positive, and signs compress very well.
    signs = {
        name: transform(name, lambda score: signum(score)) for name in SCORE_COLUMNS
    }
    with brief_scratch(spark), brief_shuffles(spark):
        hybrid_lists = blend(
            split, predictor, neighbours, settings, collab_limits, seed_limits
        )
        blended = write_parquet(hybrid_lists.withColumns(signs), output_path).frame
    limit_grid = create_small_dataframe(
        spark, product(collab_limits, seed_limits), "collab_limit int, seed_limit int"
    )
    coverage = candidate_coverage(
        split,
        explode_recommendations(blended, *LIMIT_COLUMNS),
        blended,
        by=LIMIT_COLUMNS,
    )
    metric_columns = (
        "total_test_items",
        "candidate_coverage",
        "top_k_coverage",
        "avg_rank_in_top_k",
    )
    return (
        limit_grid.join(coverage, list(LIMIT_COLUMNS), "left")
        .select(*LIMIT_COLUMNS, *metric_columns)
        .fillna(0)
    )
