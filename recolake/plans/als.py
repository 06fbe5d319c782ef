"""Collaborative filtering with alternating least squares on ratings mean-centred per user."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    desc,
    format_string,
    lit,
    size,
)
from pyspark.sql.types import StructType

from recolake.errors import RecolakeError
from recolake.functions.arrays import dot, literal_array
from recolake.functions.scores import round_score
from recolake.operators.arrow import arrow_schema
from recolake.operators.blocks import (
    BLOCK_COLUMN,
    MAX_PARTITIONS,
    hash_to_block,
    estimate_num_blocks,
)
from recolake.operators.frames import create_small_dataframe, union_with_label
from recolake.operators.joins import broadcast_if_small, join_lookup, filter_by_keys
from recolake.operators.least_squares import SIDES, RatingBlocks
from recolake.operators.matching import (
    WORKING_COPIES,
    RankingPlan,
    SearchSpec,
    find_top_matches,
    explode_matches,
    ranking,
)
from recolake.operators.ranking import number_rows
from recolake.operators.scorers import dot_product, dot_product_screen
from recolake.operators.sizing import fits_broadcast, is_small
from recolake.plans.predictors import rmse
from recolake.plans.split import is_training
from recolake.session import run_concurrently
from recolake.settings import AlsSettings
from recolake.sources.files import resolve_task_path
from recolake.sources.scratch import (
    Written,
    new_scratch_path,
    write_parquet,
    write_scratch,
)

# Iterations between factor checkpoints, to limit recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 8

_MODEL_COLUMNS = ("side", "entity_id", "train_count", "user_mean", "factors")
_INT32_MAX = 2**31 - 1
# Maximum number of user-movie pairs whose factors are gathered in memory at once.
_PREDICTION_BATCH_SIZE = 4096


@dataclass(frozen=True)
class FactorModel:
    """A trained model, backed by a stored table of `factors` per `side` and `entity_id`.

    User rows include their `user_mean`, so factors and means always stay in sync.
    """

    factors: DataFrame

    def predict(self, pairs: DataFrame, drop_unknown: bool = False) -> DataFrame:
        """Add `user_mean` and `predicted_rating`, which is null for an unknown user or movie."""
        pairs = pairs.drop("user_mean")
        join_type = "inner" if drop_unknown else "left"
        if not fits_broadcast(self.factors):
            return _predict_in_tiles(pairs, self.factors, drop_unknown)
        with_user_factors = pairs.join(broadcast(self._users()), "user_id", join_type)
        movies = self._movies().toDF("movie_id", "movie_vector")
        prediction = dot("vector", "movie_vector") + col("user_mean")
        return with_user_factors.join(broadcast(movies), "movie_id", join_type).select(
            *pairs.columns, "user_mean", prediction.alias("predicted_rating")
        )

    def top_movies(self, top_n: int, users: DataFrame | None = None) -> DataFrame:
        """Return the top movies by predicted rating for `users`, or for all users by default.

        Movies that a user has already rated are included.
        """
        queries = (
            self._users() if users is None else filter_by_keys(self._users(), users)
        )
        search_spec, num_movies = self._search(queries, top_n)
        movies = self._movies()
        if num_movies > search_spec.piece_rows(movies.sparkSession):
            # Sort by descending vector norm so most later chunks can be pruned for most users.
            with_squared_norms = movies.withColumn("length", dot("vector", "vector"))
            movies = with_squared_norms.orderBy(desc("length")).drop("length")
        matches = find_top_matches(
            queries, movies, search_spec, queries.count(), num_movies
        )
        prediction = col("lift") + col("user_mean")
        return explode_matches(matches, "rec_rank", "movie_id", "lift").select(
            "user_id", "rec_rank", "movie_id", prediction.alias("predicted_rating")
        )

    def top_movies_of(self, user_id: int, top_n: int) -> list[tuple[int, float]]:
        """Return one user's `top_movies` as (movie id, prediction) pairs, using two scans."""
        users = self._users().where(col("user_id") == user_id).collect()
        if not users:
            return []
        lift = round_score(
            dot("vector", literal_array(users[0].vector, "double"))
        ).alias("lift")
        top_matches = (
            self._movies().select("id", lift).orderBy(desc("lift"), "id").take(top_n)
        )
        return [(row.id, row.lift + users[0].user_mean) for row in top_matches]

    def as_mllib(self) -> tuple[ALSModel, DataFrame]:
        """Return an MLlib `ALSModel` and a mapping from `side` and `entity_id` to its `id`.

        The model reads the `user` and `movie` columns and predicts the rating minus `user_mean`.
        """
        indexed = _with_int32_ids(self.factors).frame
        rank = indexed.agg(F.max(size("factors"))).first()[0] or 1
        features = indexed.select(
            "side", col("id").cast("int"), col("factors").alias("features")
        )
        factor_dfs = (
            features.where(col("side") == side).drop("side") for side in SIDES
        )
        java_class = "org.apache.spark.ml.recommendation.ALSModel"
        model = ALSModel(
            ALSModel._new_java_obj(java_class, "recolake", rank, *factor_dfs)
        )
        model.setUserCol("user").setItemCol("movie").setColdStartStrategy("drop")
        return model, indexed.drop("factors")

    def ranking(self, users: DataFrame, depth: int) -> RankingPlan:
        """Implement `Predictor.ranking`. Users unknown to the model are dropped."""
        # Use a sort-merge join, since broadcasting the users would discard their partitioning.
        queries = users.join(self._users().drop("user_mean").hint("merge"), "user_id")
        search_spec, num_movies = self._search(queries, depth)
        return ranking(queries, self._movies(), search_spec, num_movies)

    def _search(self, queries: DataFrame, depth: int) -> tuple[SearchSpec, int]:
        num_movies, rank = (
            self._movies().agg(F.count("*"), F.max(size("vector"))).first()
        )
        passthrough_columns = queries.drop("user_id", "vector").columns
        row_bytes = 8 + 4 * (rank or 0)
        search_spec = SearchSpec(
            dot_product,
            depth,
            "user_id",
            row_bytes,
            passthrough_columns,
            dot_product_screen,
        )
        return search_spec, num_movies

    def _users(self) -> DataFrame:
        return self.factors.where(col("side") == "user").select(
            col("entity_id").alias("user_id"),
            "user_mean",
            col("factors").alias("vector"),
        )

    def _movies(self) -> DataFrame:
        return self.factors.where(col("side") == "movie").select(
            col("entity_id").alias("id"), col("factors").alias("vector")
        )


class TrainingSet:
    """The training rows of a split, prepared once and reused across fits.

    Small datasets use Spark's ALS. Large ones use `RatingBlocks` with the same initial factors.
    Both solve each user or movie in a single task, regardless of its row count.
    """

    def __init__(self, split: DataFrame, user_means: DataFrame):
        self._training = split.where(is_training())
        ratings = self._training.select("user_id", "movie_id", "rating_norm")
        self._entities = _with_int32_ids(_entities(ratings, user_means))
        for side in SIDES:
            id_mapping = self._entities.frame.where(col("side") == side).select(
                col("entity_id").alias(f"{side}_id"), col("id").cast("int").alias(side)
            )
            ratings = join_lookup(ratings, id_mapping, f"{side}_id")
        self._rows = ratings.select(*SIDES, "rating_norm")
        self._blocks = None
        if self._entities.rows and not is_small(self._rows):
            self._blocks = RatingBlocks(
                self._rows, self._entities.metrics["largest_id"]
            )

    def fit(self, settings: AlsSettings) -> DataFrame:
        """Train a model and return the factor table to store for a `FactorModel`."""
        if self._blocks and settings.iterations > 0:
            return self._fit_in_blocks(settings, [settings.iterations])[
                settings.iterations
            ]
        if not self._entities.rows:
            empty_df = self._entities.frame.withColumn(
                "factors", array().cast("array<float>")
            )
            return empty_df.select(*_MODEL_COLUMNS)
        model = _build_als_estimator(settings).fit(self._rows)
        factors = union_with_label(
            "side", {"user": model.userFactors, "movie": model.itemFactors}
        )
        return self._as_model(factors.withColumnRenamed("features", "factors"))

    def fit_along(
        self, settings: AlsSettings, iterations: Sequence[int]
    ) -> dict[int, DataFrame]:
        """Fit a model for each iteration count. On large datasets, one run produces them all."""
        if self._blocks and min(iterations, default=0) > 0:
            return self._fit_in_blocks(settings, iterations)
        variants = [replace(settings, iterations=count) for count in iterations]
        return dict(
            zip(
                iterations,
                run_concurrently(self._rows.sparkSession, self.fit, variants),
            )
        )

    def errors(self, model: FactorModel, rank: int) -> DataFrame:
        """Return one row with `train_rows` and `train_rmse` for a model fitted on this data."""
        if not self._blocks:
            predictions = model.predict(
                self._training.select("user_id", "movie_id", "rating")
            )
            error = col("predicted_rating") - col("rating")
            return predictions.agg(
                F.count("*").alias("train_rows"), rmse(error).alias("train_rmse")
            )
        id_mapping = self._entities.frame.select(
            "side", "entity_id", col("id").cast("int")
        )
        indexed_factors = model.factors.join(
            broadcast_if_small(id_mapping), ["side", "entity_id"]
        )
        count, squared_error_sum = self._blocks.squared_errors(indexed_factors, rank)
        metrics = [(count, math.sqrt(squared_error_sum / count))]
        return create_small_dataframe(
            id_mapping.sparkSession, metrics, "train_rows bigint, train_rmse double"
        )

    def _fit_in_blocks(
        self, settings: AlsSettings, iterations: Sequence[int]
    ) -> dict[int, DataFrame]:
        initial_factors = self._start(settings)
        factors_by_iteration = self._blocks.fit(
            initial_factors, settings.rank, settings.regularisation, iterations
        )
        return {
            count: self._as_model(factors)
            for count, factors in factors_by_iteration.items()
        }

    def _as_model(self, factors: DataFrame) -> DataFrame:
        return self._entities.frame.join(factors, ["side", "id"]).select(
            *_MODEL_COLUMNS
        )

    def _start(self, settings: AlsSettings) -> DataFrame:
        """Return the initial user factors of Spark's ALS, which do not depend on the ratings."""
        dummy_ratings = self._entities.frame.where(col("side") == "user").select(
            col("id").cast("int").alias("user"),
            (col("id") % settings.blocks).cast("int").alias("movie"),
            lit(0.0).alias("rating_norm"),
        )
        return (
            _build_als_estimator(settings)
            .setMaxIter(0)
            .fit(dummy_ratings)
            .userFactors.toDF("id", "factors")
        )


def predict_test_ratings(split: DataFrame, model: FactorModel) -> DataFrame:
    """Predict a rating for every test row whose user and movie are known to the model."""
    test_df = split.where(~is_training()).select("user_id", "movie_id", "rating")
    return model.predict(test_df, drop_unknown=True)


def _predict_in_tiles(
    pairs: DataFrame, factors: DataFrame, drop_unknown: bool
) -> DataFrame:
    """Implement `predict` for large models, where a join would shuffle a factor vector per pair.

    Users and movies are hash-partitioned and their factors written once. Pairs are grouped, without
    factors, by user and movie partition, which also spreads a hot user or movie over many tasks.
    """
    spark = pairs.sparkSession
    num_entities, rank = factors.agg(F.count("*"), F.max(size("factors"))).first()
    min_tiles = estimate_num_blocks(
        spark, pairs.count(), WORKING_COPIES * 8 * (len(pairs.columns) + 2)
    )
    min_factor_partitions = estimate_num_blocks(
        spark, num_entities, WORKING_COPIES * 4 * (rank or 0), cores=1
    )
    num_partitions = max(math.ceil(math.sqrt(min_tiles)), min_factor_partitions)
    factors = factors.select("side", "entity_id", "user_mean", "factors")
    written = write_parquet(
        factors.withColumn(
            "part", hash_to_block("entity_id", num_partitions)
        ).repartitionById(num_partitions, "part"),
        new_scratch_path(spark, "factors"),
        ["side", "part"],
        folders=collect_set(format_string("side=%s/part=%d", "side", "part")),
    )
    uri = written.uri
    partition_dirs = set(written.metrics["folders"])
    factor_schema = arrow_schema(
        "entity_id bigint, user_mean double, factors array<float>"
    )

    def read_factors(side: str, part: int) -> pa.Table:
        (filesystem, root), partition_dir = (
            resolve_task_path(uri),
            f"side={side}/part={part}",
        )
        if partition_dir not in partition_dirs:
            return factor_schema.empty_table()
        return pq.read_table(
            f"{root}/{partition_dir}", filesystem=filesystem, use_threads=False
        )

    def predict_tile(tile: pa.Table) -> pa.Table:
        users, movies = map(
            read_factors, SIDES, divmod(tile[BLOCK_COLUMN][0].as_py(), num_partitions)
        )
        return _predict_pairs(
            tile.drop_columns(BLOCK_COLUMN), users, movies, drop_unknown
        )

    user_partition, movie_partition = (
        hash_to_block(col(f"{side}_id").cast("bigint"), num_partitions)
        for side in SIDES
    )
    prediction_schema = StructType.fromDDL("user_mean double, predicted_rating double")
    return (
        pairs.withColumn(
            BLOCK_COLUMN, user_partition * num_partitions + movie_partition
        )
        .repartitionById(min(num_partitions**2, MAX_PARTITIONS), BLOCK_COLUMN)
        .groupBy(BLOCK_COLUMN)
        .applyInArrow(predict_tile, StructType([*pairs.schema, *prediction_schema]))
    )


def _predict_pairs(
    pairs: pa.Table, users: pa.Table, movies: pa.Table, drop_unknown: bool
) -> pa.Table:
    user_indices = pc.index_in(pairs["user_id"].cast("int64"), users["entity_id"])
    movie_indices = pc.index_in(pairs["movie_id"].cast("int64"), movies["entity_id"])
    is_known = pc.and_(user_indices.is_valid(), movie_indices.is_valid()).to_numpy()
    known_indices = np.flatnonzero(is_known)
    dot_products = np.zeros(len(pairs))
    if len(known_indices):
        user_factors, movie_factors = (
            np.asarray(pc.list_flatten(table["factors"])).reshape(len(table), -1)
            for table in (users, movies)
        )
        user_rows, movie_rows = (
            indices.fill_null(0).to_numpy() for indices in (user_indices, movie_indices)
        )
        for batch in np.array_split(
            known_indices, math.ceil(len(known_indices) / _PREDICTION_BATCH_SIZE)
        ):
            products = np.multiply(
                user_factors[user_rows[batch]],
                movie_factors[movie_rows[batch]],
                dtype=np.float64,
            )
            # `cumsum` adds in the same order as `dot`, so both plans give bit-identical results.
            dot_products[batch] = products.cumsum(axis=1)[:, -1]
    means = users["user_mean"].take(user_indices)
    predictions = pc.add(pa.array(dot_products, mask=~is_known), means)
    pairs = pairs.append_column("user_mean", means).append_column(
        "predicted_rating", predictions
    )
    return pairs.filter(is_known) if drop_unknown else pairs


def _build_als_estimator(settings: AlsSettings) -> ALS:
    estimator = ALS(
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularisation,
        seed=settings.seed,
        userCol="user",
        itemCol="movie",
        ratingCol="rating_norm",
        checkpointInterval=CHECKPOINT_INTERVAL,
    )
    return estimator.setNumBlocks(settings.blocks)


def _entities(ratings: DataFrame, user_means: DataFrame) -> DataFrame:
    counts = {
        side: ratings.groupBy(col(f"{side}_id").alias("entity_id")).agg(
            F.count("*").alias("train_count")
        )
        for side in SIDES
    }
    means = user_means.withColumnRenamed("user_id", "entity_id")
    return union_with_label(
        "side", {**counts, "user": counts["user"].join(means, "entity_id")}
    )


def _with_int32_ids(entities: DataFrame) -> Written:
    """Assign the 32-bit ids that Spark's ALS requires, numbering each side in 64-bit id order."""
    indexed = write_scratch(
        number_rows(entities, ["entity_id"], "id", by=["side"]), largest_id=F.max("id")
    )
    if (indexed.metrics["largest_id"] or 0) > _INT32_MAX:
        raise RecolakeError(
            f"The model holds at most {_INT32_MAX} users and as many movies."
        )
    return indexed
