"""Nearest-neighbour search over movie synopsis and genre vectors."""

from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    md5,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from recolake.functions.arrays import is_nonzero, unit_vector
from recolake.limits import BLOCK_BYTES
from recolake.operators.arrow import split_like
from recolake.operators.blocks import (
    BLOCK_COLUMN,
    hash_to_block,
    estimate_num_blocks,
    replicate_to_blocks,
)
from recolake.operators.clustered_search import find_approximate_matches
from recolake.operators.frames import expand_rows, union_all
from recolake.operators.fusion import ID_DTYPE, OwnerBlocks, packed_ids
from recolake.operators.joins import broadcast_if_small, filter_by_keys
from recolake.operators.matching import (
    MATCH_BYTES,
    CorpusSource,
    SearchSpec,
    find_top_matches,
    explode_matches,
)
from recolake.operators.ranking import top_per_group
from recolake.operators.scorers import cosine, shared_terms
from recolake.operators.sizing import (
    fits_broadcast,
    measure_size_bytes,
    write_scratch_with_row_size,
)
from recolake.plans.embeddings import SYNOPSIS_DIMENSIONS
from recolake.settings import BlendSettings
from recolake.sources.scratch import Written, materialize, write_scratch

NEIGHBOUR_COLUMNS = ("neighbour_rank", "neighbour_id", "similarity")

# Target recall of the approximate nearest-neighbour search.
APPROXIMATE_RECALL = 0.9

# Safety factor on the mean row size when sizing blocks, since row sizes vary.
_HEADROOM = 2


@dataclass(frozen=True)
class NeighbourLists:
    """A vector index and its seed movies' packed neighbour lists, each with up to `length` ids."""

    index: DataFrame
    lists: DataFrame
    length: int

    def for_owners(
        self, owners: DataFrame, key: str, rows: int, settings: BlendSettings
    ) -> OwnerBlocks:
        """Plan the fusion of both neighbour lists for the `sources` of materialized `owners`."""
        num_blocks = self.blocks_for(owners, key, rows, settings)
        movies = self.index.select("movie_id")
        return OwnerBlocks(
            owners, key, self._routes(settings), self.lists, num_blocks, movies
        )

    def blocks_for(
        self, owners: DataFrame, key: str, rows: int, settings: BlendSettings
    ) -> int:
        """Estimate a block count at which neither owner rows nor their lists exceed the size limit.

        Owners share many seeds, so distinct seeds are counted in block 0 for each candidate count.
        """
        spark = owners.sparkSession
        seed_bytes = 2 * self.length * ID_DTYPE.itemsize
        owner_bytes = _HEADROOM * measure_size_bytes(owners) // max(1, rows)
        min_blocks = estimate_num_blocks(spark, rows, owner_bytes)
        max_blocks = estimate_num_blocks(
            spark, rows, owner_bytes + settings.seed_limit * seed_bytes
        )
        candidates = [
            min_blocks << step
            for step in range(max_blocks.bit_length())
            if min_blocks << step < max_blocks
        ]
        if not candidates:
            return max_blocks
        first_block = owners.where(hash_to_block(key, min_blocks) == 0).select(
            key, explode("sources").alias("seed")
        )
        seed_cols = (when(hash_to_block(key, n) == 0, col("seed")) for n in candidates)
        seed_counts = first_block.agg(*map(approx_count_distinct, seed_cols)).first()
        max_seeds = BLOCK_BYTES.of(spark) // seed_bytes
        return next(
            (n for n, count in zip(candidates, seed_counts) if count <= max_seeds),
            max_blocks,
        )

    def _routes(self, settings: BlendSettings) -> DataFrame:
        def build_route(list_key: Column, weight: float) -> dict:
            return {
                "source": col("movie_id"),
                "list_key": list_key,
                "weight": float(weight),
            }

        synopsis_route = build_route(_synopsis_key(), settings.synopsis_weight)
        genre_route = build_route(_genre_key(), settings.genre_weight)
        return expand_rows(self.index, [synopsis_route, genre_route]).where(
            col("weight") > 0
        )


def build_neighbour_lists(
    index: DataFrame,
    limit: int,
    synopsis_recall: float | None = None,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Build packed synopsis and genre neighbour lists for the materialized `seeds`, or all movies.

    Movies with identical vectors share a list, which is computed once.
    """
    synopsis_key = when(is_nonzero("synopsis_embedding"), _synopsis_key())
    list_keys = index.select(
        "movie_id", synopsis_key.alias("synopsis"), _genre_key().alias("genres")
    )
    if seeds is not None:
        # For large seed sets, materialize the keys first or Spark shuffles the full vectors.
        list_keys = filter_by_keys(
            list_keys if fits_broadcast(seeds) else materialize(list_keys), seeds
        )
    by_vector = list_keys.dropna(subset="synopsis").groupBy(
        col("synopsis").alias("list_key")
    )
    query_movies = write_scratch(by_vector.agg(F.min("movie_id").alias("movie_id")))
    synopsis_lists = find_synopsis_neighbours(
        index, limit, synopsis_recall, query_movies
    )
    genre_keys = (
        None if seeds is None else list_keys.select(col("genres").alias("list_key"))
    )
    lists = union_all([synopsis_lists, find_genre_neighbours(index, limit, genre_keys)])
    return lists.select("list_key", packed_ids("match_ids").alias("ids"))


def find_synopsis_neighbours(
    embeddings: DataFrame,
    limit: int,
    recall: float | None = None,
    only: Written | None = None,
) -> DataFrame:
    """Find each movie's nearest neighbours by cosine similarity, excluding zero vectors.

    The search is exact unless a target `recall` is given. `only` optionally restricts the query
    movies; its extra columns are passed through to the result.
    """
    vectors = select_nonzero_vectors(embeddings)
    row_count = embeddings.count()
    query_ids = only and broadcast_if_small(
        only.frame.withColumnRenamed("movie_id", "id")
    )
    if recall is None:
        queries = (vectors.join(query_ids, "id") if only else vectors).drop("vector")
        passthrough_cols = queries.drop("id").columns
        query_count = only.rows if only else row_count
        spec = SearchSpec(
            cosine, limit, "id", 4 * SYNOPSIS_DIMENSIONS, passthrough_cols
        )
        source = CorpusSource(
            embeddings,
            ["movie_id", "synopsis_embedding"],
            _select_nonzero_vectors_in_batch,
        )
        matches = find_top_matches(
            queries,
            vectors,
            spec,
            query_count,
            row_count,
            in_corpus=True,
            origin=source,
        )
    else:
        matches = find_approximate_matches(vectors, row_count, limit, recall)
        matches = matches.join(query_ids, "id") if only else matches
    return matches.withColumnRenamed("id", "movie_id")


def select_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    """Select the `id` and `vector` of each movie with a nonzero synopsis embedding."""
    return embeddings.where(is_nonzero("synopsis_embedding")).select(
        col("movie_id").alias("id"), col("synopsis_embedding").alias("vector")
    )


def _select_nonzero_vectors_in_batch(embeddings: pa.RecordBatch) -> pa.RecordBatch:
    """Apply the equivalent of `select_nonzero_vectors` to an Arrow batch inside a task."""
    vectors = embeddings["synopsis_embedding"]
    nonzero = pc.list_flatten(vectors).fill_null(0).to_numpy() != 0
    mask = pa.array([flags.any() for flags in split_like(nonzero, vectors)], pa.bool_())
    batch = pa.record_batch({"id": embeddings["movie_id"], "vector": vectors})
    return batch.filter(mask) if mask.false_count else batch


def select_genre_candidates(genre_vectors: DataFrame, limit: int) -> Written:
    """Materialize normalized genre vectors, keeping the lowest `limit` ids per distinct vector."""
    vectors = genre_vectors.where(size("genre_slots") > 0).select(
        _genre_key(),
        col("movie_id").alias("id"),
        col("genre_slots").alias("terms"),
        unit_vector("genre_weights").alias("weights"),
    )
    candidates = top_per_group(vectors, ["list_key"], ["id"], limit, "copy")
    return write_scratch_with_row_size(candidates, distinct=count_if(col("copy") == 1))


def find_genre_neighbours(
    genre_vectors: DataFrame, limit: int, only: DataFrame | None = None
) -> DataFrame:
    """Find the exact nearest neighbours for each `list_key` among movies that share a genre.

    Query vectors are deduplicated, so cost scales with the number of genre combinations rather
    than catalog size. `only` optionally restricts the queries to its `list_key` values.
    """
    candidates = select_genre_candidates(genre_vectors, limit)
    queries = candidates.frame.where(col("copy") == 1).select(
        "list_key", "terms", "weights"
    )
    return find_top_matches(
        queries if only is None else queries.join(only.distinct(), "list_key"),
        candidates.frame.select("id", "terms", "weights"),
        SearchSpec(shared_terms, limit, "list_key", candidates.metrics["row_bytes"]),
        candidates.metrics["distinct"],
        candidates.rows,
    )


def synopsis_neighbours(embeddings: DataFrame, limit: int) -> DataFrame:
    """Return exact `find_synopsis_neighbours` results with one row per movie and neighbour."""
    return _explode_neighbours(find_synopsis_neighbours(embeddings, limit))


def genre_neighbours(genre_vectors: DataFrame, limit: int) -> DataFrame:
    """Return `find_genre_neighbours` results with one row per movie and neighbour.

    The join key is salted with a block id to avoid skew when exploding a widely shared list.
    """
    num_blocks = estimate_num_blocks(
        genre_vectors.sparkSession, genre_vectors.count(), limit * MATCH_BYTES
    )
    movies = genre_vectors.select(
        "movie_id",
        _genre_key().alias("list_key"),
        hash_to_block("movie_id", num_blocks).alias(BLOCK_COLUMN),
    )
    join_keys = [BLOCK_COLUMN, "list_key"]
    lists = find_genre_neighbours(genre_vectors, limit)
    replicated_lists = replicate_to_blocks(
        movies.select(*join_keys).distinct(), lists, "list_key", num_blocks
    )
    partitioned_movies = movies.repartition(num_blocks, *join_keys).hint("shuffle_hash")
    return _explode_neighbours(
        replicated_lists.repartition(num_blocks, *join_keys).join(
            partitioned_movies, join_keys
        )
    )


def find_approximate_synopsis_neighbours(
    embeddings: DataFrame, limit: int
) -> DataFrame:
    """Find up to `limit` approximate nearest neighbours per movie, excluding self-matches."""
    # Fetch one extra neighbour to allow for the self-match.
    lists = find_synopsis_neighbours(embeddings, limit + 1, APPROXIMATE_RECALL)
    with_self_rank = lists.withColumn(
        "own_place", array_position("match_ids", col("movie_id"))
    )
    matches = explode_matches(with_self_rank, "place", "neighbour_id", "similarity")
    rank = col("place") - col("own_place").between(1, col("place")).cast("int")
    neighbours = matches.where(
        (col("neighbour_id") != col("movie_id")) & (rank <= limit)
    )
    return neighbours.select(
        "movie_id", "neighbour_id", rank.alias("neighbour_rank"), "similarity"
    )


def find_similar_movies(
    neighbours: NeighbourLists, settings: BlendSettings
) -> DataFrame:
    """Rank each movie's most similar other movies by fusing its synopsis and genre lists."""
    self_ids = array("movie_id")
    movies = neighbours.index.select(
        "movie_id", self_ids.alias("sources"), self_ids.alias("seen")
    )
    single_seed_settings = replace(settings, seed_limit=1)
    blocks = neighbours.for_owners(
        movies, "movie_id", movies.count(), single_seed_settings
    )
    return blocks.best_fused(settings.list_length).select(
        col("owner").alias("movie_id"),
        col("rank").alias("neighbour_rank"),
        col("id").alias("neighbour_id"),
        col("score").alias("fused_score"),
    )


def _synopsis_key() -> Column:
    """Return a 128-bit hash of the synopsis embedding."""
    hashes = (F.hex(xxhash64(lit(salt), "synopsis_embedding")) for salt in range(2))
    return concat_ws("-", *hashes).alias("list_key")


def _genre_key() -> Column:
    return md5(to_json(struct("genre_slots", "genre_weights"))).alias("list_key")


def _explode_neighbours(lists: DataFrame) -> DataFrame:
    return explode_matches(lists, *NEIGHBOUR_COLUMNS).select(
        "movie_id", *NEIGHBOUR_COLUMNS
    )
