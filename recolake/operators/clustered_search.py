"""Approximate nearest-neighbour cosine search for datasets too large for all-pairs comparison.

Uses an inverted-file (IVF) index: vectors are clustered into about sqrt(n) cells, and each query
probes only its nearest cells. The required probe count depends on the data, so it is calibrated by
running an exact search on a sample and choosing the smallest count that reaches the target recall.
Cells are grouped into regions, and each vector is shuffled once per region it probes.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    transform,
    xxhash64,
)

from recolake.functions.randomness import draw
from recolake.operators.arrow import (
    lengths,
    to_matrix,
    matrix_to_list_column,
    normalize_rows,
)
from recolake.operators.blocks import estimate_num_blocks
from recolake.operators.frames import create_small_dataframe
from recolake.operators.matching import (
    CHUNK_QUERIES,
    MATCH_BYTES,
    MATCHES_SCHEMA,
    SearchSpec,
    top_k_columns,
    find_top_matches,
    merge_matches,
    score_tiles,
)
from recolake.operators.ranking import top_per_group
from recolake.operators.scorers import NO_MATCH, ScoreFn, cosine
from recolake.sources.scratch import materialize

# Only this sample and the O(sqrt(n)) centroids are collected or broadcast.
CALIBRATION_QUERIES = 256
CLUSTERING_PASSES = 2

# Cell sums use fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 1 << 20


def find_approximate_matches(
    vectors_df: DataFrame, num_rows: int, k: int, target_recall: float
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each vector.

    `vectors_df` is materialized and has at most `num_rows` rows of (`id`, nonzero `vector`). As in
    `find_top_matches`, scores are exact cosine similarities and a vector may match itself.
    """
    spark = vectors_df.sparkSession
    num_cells = math.isqrt(num_rows)
    sample = (
        vectors_df.orderBy(draw("id"), "id")
        .limit(num_cells + CALIBRATION_QUERIES)
        .toArrow()
    )
    if not len(sample):
        return create_small_dataframe(spark, [], f"id bigint, {MATCHES_SCHEMA}")
    initial_centroids = np.unique(
        normalize_rows(to_matrix(sample["vector"][:num_cells])), axis=0
    )
    cells = Cells(spark, initial_centroids)
    for _ in range(CLUSTERING_PASSES):
        cells = cells.recentred(vectors_df)

    spec = SearchSpec(cosine, k, key="id", row_bytes=4 * initial_centroids.shape[1])
    num_probes = _calibrate_num_probes(
        sample[-CALIBRATION_QUERIES:], vectors_df, num_rows, cells, spec, target_recall
    )
    assigned_df = materialize(vectors_df.withColumn("cells", cells.closest(num_probes)))
    # Larger regions would barely reduce replication and would each need several tiles.
    cells_per_tile = len(initial_centroids) // spec.grid(spark, num_rows, num_rows)[1]
    return _search_regions(
        assigned_df, spec, num_probes, max(1, min(num_probes, cells_per_tile))
    )


class Cells:
    """Voronoi cells that partition vectors by their nearest centroid under cosine similarity."""

    def __init__(self, spark: SparkSession, centroids: np.ndarray):
        self.centres = centroids
        self._shared = spark.sparkContext.broadcast(centroids)

    def closest(self, k: int) -> Column:
        """Return the `k` cells nearest to each row's `vector`, nearest first."""
        centroids_bc = self._shared

        @arrow_udf("array<int>")
        def closest(vectors: pa.Array) -> pa.Array:
            return matrix_to_list_column(
                _find_nearest_centroids(vectors, centroids_bc.value, k)
            )

        return closest("vector")

    def recentred(self, vectors_df: DataFrame) -> "Cells":
        """Run one spherical k-means iteration, computing partial sums before the shuffle."""
        centroids_bc = self._shared

        def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(centroids_bc.value.shape, np.int64)
            for batch in filter(len, batches):
                scaled = np.rint(
                    normalize_rows(to_matrix(batch["vector"])) * _FIXED_POINT_SCALE
                ).astype(np.int64)
                np.add.at(
                    sums,
                    _find_nearest_centroids(batch["vector"], centroids_bc.value, 1)[
                        :, 0
                    ],
                    scaled,
                )
            cells, axes = np.nonzero(sums)
            yield pa.record_batch(
                {"cell": cells, "axis": axes, "part": sums[cells, axes]}
            )

        partial_sums_df = vectors_df.select("vector").mapInArrow(
            sum_by_cell, "cell bigint, axis bigint, part bigint"
        )
        totals = (
            partial_sums_df.groupBy("cell", "axis")
            .agg(F.sum("part").alias("total"))
            .toArrow()
        )
        cell_sums = np.zeros_like(self.centres)
        cell_sums[totals["cell"].to_numpy(), totals["axis"].to_numpy()] = totals[
            "total"
        ].to_numpy()
        centroids = np.where(
            cell_sums.any(axis=1, keepdims=True),
            normalize_rows(cell_sums),
            self.centres,
        )
        return Cells(vectors_df.sparkSession, centroids)


def _find_nearest_centroids(
    vectors: pa.Array, centroids: np.ndarray, k: int
) -> np.ndarray:
    chunks = (
        vectors[i : i + CHUNK_QUERIES] for i in range(0, len(vectors), CHUNK_QUERIES)
    )
    nearest = [
        top_k_columns(normalize_rows(to_matrix(chunk)) @ centroids.T, k)[0]
        for chunk in chunks
    ]
    return np.concatenate(nearest).astype(np.int32)


def _calibrate_num_probes(
    sample: pa.Table,
    vectors_df: DataFrame,
    num_rows: int,
    cells: Cells,
    spec: SearchSpec,
    target_recall: float,
) -> int:
    """Return the number of cells to probe to reach `target_recall` on the sample."""
    queries_df = vectors_df.sparkSession.createDataFrame(sample)
    exact_matches_df = find_top_matches(
        queries_df, vectors_df, spec, len(sample), num_rows
    )
    pairs_df = exact_matches_df.select(
        col("id").alias("query"), explode("match_ids").alias("id")
    )
    neighbours_df = vectors_df.join(
        broadcast(pairs_df.where(col("query") != col("id"))), "id"
    )
    neighbour_cells = neighbours_df.select("query", cells.closest(1)[0]).collect()
    cell_ranks = np.argsort(
        _find_nearest_centroids(sample["vector"], cells.centres, len(cells.centres)),
        axis=1,
    )
    cell_ranks_by_query = dict(zip(sample["id"].to_pylist(), cell_ranks))
    required_probes = [
        cell_ranks_by_query[query][cell] + 1 for query, cell in neighbour_cells
    ]
    return int(np.quantile(required_probes or [1], target_recall, method="higher"))


def _search_regions(
    assigned_df: DataFrame, spec: SearchSpec, num_probes: int, cells_per_region: int
) -> DataFrame:
    """Search each vector's probed cells by region, splitting large regions into tiles."""

    def cell_to_region(cell: Column) -> Column:
        return floor(cell / cells_per_region).cast("int")

    spark = assigned_df.sparkSession
    primary_cell = col("cells")[0]
    regions = array_distinct(transform("cells", cell_to_region))
    queries_df = assigned_df.withColumn("region", explode(regions))
    is_primary_region = col("region") == cell_to_region(primary_cell)
    region_counts = (
        queries_df.groupBy("region")
        .agg(count("*"), count_if(is_primary_region))
        .collect()
    )
    cores_per_region = math.ceil(
        spark.sparkContext.defaultParallelism / len(region_counts)
    )
    grids, num_tiles = [], 0
    for region, num_queries, corpus_size in sorted(region_counts):
        query_blocks, corpus_blocks = spec.grid(
            spark, num_queries, corpus_size, cores_per_region
        )
        grids.append((region, num_tiles, query_blocks, corpus_blocks))
        num_tiles += query_blocks * corpus_blocks
    layout_df = broadcast(
        create_small_dataframe(
            spark,
            grids,
            "region int, first_tile int, query_blocks int, corpus_blocks int",
        )
    )
    # Among duplicate vectors, only those with the smallest IDs can appear in a top-k result.
    corpus_df = top_per_group(
        assigned_df.select(
            "id",
            "vector",
            primary_cell.alias("cell"),
            cell_to_region(primary_cell).alias("region"),
        ),
        ["cell", xxhash64("vector")],
        ["id"],
        spec.limit,
        "copy",
    )
    cells_in_region = F.filter(
        "cells", lambda cell: cell_to_region(cell) == col("region")
    )
    query_bytes = spec.row_bytes + MATCH_BYTES * spec.limit
    partial_matches_df = score_tiles(
        queries_df.withColumn("cells", cells_in_region)
        .join(layout_df, "region")
        .drop("region"),
        corpus_df.join(layout_df, "region").drop("region", "copy"),
        replace(spec, scorer=_make_cell_scorer),
        estimate_num_blocks(
            spark, sum(num_queries for _, num_queries, _ in region_counts), query_bytes
        ),
    )
    return merge_matches(
        partial_matches_df,
        spec,
        min(num_probes, len(grids)) * max(width for *_, width in grids),
    )


def _make_cell_scorer(corpus: pa.Table) -> ScoreFn:
    """Build a scorer that compares each query only to rows whose `cell` is in its `cells`."""
    vectors = normalize_rows(to_matrix(corpus["vector"]))
    corpus_cells = corpus["cell"].to_numpy()
    indices_by_cell = {
        cell: np.flatnonzero(corpus_cells == cell) for cell in np.unique(corpus_cells)
    }
    vectors_by_cell = {
        cell: vectors[indices].T for cell, indices in indices_by_cell.items()
    }

    def score(queries: pa.Table) -> np.ndarray:
        query_vectors = normalize_rows(to_matrix(queries["vector"]))
        cells = pc.list_flatten(queries["cells"])
        cells = np.asarray(cells)
        query_indices = np.repeat(range(len(queries)), lengths(queries["cells"]))
        scores = np.full((len(queries), len(corpus)), NO_MATCH)
        for cell in indices_by_cell.keys() & set(cells):
            rows = query_indices[cells == cell]
            scores[np.ix_(rows, indices_by_cell[cell])] = (
                query_vectors[rows] @ vectors_by_cell[cell]
            )
        return scores

    return score
