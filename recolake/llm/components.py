"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from recolake.limits import TASK_ROWS
from recolake.operators.joins import join_salted
from recolake.sources.scratch import write_scratch

EDGES_SCHEMA = "node bigint, root bigint"

Edges = tuple[np.ndarray, np.ndarray]


def stars(src: np.ndarray, dst: np.ndarray) -> Edges:
    """Contract each component into a star graph centred on its minimum node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_leaf = nodes[roots] != nodes
    return nodes[is_leaf], nodes[roots[is_leaf]]


def contract_edges(
    edge_batches: Iterable[Edges], flush_threshold: int
) -> Iterator[Edges]:
    """Contract a stream of edges into stars, flushing when they reach `flush_threshold` edges."""
    nodes = roots = np.zeros(0, np.int64)
    for src, dst in edge_batches:
        nodes, roots = stars(np.append(nodes, src), np.append(roots, dst))
        if len(nodes) >= flush_threshold:
            yield nodes, roots
            nodes = roots = np.zeros(0, np.int64)
    yield nodes, roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, map each `node` to the minimum node of its component.

    The minimum nodes themselves are omitted. In each iteration, tasks contract their own edges
    into stars. Every node then takes its minimum neighbour as parent, connects its other neighbours
    to that parent, and links to its grandparent (pointer jumping), which halves long chains. Edges
    are always partitioned by their larger endpoint, so a huge component's root causes no skew.
    """
    rows_per_task = TASK_ROWS.of(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            (np.asarray(batch["node"]), np.asarray(batch["root"])) for batch in batches
        )
        for nodes, roots in contract_edges(edge_batches, rows_per_task):
            yield pa.record_batch({"node": nodes, "root": roots})

    checkpoint = write_scratch(edges)
    while checkpoint.rows:
        num_partitions = -(-checkpoint.rows // rows_per_task)
        contracted = write_scratch(
            checkpoint.frame.coalesce(num_partitions).mapInArrow(
                contract_partition, EDGES_SCHEMA
            )
        )
        parents = write_scratch(
            contracted.frame.groupBy("node").agg(F.min("root").alias("root"))
        )
        grandparents = parents.frame.toDF("root", "above")
        with_grandparents = join_salted(parents.frame, grandparents, "root", "left")
        if (
            contracted.rows == parents.rows
            and with_grandparents.where("above IS NOT NULL").isEmpty()
        ):
            return parents.frame
        with_parents = join_salted(
            contracted.frame, parents.frame.toDF("node", "parent"), "node"
        )
        neighbour_edges = with_parents.where("root <> parent").select("root", "parent")
        shortcut_edges = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )
        checkpoint = write_scratch(
            shortcut_edges.union(neighbour_edges)
            .distinct()
            .repartitionByRange("node", "root")
        )
    return checkpoint.frame
