"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated before searching. Two that differ in r bits differ in at most r bit
blocks, so each is assigned to one bucket per combination of blocks that could match, and buckets
are hash partitioned into shards. Each shard is indexed with BK-trees and probed with its own
fingerprints. A shard too large for one task is split into pieces, whose trees are broadcast for
the search across pieces.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from recolake.errors import InvalidSettingsError
from recolake.llm.bk_trees import Forest
from recolake.llm.components import EDGES_SCHEMA, connected_components, contract_edges
from recolake.llm.corpus import (
    DOC_KEY_SCHEMA,
    select_text_bytes,
    pack_rows_with_key,
    map_text_batches,
    exclude_documents,
)
from recolake.llm.ragged import one_list
from recolake.operators.arrow import arrow_schema
from recolake.operators.joins import broadcast_if_small, join_lookup, join_salted
from recolake.sources.scratch import materialize, write_scratch

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_ROWS = 1 << 14
BUCKET_ROWS = 256
MAX_BUCKETS_EACH = 128
VOTE_BATCH_SIZE = (1 << 16) - 1

_TREES_SCHEMA = "shard bigint, piece bigint, " + ", ".join(
    f"{name} array<bigint>" for name in Forest._fields
)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    The text is tokenized on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a
    shingle counts. A text with fewer than `shingle_words` words forms a single shingle, and a text
    without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the cluster's smallest id) per row.

    Clusters are the connected components formed by linking fingerprints within `max_distance`
    bits. Null and empty texts share one cluster. A cluster whose ids are all null has a null
    `component_id`.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(
        F.min("doc.doc_id").alias("component_id")
    )
    labelled = join_salted(members, materialize(component_ids), "root")
    return labelled.select("doc.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id from each `find_near_duplicates` cluster."""
    members = _assign_components(docs, shingle_words, max_distance)
    doc_counts = write_scratch(
        members.groupBy("root", "doc").count(), repeated=count_if(col("count") > 1)
    )
    canonical_doc = F.min(F.struct(isnull("doc.doc_id").alias("unnamed"), "doc"))[
        "doc"
    ].alias("first")
    clusters = doc_counts.frame.groupBy("root").agg(
        canonical_doc, count("*").alias("size")
    )
    duplicate_clusters = materialize(clusters.where("size > 1"))
    duplicates = join_salted(doc_counts.frame, duplicate_clusters, "root").where(
        "doc <> first"
    )
    deduplicated = exclude_documents(docs, materialize(duplicates.select("doc")))
    if doc_counts.metrics["repeated"]:
        return pack_rows_with_key(deduplicated).dropDuplicates(["doc"]).select("row.*")
    return deduplicated


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return edges (`node`, `root`) that transitively connect fingerprints within `max_distance`.

    Each task contracts its matching pairs into star graphs, so a dense cluster yields no more
    edges than it has members.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise InvalidSettingsError(
            f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits."
        )
    shard_trees = materialize(
        _build_shard_trees(fingerprints, max_distance, shard_rows)
    )
    forest = F.struct(*Forest._fields)
    probe_side = shard_trees.select("shard", "piece", forest.alias("probes"))
    build_side = shard_trees.where("piece > 0").select(
        "shard", col("piece").alias("of"), forest.alias("trees")
    )
    piece_pairs = probe_side.join(broadcast_if_small(build_side), "shard").where(
        "piece < of"
    )
    tiles = probe_side.select("probes", col("probes").alias("trees")).union(
        piece_pairs.repartition("shard", "piece", "of").select("probes", "trees")
    )

    def search_tiles(batches):
        for tile in (
            tile for batch in batches for tile in zip(batch["probes"], batch["trees"])
        ):
            probes, trees = (
                Forest(*(np.asarray(field.values) for field in struct.values()))
                for struct in tile
            )
            pairs = trees.search(probes.buckets, probes.fingerprints, max_distance)
            for nodes, roots in contract_edges(
                pairs, len(probes.edges) + len(trees.edges)
            ):
                yield pa.record_batch({"node": nodes, "root": roots})

    return tiles.mapInArrow(search_tiles, EDGES_SCHEMA)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `doc`, `fingerprint` and the `root` fingerprint of its connected component per row."""

    def compute_fingerprints(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        return [batch["doc"], [fingerprint(text, shingle_words) for text in texts]]

    fingerprints = materialize(
        map_text_batches(
            select_text_bytes(docs),
            compute_fingerprints,
            f"{DOC_KEY_SCHEMA}, fingerprint bigint",
        )
    )
    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    joined = join_salted(
        fingerprints, roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return materialize(joined.withColumn("root", coalesce("root", "fingerprint")))


def _build_shard_trees(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Build one `Forest` per `shard` and `piece`, with up to about twice `shard_rows` nodes."""
    distinct = write_scratch(fingerprints.select("fingerprint").distinct())
    masks = build_block_masks(max_distance, distinct.rows)
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    num_shards = distinct.rows * len(masks) // shard_rows + 1
    bucketed = distinct.frame.select("*", explode(array(*bucket_keys)).alias("bucket"))
    bucketed = bucketed.withColumn("shard", pmod("bucket", lit(num_shards)))
    piece_counts = bucketed.groupBy("shard").agg(
        ceil(count("*") / (2 * shard_rows)).alias("pieces")
    )
    piece_id = pmod(xxhash64("fingerprint"), coalesce("pieces", lit(1)))
    schema = arrow_schema(_TREES_SCHEMA)

    def build_forest(table: pa.Table) -> pa.Table:
        forest = Forest.grow(
            np.asarray(table["bucket"]), np.asarray(table["fingerprint"])
        )
        return pa.table(
            [table["shard"][:1], table["piece"][:1], *map(one_list, forest)],
            schema=schema,
        )

    joined = join_lookup(
        bucketed, materialize(piece_counts.where("pieces > 1")), "shard", "left"
    )
    return (
        joined.withColumn("piece", piece_id)
        .groupBy("shard", "piece")
        .applyInArrow(build_forest, _TREES_SCHEMA)
    )


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build signed bitmasks such that any `max_distance` bits are all cleared by at least one.

    Larger corpora use more and wider masks to keep buckets small. This does not change which
    fingerprints are linked.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints >> FINGERPRINT_BITS * (num_blocks - max_distance) // num_blocks
        > BUCKET_ROWS
        and math.comb(num_blocks + 1, max_distance) <= MAX_BUCKETS_EACH
    ):
        num_blocks += 1
    bit_values = [
        *(1 << bit for bit in range(FINGERPRINT_BITS - 1)),
        -(1 << FINGERPRINT_BITS - 1),
    ]
    block_masks = [sum(bit_values[block::num_blocks]) for block in range(num_blocks)]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
