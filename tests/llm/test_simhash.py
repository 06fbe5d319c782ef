import random
from itertools import combinations

import numpy as np
import pytest

from recolake.llm import simhash
from recolake.llm.bk_trees import NUM_DISTANCES, Forest, hamming_distance
from recolake.llm.components import EDGES_SCHEMA, connected_components
from recolake.operators.frames import create_small_dataframe
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    add_edge_case_rows,
    words,
)
from tests.support import rows_of


def make_clustered_fingerprints(num_clusters, cluster_size, max_flips):
    rng = random.Random(num_clusters)
    fingerprints = {
        center
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for center in [rng.getrandbits(64) for _ in range(num_clusters)]
        for _ in range(cluster_size)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def make_near_duplicate(seed, num_edits):
    tokens = words(400, seed)
    tokens[100 : 100 + num_edits] = words(num_edits, "edits")
    return " ".join(tokens)


ROWS = add_edge_case_rows(
    [(n, make_near_duplicate(n % 5, n // 5 * 3)) for n in range(100)]
    + [(n, generate_text(9, 9)) for n in range(100, 160)]
)


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d", "a b c d e", "A a a a a a b", generate_text(300, 1)],
)
def test_fingerprints_match_brute_force(text):
    assert simhash.fingerprint((text or "").encode()) % 2**64 == brute_force.simhash(
        text
    )


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash.fingerprint(b"word " * 200_000) == simhash.fingerprint(b"word " * 4)


@pytest.mark.parametrize("radius", [1, 4, 9])
def test_bk_tree_is_keyed_by_distance_and_finds_all_pairs_within_radius(radius):
    fingerprints = make_clustered_fingerprints(10, 60, 6)
    bucket_ids = np.zeros(len(fingerprints), np.int64)
    tree = Forest.grow(bucket_ids, fingerprints)
    parents, keys = np.divmod(tree.edges[1:], NUM_DISTANCES)
    assert np.array_equal(
        keys, hamming_distance(tree.fingerprints[1:], tree.fingerprints[parents])
    )
    actual = {
        pair
        for endpoints in tree.search(bucket_ids, fingerprints, radius)
        for pair in zip(*endpoints)
    }
    assert actual == brute_force.find_hamming_pairs(fingerprints.tolist(), radius)


@pytest.mark.parametrize("corpus_size", [0, 10**8, 10**11])
def test_block_masks_tolerate_four_bit_flips_at_any_corpus_size(corpus_size):
    masks = simhash.build_block_masks(4, corpus_size)
    for bits in combinations([*range(9), 31, 62, 63], 4):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize("shard_rows", [simhash.SHARD_ROWS, 40])
def test_edges_preserve_connected_components_even_with_split_shards(spark, shard_rows):
    fingerprints = [
        *make_clustered_fingerprints(1, 600, 5).tolist(),
        *make_clustered_fingerprints(30, 4, 4).tolist(),
    ]
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(fingerprints_df, 4, shard_rows).collect()
    pairs = brute_force.find_hamming_pairs(fingerprints, 4)
    assert brute_force.find_connected_components(
        fingerprints, edges
    ) == brute_force.find_connected_components(fingerprints, pairs)
    assert len(edges) < len(pairs) / 4


def test_connected_components_of_long_chain_and_star_graph(spark, either_plan):
    chain = random.Random(1).sample(range(-500, 500), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, n) for n in range(1000, 1100)),
        (7000, 7000),
    ]
    components = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    edges_df = create_small_dataframe(spark, edges, EDGES_SCHEMA).repartition(5)
    assert rows_of(connected_components(edges_df)) == sorted(expected)


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    docs = documents(spark, ROWS)
    expected = list(brute_force.group_near_duplicates(ROWS))
    actual = [
        (n, fingerprint % 2**64, group)
        for n, fingerprint, group in simhash.find_near_duplicates(docs).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert len({fingerprint for _, fingerprint, group in expected if group == 0}) > 3

    canonical_rows = {
        row for row, (doc_id, _, group) in zip(ROWS, expected) if doc_id == group
    }
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df.select("doc_id", "text")) == sort_rows(
        canonical_rows
    )
