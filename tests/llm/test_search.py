import numpy as np
import pytest

from recolake.llm import search
from recolake.llm.search import SearchIndex
from recolake.llm.wand import TopKHits, Postings, QueryBlock, search_shard
from recolake.operators.blocks import BLOCK_COLUMN
from recolake.operators.frames import create_small_dataframe
from tests.llm.brute_force import bm25_top_k
from tests.llm.made_up import documents, generate_text, add_edge_case_rows
from tests.support import rows_of


def build_postings(matrix):
    terms, row_indices = np.nonzero(matrix.T)
    return Postings(terms, row_indices, matrix[row_indices, terms])


@pytest.mark.parametrize("k", [1, 10])
@pytest.mark.parametrize("density, tied", [(0.3, True), (5.0, True), (0.3, False)])
def test_pruning_skips_documents_and_preserves_top_k(k, density, tied):
    rng = np.random.default_rng(k)
    term_probs = 1 / np.arange(1, 401)
    shape = 30_000, 400
    values = rng.integers(1, 5, shape) / 2 if tied else rng.lognormal(size=shape)
    impacts = values * (rng.random(shape) < term_probs)
    query_weights = (rng.random((60, 400)) < density * term_probs) * np.log1p(
        1 / term_probs
    ).round(2)
    impacts[:, ~query_weights.any(axis=0)] = 0
    ids = rng.permutation(30_000)
    top_hits = TopKHits(len(query_weights), k)
    queries = QueryBlock(
        build_postings(query_weights), len(query_weights), (impacts > 0).mean(axis=0)
    )
    for shard in np.array_split(np.arange(30_000), 3):
        search_shard(queries, build_postings(impacts[shard]), ids[shard], top_hits)

    expected = [
        (query, doc_id, -neg_score)
        for query, scores in enumerate((query_weights @ impacts.T).round(6))
        for neg_score, doc_id in sorted(zip(-scores, ids))[:k]
        if neg_score
    ]
    assert list(zip(*top_hits.ranked())) == expected
    # A document that may tie with the k-th hit cannot be pruned, since a smaller ID wins the tie.
    if not tied:
        assert top_hits.pairs_scored < 0.6 * len(query_weights) * len(ids)


@pytest.mark.parametrize("shard_bytes, block_queries", [(1 << 23, 2048), (20_000, 8)])
def test_hits_match_brute_force_regardless_of_sharding(
    spark, shard_bytes, block_queries
):
    varied = [(n, generate_text(5 + n % 120, n)) for n in range(500)]
    duplicates = [(n, generate_text(30, "copied")) for n in range(500, 750)]
    rows = add_edge_case_rows(
        [*varied, *duplicates, (750, generate_text(50_000, "long"))]
    )
    texts = dict(sorted((n, text or "") for n, text in rows if n is not None))
    queries = {n: texts[n] for n in range(0, 751, 25)} | {
        -1: None,
        -2: "unheard",
        -3: "Two, one!",
    }

    index = SearchIndex.build(documents(spark, rows), shard_bytes)
    query_rows = [*queries.items(), (0, texts[0]), (None, "one")]
    queries_df = create_small_dataframe(
        spark, query_rows, "query_id bigint, text string"
    )
    hits = rows_of(index.search(queries_df, 5, block_queries=block_queries))
    expected = sorted(bm25_top_k(texts, queries, 5))
    assert [hit[:3] for hit in hits] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in hits] == pytest.approx(
        [hit[3] for hit in expected], abs=2e-6
    )


def test_duplicate_queries_each_return_hits(spark, either_plan):
    texts = {n: generate_text(30, n if n % 3 else "copied") for n in range(150)}
    docs = documents(spark, list(texts.items()))
    hits = SearchIndex.build(docs).search(
        docs.withColumnRenamed("doc_id", "query_id"), 3
    )
    assert hits.columns == ["query_id", "rank", "doc_id", "score"]
    assert rows_of(hits.drop("score")) == sorted(
        hit[:3] for hit in bm25_top_k(texts, texts, 3)
    )


def test_saved_index_is_searchable_without_source_documents(spark, tmp_path):
    texts = {n: generate_text(40, n) for n in range(60)}
    index_dir = str(tmp_path / "index")
    queries = {n: generate_text(10, n) for n in range(5)}
    SearchIndex.build(documents(spark, list(texts.items())), path=index_dir)
    queries_df = create_small_dataframe(
        spark, list(queries.items()), "query_id bigint, text string"
    )
    hits = SearchIndex.load(spark, index_dir).search(queries_df, 3)
    assert rows_of(hits.drop("score")) == sorted(
        hit[:3] for hit in bm25_top_k(texts, queries, 3)
    )


def test_empty_or_non_matching_shards_return_no_hits(spark):
    docs = documents(spark, [(0, None), (1, "?!"), (2, "other"), (3, "word")])
    index = SearchIndex.build(docs, shard_bytes=1)
    hits = index.search(
        create_small_dataframe(spark, [(7, "Word")], "query_id bigint, text string"), 3
    )
    assert rows_of(hits.drop("score")) == [(7, 1, 3)]


@pytest.mark.parametrize("spread, share_scored", [(1.0, 0.2), (1e-7, 1.0)])
def test_approximate_scores_prune_candidates_without_affecting_near_ties(
    spread, share_scored
):
    rng = np.random.default_rng(0)
    impacts = 1 + spread * rng.random((30_000, 50))
    query_weights = 1000 * rng.random((40, 50))
    top_hits = TopKHits(len(query_weights), 3)
    ids = np.arange(len(impacts))
    search_shard(
        QueryBlock(build_postings(query_weights), len(query_weights), np.ones(50)),
        build_postings(impacts),
        ids,
        top_hits,
    )
    expected = np.argsort(-(query_weights @ impacts.T).round(6), kind="stable")[:, :3]
    assert top_hits.ranked()[1].tolist() == expected.ravel().tolist()
    assert top_hits.pairs_scored <= share_scored * len(query_weights) * len(ids)


def test_queries_with_same_dominant_term_share_a_block(spark):
    dominant_terms = [("the", 5, 600), ("le", 5, 150)]
    rows = [(n, [(f"rare{n}", 1, n), dominant_terms[n % 2]]) for n in range(40)]
    schema = "query_id bigint, entries array<struct<term: string, uses: int, frequency: bigint>>"
    blocks = search._assign_query_blocks(
        spark.createDataFrame(rows, schema), 2, mean_terms=2
    )
    assert rows_of(blocks.select("query_id", BLOCK_COLUMN)) == [
        (n, 1 - n % 2) for n in range(40)
    ]
