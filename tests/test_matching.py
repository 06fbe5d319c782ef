"""Tests for exact top-k search over a chunked corpus: correctness, shuffles and memory usage."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from recolake.operators import matching, scorers
from recolake.operators.arrow import matrix_to_list_column, iter_slices
from recolake.operators.scorers import NO_MATCH, dot_product
from recolake.plans.als import FactorModel
from tests.support import rows_of

VECTORS = np.random.default_rng(0).integers(-3, 4, size=(1500, 4)).astype(float)
SEARCH = matching.SearchSpec(dot_product, 30, "id", row_bytes=32)
EXPECTED_TOP_K = np.argsort(-VECTORS @ VECTORS.T, kind="stable")[
    :, : SEARCH.limit
].tolist()


@pytest.fixture
def vectors(spark):
    table = pa.table(
        {"id": np.arange(len(VECTORS)), "vector": matrix_to_list_column(VECTORS)}
    )
    return spark.createDataFrame(table)


def test_only_queries_are_shuffled(vectors, large_data_plans, capsys):
    large_row_count = 128 * vectors.sparkSession.sparkContext.defaultParallelism + len(
        VECTORS
    )
    matches_df = matching.find_top_matches(
        vectors, vectors, SEARCH, large_row_count, len(VECTORS)
    )
    matches_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert rows_of(matches_df.select("id", "match_ids")) == list(
        enumerate(EXPECTED_TOP_K)
    )


def test_ranking_does_not_add_columns_to_queries(vectors, large_data_plans):
    queries_df, get_matches = matching.ranking(vectors, vectors, SEARCH, len(VECTORS))
    assert queries_df.columns == vectors.columns
    assert [
        matches.ids.tolist()
        for matches in get_matches(queries_df.toArrow().sort_by("id"))
    ] == EXPECTED_TOP_K


@pytest.mark.parametrize("limit", [1, 20, 700, 5000])
@pytest.mark.parametrize("piece_rows", [7, 600, 3000])
def test_top_k_is_exact_regardless_of_chunk_order(limit, piece_rows):
    rng, corpus_size = np.random.default_rng(0), 3000
    score_matrix = np.array(
        [
            rng.normal(size=corpus_size),
            np.zeros(corpus_size),
            rng.integers(0, 3, corpus_size) + rng.normal(size=corpus_size) * 1e-12,
            np.where(rng.random(corpus_size) < 0.005, 1.0, NO_MATCH),
            np.full(corpus_size, NO_MATCH),
        ]
    )
    search = matching.SearchSpec(
        lambda chunk: lambda _: score_matrix[:, chunk["id"]], limit, "id", 0
    )
    chunks = iter_slices(pa.table({"id": rng.permutation(corpus_size)}), piece_rows)
    results = search.scan(pa.table({"id": range(len(score_matrix))}), chunks)
    for scores, matches in zip(score_matrix.round(9), results, strict=True):
        top_ids = np.argsort(-scores, kind="stable")[:limit]
        assert matches.ids.tolist() == top_ids[scores[top_ids] != NO_MATCH].tolist()
        assert matches.scores.tolist() == scores[matches.ids].tolist()


@pytest.mark.parametrize("score", [np.nan, 1e30])
def test_rejects_nan_or_out_of_range_scores(score):
    with pytest.raises(ValueError):
        matching.TopKMatches(1).offer(np.arange(2), np.array([0.0, score]))


def test_tile_scoring_processes_corpus_in_chunks(vectors, monkeypatch):
    monkeypatch.setattr(matching, "PIECE_ROWS", 400)

    def scorer(chunk):
        if len(chunk) > 400:
            raise MemoryError
        return dot_product(chunk)

    grid = {"first_tile": lit(0), "query_blocks": lit(1), "corpus_blocks": lit(1)}
    tile_df = vectors.withColumns(grid)
    search = matching.SearchSpec(scorer, SEARCH.limit, "id", 32)
    matches_df = matching.score_tiles(tile_df, tile_df, search, 1)
    assert rows_of(matches_df.select("id", "match_ids")) == list(
        enumerate(EXPECTED_TOP_K)
    )


def test_pairs_without_shared_terms_are_masked_in_place():
    corpus = pa.table(
        {"terms": [[n % 7] for n in range(4000)], "weights": [[1.0]] * 4000}
    )
    score = scorers.shared_terms(corpus)
    tracemalloc.start()
    scores = score(corpus.slice(0, 128))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    has_shared_term = np.arange(128)[:, None] % 7 == np.arange(4000) % 7
    assert (scores == np.where(has_shared_term, 1.0, NO_MATCH)).all()
    assert peak < 1.2 * scores.nbytes


def assert_screening_preserves_top_k(scorer, screener):
    rng = np.random.default_rng(0)
    scored_pair_counts = []
    points = rng.normal(size=(30_000, 16))
    # These vectors are indistinguishable in float32, but their scores differ at ranking precision.
    points[::100] = points[0] + rng.normal(size=(300, 16)) * 3e-8
    corpus = pa.table(
        {"id": rng.permutation(len(points)), "vector": matrix_to_list_column(points)}
    )
    query_vectors = points[0] + rng.normal(size=(9, 16)) * 0.3
    query_vectors[3] = 0
    exclusions = [corpus["id"].to_pylist()[n * 100 :: 900] for n in range(8)] + [[]]
    queries = pa.table(
        {"vector": matrix_to_list_column(query_vectors), "liked": exclusions}
    )

    def spy_scorer(chunk):
        def score(query_batch):
            scored_pair_counts.append(len(query_batch) * len(chunk))
            return scorers.with_exclusions(scorer, "id", "liked")(chunk)(query_batch)

        return score

    search = matching.SearchSpec(spy_scorer, 5, "id", 0, screener=screener)
    results = list(search.scan(queries, iter_slices(corpus, 1000)))
    ids = corpus["id"].to_numpy()
    # The zero vector ties on every row; the other eight queries score under 20% of rows on average.
    assert sum(scored_pair_counts) < len(corpus) * (1 + 8 / 5)
    for matches, scores, excluded_ids in zip(
        results, scorer(corpus)(queries).round(9), exclusions, strict=True
    ):
        top_indices = np.lexsort((ids, -scores, np.isin(ids, excluded_ids)))[:5]
        assert matches.ids.tolist() == ids[top_indices].tolist()
        assert matches.scores.tolist() == scores[top_indices].tolist()


def test_cosine_screening_prunes_candidates_and_preserves_top_k():
    assert_screening_preserves_top_k(scorers.cosine, scorers.cosine_screen)


def test_dot_product_screening_prunes_candidates_and_preserves_top_k():
    assert_screening_preserves_top_k(dot_product, scorers.dot_product_screen)


def test_top_movies_are_exact_with_widely_varying_factor_norms(spark, monkeypatch):
    rng = np.random.default_rng(0)
    stored_norms = []
    store_corpus = matching.store_corpus
    user_factors = np.vstack([rng.integers(-9, 10, (40, 4)), np.zeros(4)])
    movie_factors = rng.integers(-9, 10, (6000, 4)) * 2.0 ** rng.integers(
        -3, 3, (6000, 1)
    )
    rows = [("user", n, 3.0, vector) for n, vector in enumerate(user_factors.tolist())]
    rows += [
        ("movie", n, None, vector) for n, vector in enumerate(movie_factors.tolist())
    ]
    schema = "side string, entity_id bigint, user_mean double, factors array<float>"

    def spy_store_corpus(corpus_df, search):
        stored_norms.extend(np.linalg.norm(row.vector) for row in corpus_df.collect())
        return store_corpus(corpus_df, search)

    monkeypatch.setattr(matching, "PIECE_ROWS", 400)
    monkeypatch.setattr(matching, "store_corpus", spy_store_corpus)
    top_movies_df = FactorModel(spark.createDataFrame(rows, schema)).top_movies(1)
    expected_ids = (user_factors @ movie_factors.T).argmax(axis=1).tolist()
    assert rows_of(top_movies_df.select("user_id", "movie_id")) == list(
        enumerate(expected_ids)
    )
    assert stored_norms == sorted(stored_norms, reverse=True)
