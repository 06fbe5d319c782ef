"""Tests for rank fusion over lists shared by many owner blocks."""

import math
from collections import Counter

import numpy as np
import pytest

from recolake.operators import fusion
from recolake.operators.sizing import measure_size_bytes
from recolake.queries.similarity import similar_movies
from tests.support import rows_of


def test_ranked_lists_are_not_replicated_per_block(spark, monkeypatch):
    rng = np.random.default_rng(0)
    ids = rng.integers(-(2**63), 2**63, 1500)
    rankings = {str(n): rng.permutation(ids)[:1000].tolist() for n in range(5)} | {
        "5": []
    }
    lists_df = spark.createDataFrame(
        rankings.items(), "list_key string, ids array<bigint>"
    )
    routes_df = spark.range(7).selectExpr(
        "id AS source", "string(id) AS list_key", "0.5D AS weight"
    )
    owners_df = spark.range(60).selectExpr(
        "id", "sequence(0L, 6L) AS sources", "array(id) AS seen"
    )
    input_sizes = []
    apply_to_blocks = fusion.apply_to_blocks

    def spy_apply_to_blocks(left_df, right_df, *args):
        input_sizes.append(measure_size_bytes(right_df))
        return apply_to_blocks(left_df, right_df, *args)

    monkeypatch.setattr(fusion, "apply_to_blocks", spy_apply_to_blocks)
    packed_df = lists_df.withColumn("ids", fusion.packed_ids("ids"))
    fused_df = fusion.OwnerBlocks(owners_df, "id", routes_df, packed_df, 12).best_fused(
        5
    )

    expected_scores = Counter()
    for ranking in rankings.values():
        expected_scores.update(
            {id_: 0.5 / math.log2(pos) for pos, id_ in enumerate(ranking, 2)}
        )
    top_ids = sorted(
        expected_scores, key=lambda id_: (-round(expected_scores[id_], 9), id_)
    )[:5]
    assert rows_of(fused_df.select("owner", "rank", "id", "score", "candidates")) == [
        (owner, rank, id_, pytest.approx(expected_scores[id_]), len(expected_scores))
        for owner in range(60)
        for rank, id_ in enumerate(top_ids, 1)
    ]
    assert 0 < sum(input_sizes) < measure_size_bytes(packed_df)
