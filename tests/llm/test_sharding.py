import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recolake.llm.sharding import PrefixHistogram, PrefixRange, assign_shards
from tests.llm.brute_force import smallest_capacity
from tests.llm.made_up import documents, sort_rows, generate_text, add_edge_case_rows

VARIED_ROWS = add_edge_case_rows(
    [(n, generate_text(1 + n % 500 * 7 % 90, n % 500)) for n in range(600)]
)
SKEWED_ROWS = VARIED_ROWS + [
    (n, generate_text(40, "copied")) for n in range(1000, 1300)
]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=25), st.integers(1, 8))
def test_shard_boundaries_minimize_capacity(sizes, num_shards):
    histogram = PrefixHistogram(
        [PrefixRange(f"{n:02}", size, 1) for n, size in enumerate(sizes)]
    )
    capacity = histogram.smallest_capacity(num_shards)
    boundaries = [0, *histogram.cuts(num_shards, capacity), sum(sizes)]
    assert capacity == smallest_capacity(sizes, num_shards)
    assert boundaries == sorted(boundaries) and not histogram.divided_by(boundaries)
    assert (
        max(end - start for start, end in zip(boundaries, boundaries[1:])) == capacity
    )


@pytest.mark.parametrize(
    "rows, shards, listed_groups",
    [
        (VARIED_ROWS, 7, 1024),
        (VARIED_ROWS, 7, 1),
        (SKEWED_ROWS, 6, 2),
        (VARIED_ROWS[:3], 16, 8),
        (VARIED_ROWS, 1, 8),
    ],
    ids=["varied", "opened in steps", "one large group", "too few groups", "one shard"],
)
def test_shards_are_optimally_balanced_and_colocate_duplicates(
    spark, rows, shards, listed_groups
):
    assignments = assign_shards(documents(spark, rows), shards, listed_groups).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert sort_rows(row[:3] for row in assignments) == sort_rows(expected)

    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        group_sizes[row.digest] += row.size
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    shard_ids = [
        shard for _, shard in sorted({(row.digest, row.shard) for row in assignments})
    ]
    assert len(shard_ids) == len(group_sizes) and shard_ids == sorted(shard_ids)
    assert sorted(shard_sizes) == list(range(min(shards, len(group_sizes))))
    assert max(shard_sizes.values()) == smallest_capacity(
        [group_sizes[digest] for digest in sorted(group_sizes)], shards
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
