import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recolake.llm.collection_bwt import iter_sorted_suffixes
from recolake.llm.suffix_dedup import WINDOW_BATCH_SIZE, remove_duplicate_substrings
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.made_up import documents, sort_rows, generate_text, add_edge_case_rows
from tests.support import rows_of

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=14).map(bytes), min_size=1
)


def random_string(length, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@settings(max_examples=120, deadline=None)
@given(STRINGS, st.sampled_from([3, 300]), st.sampled_from([4, 1000]))
def test_bwt_and_lcp_match_naive_suffix_sort(
    tmp_path_factory, strings, max_lcp, segment_rows
):
    entries = [
        (string[offset:], string[offset - 1] + 1 if offset else 0)
        for string in strings
        for offset in range(len(string) + 1)
    ]
    suffix_array = sorted(
        range(len(entries)), key=lambda position: entries[position][0]
    )
    suffixes, expected_bwt = zip(*(entries[position] for position in suffix_array))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]

    scratch_dir = tmp_path_factory.mktemp("generations")
    segments = list(
        iter_sorted_suffixes(strings, max_lcp, scratch_dir.as_uri(), segment_rows)
    )
    bwt, lcp, positions = (np.concatenate(column).tolist() for column in zip(*segments))
    assert (positions, bwt) == (suffix_array, list(expected_bwt))
    assert lcp == [min(length, max_lcp) for length in expected_lcp]
    assert max(
        len(segment.places) for segment in segments
    ) <= segment_rows and not os.listdir(scratch_dir)


def test_removes_all_repeated_passages_of_at_least_200_bytes(spark, either_plan):
    at_threshold = random_string(200, "exact")
    below_threshold = random_string(199, "short")
    split_text = random_string(300, "halves")
    long_text = random_string(WINDOW_BATCH_SIZE + 5000, "long")
    texts = [
        *(generate_text(100, n) for n in range(4)),
        *(f"{n}{at_threshold}{n} {n}{below_threshold}{n}" for n in range(2)),
        *(split_text, "<" + split_text[:150], split_text[150:] + ">"),
        *(
            generate_text(60, "twice") + "|" + generate_text(60, "twice"),
            "A" * 201,
            "B" * 200,
            "CDE" * 3000,
        ),
        *("é" + random_string(250, "cut") + "é", "ũ" + random_string(250, "cut") + "è"),
        *(long_text, long_text[WINDOW_BATCH_SIZE - 150 : WINDOW_BATCH_SIZE + 350]),
        *[generate_text(70, "copied"), "a short copy"] * 60,
    ]
    rows = add_edge_case_rows(list(enumerate(texts)))
    assert rows_of(remove_duplicate_substrings(documents(spark, rows))) == sort_rows(
        remove_repeated_substrings(rows, 200)
    )


@pytest.mark.parametrize("width, hot_fragments", [(1, 20_000), (12, 20_000), (16, 3)])
def test_dense_repeats_and_frequent_anchors(spark, width, hot_fragments):
    rows = [
        (n, random_string(n % 90, n, "ab") + "a shared line"[: n % 14] + "c" * (n % 40))
        for n in range(120)
    ]
    cleaned = remove_duplicate_substrings(documents(spark, rows), width, hot_fragments)
    assert rows_of(cleaned) == sort_rows(remove_repeated_substrings(rows, width))
