import pytest

from recolake.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from recolake.operators.frames import create_small_dataframe
from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    sort_rows,
    generate_text,
    add_edge_case_rows,
    words,
)
from tests.support import rows_of

ITEM_SIZES = [5, 9, 14, 20, 21, 37, 64, 300]
BENCHMARK_ITEMS = [
    *((size, generate_text(size, f"item {size}")) for size in ITEM_SIZES),
    *[
        (14, generate_text(14, "item 14")),
        (None, generate_text(9, "unnamed")),
        (1, None),
        (2, "?!"),
        (3, "two words"),
    ],
]


def make_contaminated_text(size, overlap):
    """Embed a prefix of a benchmark item in random text, with different case and punctuation."""
    leaked_words = words(size, f"item {size}")[: 4 + round(overlap * (size - 4))]
    return f"{generate_text(50, size)} {', '.join(leaked_words).upper()}.\n{generate_text(50, overlap)}"


TEXTS = [
    make_contaminated_text(size, overlap)
    for size in ITEM_SIZES
    for overlap in (1, 0.9, 0.8, 0.77, 0.6, 0.2)
]
ROWS = add_edge_case_rows(
    [
        *enumerate(TEXTS),
        (900, f"{generate_text(200_000, 'long')} {make_contaminated_text(14, 0.8)}"),
    ]
)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(
        spark, items, "item_id bigint, text string"
    ).selectExpr("*", "1 AS item")


@pytest.mark.parametrize("containment", [0.8, 0.5])
def test_find_leaks_matches_brute_force(spark, either_plan, containment):
    leaks_df = find_leaks(documents(spark, ROWS), benchmark(spark), containment)
    expected = sort_rows(
        brute_force.find_contamination(ROWS, BENCHMARK_ITEMS, containment)
    )
    assert (900, 14, 0.8) in expected
    assert rows_of(leaks_df.select("doc.doc_id", "item_id", "containment")) == expected


def test_contaminated_rows_are_flagged_and_dropped(spark):
    rows = [row for row in ROWS if row[0] != 900]
    docs_df = documents(spark, rows)
    expected_flags = [
        any(brute_force.find_contamination([row], BENCHMARK_ITEMS)) for row in rows
    ]
    leaks_df = find_leaks(docs_df, benchmark(spark))
    flagged_df = flag_contaminated(docs_df, leaks_df).select("doc_id", "contaminated")
    assert rows_of(flagged_df) == sort_rows(
        (row[0], flag) for row, flag in zip(rows, expected_flags)
    )
    clean_df = drop_contaminated(docs_df, leaks_df)
    expected_rows = [row for row, flag in zip(rows, expected_flags) if not flag]
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df.select("doc_id", "text")) == sort_rows(expected_rows)


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(documents(spark, ROWS[:5]), benchmark(spark, [])).isEmpty()
