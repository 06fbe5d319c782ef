import numpy as np

from recolake.llm.cuckoo import CuckooFilter
from recolake.llm.line_dedup import LineIndex
from recolake.operators.frames import create_small_dataframe
from tests.llm.brute_force import remove_common_lines
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    documents,
    sort_rows,
    generate_text,
    add_edge_case_rows,
)
from tests.support import rows_of


def make_page(page_id):
    footer = ["  All Rights Reserved\r", "all rights reserved", "Été", "été"][
        page_id % 4
    ]
    menus = [f"menu {page_id // 3}", f"tag {page_id // 2}"]
    return "\n".join([*menus, generate_text(8, page_id), "", footer, *menus])


LONG_TEXT = "\n".join(f"line {n}\nall rights reserved" for n in range(30_000))
ROWS = add_edge_case_rows(
    [*((n, make_page(n)) for n in range(200)), (200, LONG_TEXT), (201, "ÉTÉ\nmenu 1")]
)


def count_occupied_slots(index):
    return sum(
        np.count_nonzero(np.frombuffer(row.slots, "<u2"))
        for row in index.filters.collect()
    )


def test_cuckoo_filter_has_no_false_negatives_and_supports_removal():
    hashes = np.random.default_rng(0).integers(0, 2**64, 60_000, np.uint64)
    to_keep, to_remove, non_members = np.split(hashes, [5000, 13_000])
    cuckoo = CuckooFilter.of(np.append(to_keep, to_remove))
    assert (
        cuckoo.may_hold(to_remove).all() and cuckoo.may_hold(non_members).mean() < 0.001
    )
    cuckoo.remove(to_remove)
    deserialized = CuckooFilter.from_bytes(cuckoo.to_bytes())
    assert (
        deserialized.may_hold(to_keep).all()
        and deserialized.may_hold(to_remove).mean() < 0.001
    )
    assert not cuckoo.add(non_members)


def test_removes_common_lines_from_all_documents(spark, either_plan):
    docs_df = documents(spark, ROWS)
    index = LineIndex.empty(spark, min_documents=3, shards=1).insert(docs_df)
    expected_report = list(remove_common_lines(ROWS, ROWS, 3))
    assert rows_of(index.report(docs_df)) == sort_rows(expected_report)
    expected_rows = [
        (n, text and entry[3], *CLASHING_COLUMNS)
        for (n, text), entry in zip(ROWS, expected_report)
    ]
    stripped_df = index.strip(docs_df)
    assert stripped_df.columns == docs_df.columns and rows_of(stripped_df) == sort_rows(
        expected_rows
    )


def test_insert_is_idempotent_and_reverted_by_delete(spark, tmp_path):
    first_batch = ROWS[2:10]
    second_batch = [*ROWS[10:200], ROWS[-1]]
    docs_df = documents(spark, ROWS[:200])
    initial_index = LineIndex.empty(spark, min_documents=3, shards=2).insert(
        documents(spark, first_batch)
    )
    initial_index.insert(documents(spark, first_batch[:5] + second_batch)).save(
        str(tmp_path / "lines")
    )
    after_insert = LineIndex.load(spark, str(tmp_path / "lines"))
    ids_to_delete = [(n,) for n, _ in second_batch] + [(-1,), (10,)]
    after_delete = after_insert.delete(
        create_small_dataframe(spark, ids_to_delete, "doc_id bigint")
    )

    for index, indexed_rows in [
        (after_insert, first_batch + second_batch),
        (after_delete, first_batch),
    ]:
        expected = remove_common_lines(ROWS[:200], indexed_rows, 3)
        assert rows_of(index.report(docs_df)) == sort_rows(expected)
        assert (
            count_occupied_slots(index) == index.counts.where("documents >= 3").count()
        )
    assert rows_of(after_delete.counts) == rows_of(initial_index.counts)
    assert rows_of(after_delete.members) == rows_of(initial_index.members)


def test_exact_counts_override_filter_false_positives(spark):
    docs_df = documents(spark, ROWS[:30])
    loose_index = LineIndex.empty(spark, min_documents=1).insert(docs_df)
    strict_index = LineIndex(
        loose_index.members,
        loose_index.counts,
        loose_index.filters,
        3,
        loose_index.shards,
    )
    assert rows_of(strict_index.report(docs_df)) == sort_rows(
        remove_common_lines(ROWS[:30], ROWS[:30], 3)
    )
