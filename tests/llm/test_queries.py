"""The ready-made jobs and the pipeline, on sample, odd and empty tables."""

import hashlib
import os
import re
import struct
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from recolake.llm import queries
from recolake.llm.secret_scan import BASE_RULES, Rule
from recolake.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.made_up import documents, sort_rows, generate_text, add_edge_case_rows
from tests.support import assert_same_rows, rows_of

INPUT_TYPES = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
JVM_ONLY_JOBS = [
    queries.balanced_shards,
    queries.secret_spans,
    queries.benchmark_contamination,
]
JOBS = [
    *JVM_ONLY_JOBS,
    queries.toxicity_severity,
    queries.bpe_round_trip,
    queries.similar_documents,
    queries.common_line_removal,
    queries.archived_pages,
    queries.near_duplicate_groups,
    queries.repeated_passage_removal,
    corpus_pipeline.run,
]


def write_corpus(folder, **rows):
    for name, types in INPUT_TYPES.items():
        records = [dict(zip(types, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types)), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(folder, name):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(INPUT_TYPES[name]))
    return sorted(zip(*table.to_pydict().values()))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def compute_token_digests(rows):
    library = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            decoded.encode()
        )


@pytest.fixture(scope="module")
def rows(tiny_dir):
    return read_table_rows(tiny_dir, "documents")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tables_without_any_text_give_the_defined_rows(spark, tmp_path, job):
    blank = [(0, None), (20, None), (None, None)]
    folder = write_corpus(
        tmp_path,
        documents=blank,
        pages=blank,
        benchmark=blank,
        labels=[(0, 0), (20, None)],
    )
    expected = {queries.similar_documents: 0, corpus_pipeline.run: 1}.get(
        job, len(blank)
    )
    assert len(job(spark, folder).collect()) == expected


@pytest.mark.parametrize("job", JVM_ONLY_JOBS, ids=lambda job: job.__name__)
def test_no_step_runs_python_or_pairs_all_rows(spark, tiny_dir, monkeypatch, job):
    frames, write = [], DataFrameWriter.parquet

    def noting(writer, path):
        frames.append(writer._df)
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    frames.append(job(spark, tiny_dir))
    plans = "".join(
        frame._jdf.queryExecution().executedPlan().toString() for frame in frames
    )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_token_digests(spark, tiny_dir, rows):
    assert rows_of(queries.bpe_round_trip(spark, tiny_dir)) == list(
        compute_token_digests(rows)
    )


def test_secret_counts_and_digests(spark, sample_dir):
    rules = [*BASE_RULES[:2], Rule("hex", "[0-9a-f]+", min_length=16)]
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents"):
        spans = brute_force.find_secret_spans(text, rules)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in rules]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        expected.append((doc_id, *counts, sha256(listed.encode())))
    assert any(sum(row[1:4]) for row in expected)
    assert rows_of(queries.secret_spans(spark, sample_dir).drop("spans")) == expected


def test_similar_documents(spark, tiny_dir, rows):
    asking = {doc_id: text for doc_id, text in rows if doc_id % 20 == 0}
    expected = [hit[:3] for hit in brute_force.bm25_top_k(dict(rows), asking, 10)]
    assert rows_of(queries.similar_documents(spark, tiny_dir).drop("score")) == expected


def test_line_removal_matches_its_sql(spark, sample_dir):
    database = duckdb.connect()
    database.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
    )
    expected = database.sql(
        files("recolake.llm").joinpath("common_line_removal.sql").read_text()
    )
    assert_same_rows(
        queries.common_line_removal(spark, sample_dir), expected.to_arrow_table()
    )


def test_near_duplicate_groups(spark, tiny_dir, rows):
    groups = brute_force.group_near_duplicates(rows)
    expected = [(doc_id, f"{own:016x}", group) for doc_id, own, group in groups]
    assert rows_of(queries.near_duplicate_groups(spark, tiny_dir)) == expected


def test_repeated_passage_removal(spark, tiny_dir, rows):
    expected = [
        (doc_id, size, size - len(kept), len(spans), sha256(kept))
        for doc_id, size, spans, kept in brute_force.remove_repeated_substrings(
            rows, 200
        )
    ]
    assert rows_of(queries.repeated_passage_removal(spark, tiny_dir)) == expected


def test_each_stage_of_the_pipeline_takes_effect(spark, tmp_path):
    # "grawlix" is made up for the test, to stand in for an abusive word.
    clean = [(n, generate_text(80, n)) for n in range(100)]
    toxic = [(n, generate_text(80, n) + " grawlix" * 3) for n in range(100, 130)]
    with_footer = [
        (n, f"{generate_text(80, n)}\nAll rights reserved") for n in range(130, 140)
    ]
    copies = [(140, clean[5][1].replace(" ", "  ")), (141, generate_text(80, 130))]
    leaking = [(142, f"{generate_text(80, 142)} {generate_text(20, 'item')}")]
    rows = add_edge_case_rows(clean + toxic + with_footer + copies + leaking)
    folder = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(n, int(n >= 100)) for n in range(20, 125)],
        benchmark=[(0, generate_text(20, "item"))],
    )

    first = [row for row in rows if row not in toxic]
    second = [
        (n, text and text.removesuffix("\nAll rights reserved")) for n, text in first
    ]
    wordless = [row for row in second if not (row[1] or "").strip()]
    third = set(second) - {*copies, *wordless[1:]}
    fourth = third - set(leaking)
    docs = given = documents(spark, rows)
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [first, second, third, fourth]
    ):
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == given.columns
        assert rows_of(docs.select("doc_id", "text")) == sort_rows(expected)
    tokens = corpus_pipeline.tokenize(spark, docs, folder).drop("token_ids")
    assert set(rows_of(tokens)) == set(compute_token_digests(fourth))
