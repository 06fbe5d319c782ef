"""Predefined corpus jobs. Each takes a SparkSession and a directory of input tables.

The tables are `documents` (`doc_id`, `text`), `labels` (`doc_id`, `toxic`), `benchmark`
(`item_id`, `text`) and `pages` (`page_id`, `url`, `html`). Texts and token lists are reported as
digests so that runs can be compared; the underlying operators return the full content.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from recolake.errors import InvalidSettingsError
from recolake.llm import bpe, decontamination, secret_scan, simhash, toxicity, warc
from recolake.llm.corpus import read_table
from recolake.llm.line_dedup import LineIndex
from recolake.llm.search import SearchIndex
from recolake.llm.sharding import assign_shards
from recolake.llm.suffix_dedup import remove_duplicate_substrings
from recolake.sources.scratch import get_scratch_folder

# Abuse is isolated (grade 1), repeated at 4+ occurrences (grade 2), or sustained at 10+ (grade 3).
ESCALATION_THRESHOLDS = (4, 10)
TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 16
QUERY_SAMPLE_INTERVAL = 20
HITS_PER_QUERY = 10


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_severity_model(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts for the three base kinds."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten BM25 matches in the corpus for each document with an id divisible by 20."""
    docs = read_table(spark, data_dir, "documents")
    query_docs = docs.where(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    queries = query_docs.select(col("doc_id").alias("query_id"), "text")
    return SearchIndex.build(docs).search(queries, HITS_PER_QUERY)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and return a per-document summary."""
    docs = read_table(spark, data_dir, "documents")
    report = LineIndex.empty(spark).insert(docs).report(docs)
    return report.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return each page's record metadata."""
    archive_dir = get_scratch_folder(spark).fresh("archives").uri
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.catalog_pages(warc.read_archives(spark, archive_dir)).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items and list the matching item ids."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and return a per-document summary."""
    zero = lit(0).cast("bigint")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a toxicity severity model on the labelled documents in `data_dir`."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    grades = labels.select("doc_id", col("toxic").alias("grade"))
    return toxicity.fit_severity_model(docs, grades, escalate_at=ESCALATION_THRESHOLDS)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_tokens`, digests of the ids and decoded text, and `token_ids` per row.

    `tokenizer_dir` holds the tokenizer file and defaults to the TOKENIZER_DIR environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise InvalidSettingsError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    vocabulary = bpe.Vocabulary.from_file(os.path.join(resolved_dir, TOKENIZER_FILE))
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
