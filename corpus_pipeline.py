"""Five-stage pipeline from raw documents to training tokens. Each stage feeds the next.

Every stage takes a SparkSession, the documents, and the directory containing the labelled
`documents` and `benchmark` tables. All stages except the last preserve their input columns. Null
text is treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from recolake.llm.corpus import read_table
from recolake.llm.decontamination import drop_contaminated, find_leaks
from recolake.llm.line_dedup import LineIndex
from recolake.llm.queries import train_severity_model, tokenize_documents
from recolake.llm.simhash import drop_near_duplicates
from recolake.llm.toxicity import drop_toxic
from recolake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. No-op if there are no labels."""
    return drop_toxic(docs, train_severity_model(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, keeping all rows and recomputing `n_chars`."""
    stripped = LineIndex.empty(spark).insert(docs).strip(docs)
    if "n_chars" not in docs.columns:
        return stripped
    return stripped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per group of near-duplicates or of texts with no words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. No-op if the benchmark is empty."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
