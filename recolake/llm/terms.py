"""Tokenize texts and count terms. A term is a lowercased run of letters, marks and digits."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from recolake.llm import ragged
from recolake.llm.corpus import map_text_batches, text_or_empty
from recolake.operators.arrow import lengths

TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


class TermCounts(NamedTuple):
    """A sparse document-term matrix, sorted by row. `terms` holds indices into `vocabulary`."""

    vocabulary: pa.StringArray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    text_lengths: np.ndarray


def count_terms(texts: pa.StringArray) -> TermCounts:
    """Count term frequencies in non-null texts. The regex runs only once per distinct token."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = pc.dictionary_encode(tokens.flatten())
    token_terms = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), TERM_SEPARATOR_PATTERN
    )
    non_empty = pc.not_equal(token_terms.flatten(), "")
    encoded_terms = pc.dictionary_encode(token_terms.flatten().filter(non_empty))
    sizes = np.bincount(
        pc.list_parent_indices(token_terms).filter(non_empty),
        minlength=len(token_terms),
    )

    token_ids = np.asarray(encoded_tokens.indices)
    term_ids = np.asarray(encoded_terms.indices)[
        ragged.concat_ranges(ragged.offsets(sizes)[token_ids], sizes[token_ids])
    ]
    rows = np.repeat(
        np.repeat(np.arange(len(texts)), lengths(tokens)), sizes[token_ids]
    )
    keys, counts = np.unique(rows << 32 | term_ids, return_counts=True)
    text_lengths = np.bincount(rows, minlength=len(texts))
    return TermCounts(
        encoded_terms.dictionary, keys >> 32, keys & 0xFFFFFFFF, counts, text_lengths
    )


def build_term_vectors(df: DataFrame, label_col: str) -> DataFrame:
    """Return each row's integer label, distinct `terms`, their `counts`, and total `length`."""

    def vectorize(batch: pa.RecordBatch) -> list:
        term_counts = count_terms(batch["text"])
        sizes = np.bincount(term_counts.rows, minlength=len(batch))
        return [
            batch[label_col],
            ragged.to_list_column(
                term_counts.vocabulary.take(term_counts.terms), sizes
            ),
            ragged.to_list_column(term_counts.counts, sizes),
            term_counts.text_lengths,
        ]

    texts = df.select(
        col(label_col).cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = (
        f"{label_col} bigint, terms array<string>, counts array<int>, length bigint"
    )
    return map_text_batches(texts, vectorize, schema)
