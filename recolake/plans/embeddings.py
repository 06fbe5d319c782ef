"""Encode overviews as unit vectors.

An *encoder* is any function that maps movies (`movie_id`, `overview`) to their embeddings. This
module builds two kinds: one sums word vectors, and the other wraps any batch text embedding model.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, forall, length, pandas_udf, size

from recolake.operators.arrow import (
    matrix_to_list_column,
    iter_slices,
    split_like,
    normalize_rows,
)
from recolake.operators.blocks import (
    BLOCK_COLUMN,
    apply_to_blocks,
    hash_to_block,
    estimate_num_blocks,
    replicate_to_blocks,
)
from recolake.operators.sizing import fits_broadcast, spread

Encoder = Callable[[DataFrame], DataFrame]
TextModel = Callable[[Sequence[str]], np.ndarray]

SYNOPSIS_DIMENSIONS = 384
EMBEDDING_SCHEMA = "movie_id bigint, synopsis_embedding array<float>"

_NON_LETTER_PATTERN = r"\PL+"
# Approximate characters per word, including the separator. Used to size the overview blocks.
_WORD_LENGTH = 6
# Number of texts processed at a time. Bounds memory use regardless of Spark's batch size.
_ENCODE_BATCH_SIZE = 512


def make_word_vector_encoder(word_vectors: DataFrame) -> Encoder:
    """Build an encoder that returns the normalized sum of each text's word vectors.

    Tokens are lowercased runs of letters. A text with no in-vocabulary tokens gets a zero vector.
    The model is broadcast if it fits the broadcast limit. Otherwise, each block of texts receives
    only the word vectors it uses.
    """
    all_finite = forall("weights", lambda weight: F.abs(weight) < float("inf"))
    valid_vectors = word_vectors.where(
        (size("weights") == SYNOPSIS_DIMENSIONS) & all_finite
    )

    def encode(movies: DataFrame) -> DataFrame:
        texts = movies.select("movie_id", "overview")
        if fits_broadcast(word_vectors):
            return _encode_with_broadcast(texts, valid_vectors)
        return _encode_in_blocks(texts, valid_vectors)

    return encode


def make_model_encoder(load_model: Callable[[], TextModel]) -> Encoder:
    """Build an encoder that loads the model once per task and L2-normalizes its output."""

    @pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in batches:
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
                chunk = (
                    texts.iloc[start : start + _ENCODE_BATCH_SIZE].fillna("").tolist()
                )
                vectors = normalize_rows(np.asarray(model(chunk), np.float64))
                yield pd.Series(list(vectors.astype(np.float32)))

    def encode(movies: DataFrame) -> DataFrame:
        texts = spread(movies.select("movie_id", "overview"), "movie_id")
        return texts.select("movie_id", embed("overview").alias("synopsis_embedding"))

    return encode


def _encode_with_broadcast(texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    model = texts.sparkSession.sparkContext.broadcast(word_vectors.toArrow())

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(
                pa.Table.from_batches([batch]), _ENCODE_BATCH_SIZE
            ):
                yield from _embed(chunk, model.value).to_batches()

    return spread(texts, "movie_id").mapInArrow(embed, EMBEDDING_SCHEMA)


def _encode_in_blocks(texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    row_count, mean_length = texts.agg(count("*"), avg(length("overview"))).first()
    row_bytes = int(4 * SYNOPSIS_DIMENSIONS * (1 + (mean_length or 0) / _WORD_LENGTH))
    num_blocks = estimate_num_blocks(texts.sparkSession, row_count, row_bytes)
    texts = texts.withColumn(BLOCK_COLUMN, hash_to_block("movie_id", num_blocks))
    block_vocab = texts.mapInArrow(
        _extract_block_vocabulary, f"{BLOCK_COLUMN} int, word string"
    ).distinct()
    block_vectors = replicate_to_blocks(block_vocab, word_vectors, "word", num_blocks)
    return apply_to_blocks(texts, block_vectors, num_blocks, _embed, EMBEDDING_SCHEMA)


def _extract_block_vocabulary(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(pa.Table.from_batches([batch]), _ENCODE_BATCH_SIZE):
            words = _tokenize(chunk["overview"].combine_chunks())
            block_ids = chunk[BLOCK_COLUMN].take(pc.list_parent_indices(words))
            yield from pa.table(
                {BLOCK_COLUMN: block_ids, "word": pc.list_flatten(words)}
            ).to_batches()


def _tokenize(texts: pa.Array) -> pa.ListArray:
    tokens = pc.split_pattern_regex(texts.fill_null(""), _NON_LETTER_PATTERN)
    encoded = pc.list_flatten(tokens).dictionary_encode()
    # Arrow lowercases per character, which mishandles a final sigma or a dotted capital I.
    lowercased = pa.array(
        [word.lower() or None for word in encoded.dictionary.to_pylist()], pa.string()
    )
    return pa.ListArray.from_arrays(tokens.offsets, lowercased.take(encoded.indices))


def _embed(texts: pa.Table, model: pa.Table) -> pa.Table:
    weights = np.asarray(pc.list_flatten(model["weights"])).reshape(
        -1, SYNOPSIS_DIMENSIONS
    )
    words = _tokenize(texts["overview"].combine_chunks())
    word_ids = np.asarray(
        pc.index_in(pc.list_flatten(words), model["word"]).fill_null(-1)
    )
    sums = np.zeros((len(texts), SYNOPSIS_DIMENSIONS))
    for row, row_word_ids in enumerate(split_like(word_ids, words)):
        unique_ids, counts = np.unique(
            row_word_ids[row_word_ids >= 0], return_counts=True
        )
        sums[row] = (weights[unique_ids] * counts[:, None]).sum(axis=0)
    vectors = matrix_to_list_column(normalize_rows(sums).astype(np.float32))
    return pa.table({"movie_id": texts["movie_id"], "synopsis_embedding": vectors})
