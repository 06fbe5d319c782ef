"""Tests for text encoders, using small synthetic models."""

import numpy as np
import pyarrow as pa
import pytest

from recolake.operators.blocks import BLOCK_COLUMN
from recolake.plans import embeddings
from recolake.plans.embeddings import make_word_vector_encoder
from recolake.settings import Settings
from recolake.stages.silver import silver_synopsis_embeddings
from recolake.stages.workspace import Workspace
from tests.made_up import format_catalog_csv, movie
from tests.support import make_input_df, rows_of

BASIS_VECTORS = np.eye(384, dtype=np.float32)


def test_tokens_are_lowercased_letter_sequences(spark, either_plan):
    word_vectors = {
        "οδος": BASIS_VECTORS[0],
        "été": BASIS_VECTORS[1],
        "up": BASIS_VECTORS[2],
        "down": -BASIS_VECTORS[2],
    }
    encode = make_word_vector_encoder(
        make_input_df(spark, "word_vectors", word_vectors.items())
    )
    cases = {
        "ΟΔΟΣ": BASIS_VECTORS[0],
        "ÉTÉ_up": (BASIS_VECTORS[1] + BASIS_VECTORS[2]) / np.sqrt(2),
        "up2down": np.zeros(384),
        "upé été": np.zeros(384),
        None: np.zeros(384),
        "filler " * 100_000 + "up": BASIS_VECTORS[2],
    }
    movies_df = spark.createDataFrame(
        enumerate(cases), "movie_id bigint, overview string"
    )
    vectors = [vector for _, vector in rows_of(encode(movies_df))]
    np.testing.assert_allclose(vectors, list(cases.values()), atol=1e-7)


def test_word_vector_encoder_limits_batch_size(spark, monkeypatch):
    embed = embeddings._embed

    def embed_with_batch_limit(texts, model):
        if len(texts) > 512:
            raise MemoryError
        return embed(texts, model)

    monkeypatch.setattr(embeddings, "_embed", embed_with_batch_limit)
    count = 700 * spark.sparkContext.defaultParallelism
    movies_df = spark.range(count).selectExpr(
        "id AS movie_id", "if(id % 2 = 0, 'a', 'b') AS overview"
    )
    encode = make_word_vector_encoder(
        make_input_df(spark, "word_vectors", [("b", BASIS_VECTORS[0])])
    )
    first_components_df = encode(movies_df).selectExpr(
        "movie_id", "synopsis_embedding[0]"
    )
    assert rows_of(first_components_df) == [(n, n % 2) for n in range(count)]


def encode_protobuf(*fields):
    """Serialize (field number, int or bytes) pairs as a protobuf message."""

    def varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + varint(value // 128)
        )

    return b"".join(
        (
            varint(8 * field_number) + varint(value)
            if isinstance(value, int)
            else varint(8 * field_number + 2) + varint(len(value)) + value
        )
        for field_number, value in fields
    )


def build_onnx_lookup_model(table):
    """Build a serialized ONNX model that looks up each token ID in an embedding table."""
    float_type, int64_type = 1, 7

    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    rows, columns = table.shape
    weights = encode_protobuf(
        (1, rows), (1, columns), (2, float_type), (8, b"table"), (9, table.tobytes())
    )
    node = encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    io_fields = [
        (11, encode_value_info(b"input_ids", int64_type)),
        (12, encode_value_info(b"tokens", float_type)),
    ]
    graph = encode_protobuf((1, node), (2, b"lookup"), (5, weights), *io_fields)
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_sentence_model_overrides_word_vectors_and_does_not_truncate(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_onnx_lookup_model(BASIS_VECTORS[:3]))
    catalog = [movie(1, overview="a " * 300 + "b " * 400), movie(2, overview="b")]
    catalog += [
        movie(3, overview="\t"),
        *(movie(n, overview="a " * n) for n in range(4, 200)),
    ]
    (tmp_path / "movies_metadata.csv").write_text(format_catalog_csv(catalog))

    workspace = Workspace(
        spark, str(tmp_path), settings=Settings(sentence_model=str(tmp_path))
    )
    vectors = [
        vector for _, vector in rows_of(workspace.read(silver_synopsis_embeddings))
    ]
    expected = [
        0.6 * BASIS_VECTORS[1] + 0.8 * BASIS_VECTORS[2],
        BASIS_VECTORS[2],
        np.zeros(384),
        *[BASIS_VECTORS[1]] * 196,
    ]
    np.testing.assert_allclose(vectors, expected, atol=1e-7)


def test_model_encoder_limits_batch_size(spark, large_data_plans):
    def encode(texts):
        if len(texts) > 512:
            raise MemoryError
        return np.eye(2)[[int(text) % 2 for text in texts]]

    movies_df = spark.range(0, 1200, 1, 1).selectExpr(
        "id AS movie_id", "string(id) AS overview"
    )
    encoded = dict(embeddings.make_model_encoder(lambda: encode)(movies_df).collect())
    assert encoded == {n: [1 - n % 2, n % 2] for n in range(1200)}


def test_block_vocabulary_is_extracted_in_batches():
    batch = pa.record_batch(
        {BLOCK_COLUMN: range(5000), "overview": ["Two words"] * 5000}
    )
    chunks = list(embeddings._extract_block_vocabulary([batch]))
    assert max(map(len, chunks)) == 2 * embeddings._ENCODE_BATCH_SIZE
    assert [tuple(row.values()) for chunk in chunks for row in chunk.to_pylist()] == [
        (block, word) for block in range(5000) for word in ("two", "words")
    ]
