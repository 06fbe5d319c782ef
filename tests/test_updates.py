"""Tests for merging ratings and for building, upserting and publishing the vector index."""

import io
import json
import urllib.error
import urllib.request

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from recolake.plans.vector_index import build_index
from recolake.sources import vector_server
from recolake.stages import bronze, silver
from recolake.stages.workspace import Workspace
from tests.made_up import movie
from tests.support import rows_of


def test_build_index_rejects_wrong_vector_dimensions(spark, awkward_dir):
    movies, genres, embeddings = Workspace(spark, awkward_dir).read_all(
        bronze.bronze_movies,
        silver.silver_genres_tfidf,
        silver.silver_synopsis_embeddings,
    )
    truncated_embeddings = embeddings.withColumn(
        "synopsis_embedding", F.slice("synopsis_embedding", 1, 383)
    )
    with pytest.raises(SparkRuntimeException, match="384 dimensions"):
        build_index(movies, genres, truncated_embeddings).collect()
    out_of_range_genres = genres.withColumn(
        "genre_slots", transform("genre_slots", lambda slot: slot + 1000)
    )
    with pytest.raises(SparkRuntimeException, match="1000 dimensions"):
        build_index(movies, out_of_range_genres, embeddings).collect()


def test_server_collection_sends_expected_http_requests(monkeypatch):
    # The URL is a placeholder and urlopen is mocked, so no requests are sent.
    url = "http://vectors.invalid/collections/movies"
    calls = []

    def fake_urlopen(request, timeout):
        calls.append((request.method, request.full_url, request.data))
        if request.method == "DELETE":
            raise urllib.error.HTTPError(url, 404, "no such collection", {}, None)
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    collection = vector_server.ServerCollection(url)
    collection.recreate("{}")
    collection.upsert("[]")
    points_url = f"{url}/points?wait=true"
    assert calls == [
        ("DELETE", url, None),
        ("PUT", url, b"{}"),
        ("PUT", points_url, b"[]"),
    ]
