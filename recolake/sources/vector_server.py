"""Publish the vector index to an external vector server with a Qdrant-style REST API."""

import hashlib
import json
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, struct, to_json

from recolake.functions.arrays import unit_vector
from recolake.operators.sizing import spread
from recolake.sources.files import write_from_task
from recolake.sources.scratch import materialize

UPSERT_BATCH_SIZE = 256
TIMEOUT_SECONDS = 120

_VECTOR_COLUMNS = ("genre_slots", "genre_weights", "synopsis_embedding")


class VectorCollection(Protocol):
    """A sink for vector points. Executors call `upsert` concurrently, and again on task retries."""

    def recreate(self, config_json: str) -> None: ...

    def upsert(self, request_json: str) -> None: ...


@dataclass(frozen=True)
class ServerCollection:
    """A collection on a server, by its address, such as `http://host:6333/collections/movies`."""

    url: str

    def recreate(self, config_json: str) -> None:
        try:
            self._call("DELETE", self.url)
        except urllib.error.HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND:
                raise
        self._call("PUT", self.url, config_json.encode())

    def upsert(self, request_json: str) -> None:
        self._call("PUT", f"{self.url}/points?wait=true", request_json.encode())

    def _call(self, method: str, url: str, body: bytes | None = None) -> None:
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(url, body, headers, method=method)
        urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS).close()


@dataclass(frozen=True)
class FileCollection:
    """Writes request bodies as files in a new folder, for a dry run or a later bulk load."""

    folder: str

    def recreate(self, config_json: str) -> None:
        write_from_task(f"{self.folder}/collection.json", config_json.encode())

    def upsert(self, request_json: str) -> None:
        body = request_json.encode()
        write_from_task(
            f"{self.folder}/points/{hashlib.sha256(body).hexdigest()}.json", body
        )


def publish(
    index: DataFrame, collection: VectorCollection, dimensions: int
) -> DataFrame:
    """Recreate the collection, upsert all points from the executors and return a receipt for each.

    Genre vectors are sent as sparse unit vectors, so their dot product equals cosine similarity.
    """
    collection_config = {
        "vectors": {"synopsis_embedding": {"size": dimensions, "distance": "Cosine"}},
        "sparse_vectors": {"genre_tfidf": {}},
    }
    genre_vector = struct(
        col("genre_slots").alias("indices"),
        unit_vector("genre_weights").alias("values"),
    )
    point = struct(
        col("movie_id").alias("id"),
        struct(*index.drop(*_VECTOR_COLUMNS).columns).alias("payload"),
        struct(genre_vector.alias("genre_tfidf"), "synopsis_embedding").alias("vector"),
    )

    def upsert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), UPSERT_BATCH_SIZE):
                points = batch["point"].slice(start, UPSERT_BATCH_SIZE).to_pylist()
                collection.upsert(f'{{"points":[{",".join(points)}]}}')
            yield batch.drop_columns("point")

    collection.recreate(json.dumps(collection_config))
    points = spread(index, "movie_id").select("movie_id", to_json(point).alias("point"))
    points_with_size = points.withColumn("point_bytes", octet_length("point"))
    return materialize(
        points_with_size.mapInArrow(
            upsert_partition, "movie_id bigint, point_bytes int"
        )
    )
