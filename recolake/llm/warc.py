"""Read and write web pages as Zstandard-compressed WARC archives."""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, substring_index, unhex

from recolake.limits import MEBIBYTE
from recolake.llm.corpus import TEXT_BATCH_BYTES, repartition_if_small, text_or_empty
from recolake.llm.warc_format import (
    CorruptArchiveError,
    format_record,
    pack_archive,
    sha1_digest,
    unpack_archive,
)
from recolake.operators.arrow import arrow_schema, rows_to_table
from recolake.operators.joins import join_lookup
from recolake.sources.files import Location, resolve_task_path, write_from_task
from recolake.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.zst"
PAGE_ID_HEADER = "WARC-X-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters allowed in a URL without percent-encoding.
URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"

_FILES_SCHEMA = "name string, records bigint, bytes bigint"
_RECORDS_SCHEMA = "archive string, offset bigint, headers map<string, string>, payload binary, error string"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 * MEBIBYTE,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: rows with the smallest id (nulls last) become response
    records and the rest become revisit records. A null URL is written as `about:blank`. Each
    archive holds about `archive_bytes` before compression. Returns each file's `name`, `records`
    and `bytes`.

    Tasks write to a staging directory. Only files from attempts that Spark accepted are committed.
    """
    output_dir = Location.of(pages.sparkSession, path)
    if output_dir.exists():
        raise FileExistsError(output_dir.uri)
    output_uri = output_dir.make_folder().uri
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = arrow_schema(_FILES_SCHEMA)

    def stage_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in pa.table(batch).to_batches(256)
        )
        records = (
            _record(page, date) for chunk in chunks for page in chunk.to_pylist()
        )
        for group in _filled(records, len, archive_bytes):
            name = uuid.uuid4().hex + ARCHIVE_SUFFIX
            content = pack_archive(group)
            write_from_task(f"{output_uri}/_drafts/{name}", content)
            yield from rows_to_table(
                [(name, len(group), len(content))], schema
            ).to_batches()

    def commit_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_path(output_uri)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if fs.get_file_info(f"{root}/{name}").type == FileType.NotFound:
                    fs.move(f"{root}/_drafts/{name}", f"{root}/{name}")
            yield batch

    staged_files = materialize(
        _with_original_page_id(pages, min_revisit_bytes).mapInArrow(
            stage_archives, _FILES_SCHEMA
        )
    )
    return materialize(staged_files.mapInArrow(commit_archives, _FILES_SCHEMA))


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the `.warc.zst` files under `path`, one row per record. Files of any size are streamed.

    The columns are `archive`, `offset`, `headers` (keyed by lowercase name), `payload` and `error`.
    Frames, mandatory headers, lengths and digests are validated. Corrupt data fails the job if
    `strict` is set; otherwise it produces a row with only `archive`, `offset` and `error`.
    """
    schema = arrow_schema(_RECORDS_SCHEMA)

    def iter_records(uri: str) -> Iterator[tuple]:
        fs, file_path = resolve_task_path(uri)
        with fs.open_input_stream(
            file_path, compression=None, buffer_size=MEBIBYTE
        ) as stream:
            for record in unpack_archive(stream):
                if strict and record.error:
                    raise CorruptArchiveError(
                        f"{uri}, offset {record.offset}: {record.error}"
                    )
                yield uri, *record

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["path"].to_pylist())
        rows = (row for uri in uris for row in iter_records(uri))
        for group in _filled(
            rows, lambda row: 1024 + len(row[3] or b""), TEXT_BATCH_BYTES
        ):
            yield from rows_to_table(group, schema).to_batches()

    archive_files = spark.read.load(
        path,
        format="binaryFile",
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    return archive_files.select("path").mapInArrow(read_partition, _RECORDS_SCHEMA)


def catalog_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from the response and revisit records returned by `read_archives`.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and
    `url`. For a revisit, `payload_bytes` and `refers_to` are the size and page id of the original
    response, or null if that response is missing.
    """
    headers = col("headers")
    metadata = records.select(
        headers[PAGE_ID_HEADER.lower()].try_cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("stored_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original"),
    )
    materialized = materialize(metadata)
    responses = materialized.where(col("record_type") == "response")
    revisits = materialized.where(col("record_type") == "revisit").drop("stored_bytes")
    originals = responses.groupBy(col("record_id").alias("original")).agg(
        F.min("page_id").alias("refers_to"), F.min("stored_bytes").alias("stored_bytes")
    )
    referenced = originals.join(
        revisits.select("original").distinct(), "original", "left_semi"
    )
    resolved = join_lookup(revisits, materialize(referenced), "original", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        col("stored_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def _with_original_page_id(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `first_id`, the smallest page id for each duplicated payload of at least `min_bytes`."""
    payload = text_or_empty("html").cast("binary")
    hashed_pages = repartition_if_small(pages.select("page_id", "url", "html")).select(
        col("page_id").cast("bigint"),
        col("url").cast("string").cast("binary").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    duplicates = (
        hashed_pages.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return join_lookup(
        hashed_pages, materialize(duplicates.drop("copies")), "digest", "left"
    )


def _record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        id_hash = hashlib.sha1(page["digest"] + str(page_id).encode()).digest()
        return f"<urn:uuid:{uuid.UUID(bytes=id_hash[:16], version=5)}>"

    payload = page["payload"]
    is_revisit = page["first_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URL_SAFE_CHARS),
        "WARC-Payload-Digest": sha1_digest(payload),
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["first_id"]),
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return format_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _filled(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch items in order, flushing each batch once it reaches or exceeds `target_size`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
