import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException

from recolake.llm import warc
from recolake.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    format_record,
    pack_archive,
    unpack_archive,
)
from recolake.operators.frames import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, sort_rows, generate_text
from tests.support import rows_of

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-01",
}
RECORD = format_record(HEADERS, b"hello")
HTMLS = [
    *(f"<p>{generate_text(40, n if n % 3 else 0)}</p>" for n in range(150)),
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    generate_text(300_000, "long") + " " * 400_000,
]
PAGES = [
    *((n, f"https://example.com/{n}", html) for n, html in enumerate(HTMLS)),
    *[
        (0, "https://example.com/0", HTMLS[0]),
        (None, None, HTMLS[1]),
        (None, "", "only here"),
    ],
    (500, "https://example.com/é x\r\nWARC-Type: forged", HTMLS[2]),
]


def pages(spark, rows=PAGES):
    df = create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    return df.selectExpr("*", "1 AS payload", "2 AS digest", "3 AS first_id")


def unpack_records(archive):
    return list(unpack_archive(io.BytesIO(archive)))


def catalog(rows, min_bytes):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        ]
        canonical_id = (
            min(matching_ids) if matching_ids and len(payload) >= min_bytes else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), digest, *type_and_reference


def test_archive_has_dictionary_frame_and_one_frame_per_record():
    archive = pack_archive([RECORD, RECORD])
    magic, size = struct.unpack_from("<II", archive)
    first, second = unpack_records(archive)
    assert (magic, 8 + size) == (
        DICTIONARY_FRAME_MAGIC,
        first.offset,
    ) and second.payload == b"hello"
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : first.offset])
    )
    assert (
        zstandard.ZstdDecompressor(dictionary).decompress(archive[second.offset :])
        == RECORD
    )
    uncompressed_dict_frame = (
        struct.pack("<II", magic, len(dictionary)) + dictionary.as_bytes()
    )
    assert (
        unpack_records(uncompressed_dict_frame + archive[second.offset :])[0].payload
        == b"hello"
    )
    assert "ictionary" in unpack_records(archive[second.offset :])[0].error


# These records are intentionally corrupted.
@pytest.mark.parametrize(
    "record, problem",
    [
        (RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "no valid WARC header"),
        (RECORD.replace(b"WARC-Date", b"Some-Date"), "warc-date is missing"),
        (RECORD.replace(b"Length: 5", b"Length: 6"), "content length"),
        (RECORD[:-2], "content length"),
        (RECORD + RECORD, "content length"),
        (RECORD.replace(b"hello", b"jello"), "block-digest"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(record, problem):
    corrupt, valid = unpack_records(
        zstandard.compress(record) + zstandard.compress(RECORD)
    )
    assert problem in corrupt.error and (valid.error, valid.payload) == (None, b"hello")


def test_reports_archive_truncated_mid_frame():
    archive = pack_archive([RECORD])
    mid_frame_offsets = set(range(1, len(archive))) - {
        unpack_records(archive)[0].offset
    }
    assert all(unpack_records(archive[:n])[-1].error for n in mid_frame_offsets)


@pytest.mark.parametrize("min_bytes", [0, 20])
def test_pages_round_trip(spark, either_plan, tmp_path, min_bytes):
    archive_dir = str(tmp_path / "my archives")
    files = warc.write_archives(
        pages(spark), archive_dir, min_bytes, archive_bytes=10_000
    ).collect()
    assert len(files) > 8 and sum(row.records for row in files) == len(PAGES)
    records = warc.read_archives(spark, archive_dir)
    expected = list(catalog(PAGES, min_bytes))
    assert rows_of(warc.catalog_pages(records).drop("url")) == sort_rows(expected)
    expected_payloads = [
        (html or "").encode()
        for (*_, html), row in zip(PAGES, expected)
        if row[4] is None
    ]
    responses = records.where("headers['warc-type'] = 'response'").collect()
    assert sorted(row.payload for row in responses) == sorted(expected_payloads)


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    original_write = warc.write_from_task

    def write_then_fail_once(uri, content):
        original_write(uri, content)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")

    monkeypatch.setattr(warc, "write_from_task", write_then_fail_once)
    warc.write_archives(pages(spark, PAGES[:20]), str(tmp_path / "out"))
    assert warc.read_archives(spark, str(tmp_path / "out")).count() == 20


def test_corrupt_archive_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(pack_archive([RECORD, RECORD])[:-3])
    errors = rows_of(
        warc.read_archives(spark, str(tmp_path), strict=False).select("error")
    )
    assert errors == [("the archive ends inside a frame",), (None,)]
    with pytest.raises(PythonException, match="cut.warc.zst, offset"):
        warc.read_archives(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark), str(tmp_path))
