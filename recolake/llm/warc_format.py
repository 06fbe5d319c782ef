"""Encode and decode Zstandard WARC archives: a dictionary frame, then one frame per record."""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Zstandard magic numbers. Archives store their dictionary in a dedicated type of skippable frame.
DATA_FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLES = 256

SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive violates the Zstandard container format or the WARC format."""


class WarcRecord(NamedTuple):
    """A parsed record, or its `error`, at a byte offset. Header names are lowercased."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None = None
    error: str | None = None


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting null headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    ]
    return (
        "\r\n".join([SUPPORTED_VERSIONS[-1], *lines]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def pack_archive(records: Sequence[bytes]) -> bytes:
    """Compress each record into its own frame, using a dictionary trained on a sample of them."""
    samples = [
        records[i * len(records) // DICTIONARY_SAMPLES][:DICTIONARY_BYTES]
        for i in range(DICTIONARY_SAMPLES)
    ]
    dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    dict_frame = (
        struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    return b"".join([dict_frame, *map(compressor.compress, records)])


def unpack_archive(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Stream and validate an archive's records, keeping one in memory at a time.

    A corrupt record yields an error record and reading continues. A framing error yields an error
    record and ends the iteration.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            frame_type = int.from_bytes(magic, "little")
            if frame_type == DATA_FRAME_MAGIC:
                frame = _read_frame(magic, stream)
                yield _decode_frame(offset, frame, decompressor)
                offset += len(frame)
            elif frame_type in SKIPPABLE_FRAME_MAGICS:
                content = _read_exactly(
                    stream, int.from_bytes(_read_exactly(stream, 4), "little")
                )
                if frame_type == DICTIONARY_FRAME_MAGIC:
                    decompressor = _build_decompressor(content)
                offset += 8 + len(content)
            else:
                raise CorruptArchiveError("no Zstandard frame starts here")
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield WarcRecord(offset, {}, error=str(error))


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate exactly one record, returning its headers and payload."""
    raw_headers, separator, body = record.partition(BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = [line.partition(":") for line in lines]
    if (
        version not in SUPPORTED_VERSIONS
        or not separator
        or not all(colon for _, colon, _ in fields)
    ):
        raise CorruptArchiveError("the record has no valid WARC header")
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"the header {missing[0]} is missing")
    block = body.removesuffix(BLANK_LINE)
    declared_length = headers["content-length"]
    if len(block) == len(body) or declared_length.lstrip("0") != str(len(block)).lstrip(
        "0"
    ):
        raise CorruptArchiveError("the content length does not match the frame")
    _check_digest(headers, "warc-block-digest", block)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, declared_digest = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if declared_digest.rstrip("=") not in encoded_digests:
            raise CorruptArchiveError(f"the {name} does not match")


def _decode_frame(
    offset: int, frame: bytes, decompressor: zstandard.ZstdDecompressor
) -> WarcRecord:
    try:
        return WarcRecord(
            offset, *parse_record(decompressor.decompressobj().decompress(frame))
        )
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        return WarcRecord(offset, {}, error=str(error))


def _build_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    if not content.startswith(DICTIONARY_MAGIC):
        raise CorruptArchiveError("the dictionary frame holds no dictionary")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _read_frame(magic: bytes, stream: BinaryIO) -> bytes:
    """Read one frame block by block, since its header does not store the compressed length."""
    header = magic + _read_exactly(stream, 1)
    header += _read_exactly(stream, zstandard.frame_header_size(header) - len(header))
    chunks, is_last_block = [header], False
    while not is_last_block:
        block_header = _read_exactly(stream, 3)
        header_bits = int.from_bytes(block_header, "little")
        is_last_block = header_bits & 1
        is_rle_block = header_bits >> 1 & 3 == 1
        chunks += [
            block_header,
            _read_exactly(stream, 1 if is_rle_block else header_bits >> 3),
        ]
    if zstandard.get_frame_parameters(header).has_checksum:
        chunks.append(_read_exactly(stream, 4))
    return b"".join(chunks)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise CorruptArchiveError("the archive ends inside a frame")
    return content
