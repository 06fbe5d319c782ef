"""Encode text and decode token ids with a byte-level BPE vocabulary.

Non-Latin text is normalized and pre-tokenized by the tokenizers library, using the tokenizer
file's rules, so that results follow the library's Unicode tables. No shuffle is required.
"""

import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from recolake.errors import InvalidSettingsError
from recolake.llm import ragged
from recolake.llm.corpus import document_id, map_text_batches, text_or_empty
from recolake.operators.arrow import lengths

# A word with its leading whitespace. Tokens never cross a chunk boundary.
CHUNK_PATTERN = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
# Chunks of non-combining characters that behave the same in all Unicode versions.
LATIN_CHUNK_PATTERN = re.compile(r"[ \n]?[!-~\xa1-\u024f]+")
LATIN_CODE_POINTS = range(0x250)
# Pre-tokenization pattern for byte-level tokenizers that do not define their own.
DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Size limit, in total key characters, for each of a task's chunk and word caches.
MAX_CACHED_CHARS = 6_000_000
DECODE_BATCH_ROWS = 256

# merges[left][right] holds the merge rank and the resulting symbol.
Merges = Sequence[Mapping[int, tuple[int, int]]]
# Sentinel for word boundaries and for symbols consumed by a merge. It has no merges.
GAP = -1


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges, lowest rank first, breaking ties from left to right.

    The symbols form a doubly linked list, and a heap holds the candidate merges. Stale heap
    entries are skipped when popped, so a word of n symbols costs O(n log n).
    """
    size, symbols = len(symbols), [GAP, *symbols, GAP]
    prev_links = [*range(-1, size + 1)]
    next_links = [*range(1, size + 3)]
    heap = [
        (merge, i)
        for i in range(1, size)
        if (merge := merges[symbols[i]].get(symbols[i + 1]))
    ]
    heapify(heap)
    while heap:
        merge, left = heappop(heap)
        right = next_links[left]
        if merges[symbols[left]].get(symbols[right]) is not merge:
            continue
        prev_idx = prev_links[left]
        merged = merge[1]
        next_idx = next_links[right]
        symbols[left], symbols[right] = merged, GAP
        next_links[left], prev_links[next_idx] = next_idx, left
        if merge := merges[symbols[prev_idx]].get(merged):
            heappush(heap, (merge, prev_idx))
        if merge := merges[merged].get(symbols[next_idx]):
            heappush(heap, (merge, left))
    return [symbol for symbol in symbols if symbol != GAP]


def build_merge_table(
    ranked_merges: Iterable[tuple[int, int, int]], num_symbols: int
) -> Merges:
    """Build the merge table from rank-ordered (left, right, result) triples of 0-based ids."""
    merges = [{} for _ in range(num_symbols + 1)]
    for rank, (left, right, result) in enumerate(ranked_merges):
        merges[left][right] = rank, result
    return merges


class TextCache(dict):
    """Memoization cache for a function of a string. The whole cache is cleared when full."""

    def __init__(self, func: Callable[[str], bytes]):
        self._work, self._characters = func, 0

    def __missing__(self, text: str) -> bytes:
        if self._characters > MAX_CACHED_CHARS:
            self.clear()
            self._characters = 0
        self._characters += len(text)
        return self.setdefault(text, self._work(text))


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, stored as raw JSON and parsed lazily in each task."""

    source: str

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file, rejecting unsupported options that would change the token ids."""
        source = Path(path).read_text(encoding="utf-8")
        spec = json.loads(source)
        model = spec["model"]
        pretokenizers = _get_pretokenizers(spec)
        if model["type"] != "BPE" or not _get_word_pattern(pretokenizers):
            raise InvalidSettingsError(
                f"{path} is not a byte-level BPE tokenizer with one word pattern."
            )
        unsupported = [
            "dropout",
            "continuing_subword_prefix",
            "ignore_merges",
            "add_prefix_space",
        ]
        for option in [*unsupported, "single_word", "lstrip", "rstrip"]:
            if any(
                config.get(option)
                for config in [model, *pretokenizers, *spec["added_tokens"]]
            ):
                raise InvalidSettingsError(
                    f"The option {option} in {path} is not supported."
                )
        return cls(source)

    def encode(self, text: str) -> bytes:
        """Encode text as packed little-endian 32-bit ids. Special tokens map to their own ids."""
        packed = []
        for i, part in enumerate(self._special_pattern.split(text)):
            if i % 2:
                packed.append(struct.pack("<I", self._special_ids[part]))
            else:
                packed.extend(map(self._encode_chunk, CHUNK_PATTERN.findall(part)))
        return b"".join(packed)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Concatenate each list's tokens, separated by spaces if the tokenizer has no decoder."""
        flat_ids = np.asarray(ids.flatten().fill_null(-1))
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._token_bytes))
        sizes = np.diff(ragged.offsets(in_vocab)[ragged.offsets(lengths(ids))])
        tokens = ragged.to_list_column(
            self._token_bytes.take(flat_ids[in_vocab]), sizes
        )
        return pc.binary_join(tokens, b"" if self._spec["decoder"] else b" ")

    @cached_property
    def _spec(self) -> dict:
        return json.loads(self.source)

    @cached_property
    def _special_ids(self) -> dict[str, int]:
        return {token["content"]: token["id"] for token in self._spec["added_tokens"]}

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _encode_chunk(self) -> Callable[[str], bytes]:
        model = self._spec["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ranked_merges = (
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )
        merges = build_merge_table(ranked_merges, max(vocab.values()) + 1)
        inner_ids, final_ids = (
            [vocab[char + suffix] for char in _bytes_to_unicode()]
            for suffix in ("", word_suffix)
        )
        pretokenize = self._word_finder()

        @TextCache
        def encode_word(word: str) -> bytes:
            word_bytes = word.encode()
            symbols = [
                *map(inner_ids.__getitem__, word_bytes[:-1]),
                final_ids[word_bytes[-1]],
            ]
            merged = merge_symbols(symbols, merges)
            return struct.pack(f"<{len(merged)}I", *merged)

        @TextCache
        def encode_chunk(chunk: str) -> bytes:
            return b"".join(map(encode_word.__getitem__, pretokenize(chunk)))

        return encode_chunk.__getitem__

    def _word_finder(self) -> Callable[[str], list[str]]:
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        normalizer = Tokenizer.from_str(json.dumps(self._spec | empty_model)).normalizer
        normalize = normalizer.normalize_str if normalizer else str
        pattern = _get_word_pattern(_get_pretokenizers(self._spec))
        unicode_splitter = Split(Regex(pattern), "removed", invert=True)
        latin_regex = regex.compile(pattern)
        normalized_latin = [
            normalize(chr(code_point)) for code_point in LATIN_CODE_POINTS
        ]

        def pretokenize(chunk: str) -> list[str]:
            if LATIN_CHUNK_PATTERN.fullmatch(chunk):
                return latin_regex.findall(
                    chunk.translate(normalized_latin), concurrent=False
                )
            return [
                word for word, _ in unicode_splitter.pre_tokenize_str(normalize(chunk))
            ]

        return pretokenize

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        vocab = self._spec["model"]["vocab"] | self._special_ids
        byte_decoder = {
            ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
        }
        tokens = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            if self._spec["decoder"] and token not in self._special_ids:
                tokens[token_id] = token.translate(byte_decoder).encode("latin-1")
            else:
                tokens[token_id] = token.encode()
        return pa.array(tokens, pa.binary())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row. Null or empty text produces no tokens."""

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], _unpack_token_ids(_encode_batch(batch, vocabulary))]

    return map_text_batches(
        _select_texts(docs), tokenize_batch, "doc_id bigint, token_ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `encode` output to `doc_id` and `text`. Nulls and unknown ids produce no text."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(DECODE_BATCH_ROWS):
                text = vocabulary.decode(sub_batch["token_ids"])
                yield pa.record_batch({"doc_id": sub_batch["doc_id"], "text": text})

    ids_df = encoded_df.select(document_id(), "token_ids")
    return _cast_to_utf8(
        ids_df.mapInArrow(decode_batches, "doc_id bigint, text binary"), "text"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `token_ids`, `packed_ids` and `decoded`.

    `packed_ids` holds the ids as little-endian 32-bit integers, the format used by training files.
    """

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        packed = _encode_batch(batch, vocabulary)
        ids = _unpack_token_ids(packed)
        return [batch["doc_id"], ids, packed, vocabulary.decode(ids)]

    schema = "doc_id bigint, token_ids array<int>, packed_ids binary, decoded binary"
    return _cast_to_utf8(
        map_text_batches(_select_texts(docs), round_trip_batch, schema), "decoded"
    )


def _get_pretokenizers(spec: dict) -> list[dict]:
    config = spec["pre_tokenizer"] or {}
    return config.get("pretokenizers", [config])


def _get_word_pattern(pretokenizers: list[dict]) -> str | None:
    match pretokenizers:
        case [{"type": "ByteLevel", "use_regex": True}]:
            return DEFAULT_WORD_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "use_regex": False},
        ]:
            return pattern
    return None


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: printable ones to themselves, others from U+0100 up."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_id(), make_valid_utf8(text_or_empty()).alias("text"))


def _cast_to_utf8(df: DataFrame, col_name: str) -> DataFrame:
    return df.withColumn(col_name, make_valid_utf8(col(col_name).cast("string")))


def _encode_batch(batch: pa.RecordBatch, vocabulary: Vocabulary) -> list[bytes]:
    return [vocabulary.encode(text) for text in batch["text"].to_pylist()]


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    flat_ids = np.frombuffer(b"".join(packed), "<i4")
    return ragged.to_list_column(
        flat_ids, [len(ids) // flat_ids.itemsize for ids in packed]
    )
