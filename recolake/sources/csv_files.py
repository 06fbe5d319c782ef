"""Read the three types of source CSV file with fixed, all-string schemas.

Spark's CSV reader fails the job on a very wide record, skips tab-only lines, and cannot distinguish
a quoted CR from a line ending. Records are therefore read as text and split with column expressions.
"""

import io
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from recolake.functions.numbers import decimal_number, whole_number
from recolake.sources.files import open_from_task

# The columns of a catalog file, in file order.
MOVIE_COLUMNS = tuple("""
    adult belongs_to_collection budget genres homepage id imdb_id original_language
    original_title overview popularity poster_path production_companies production_countries
    release_date revenue runtime spoken_languages status tagline title video vote_average
    vote_count
    """.split())

RECORDS_PER_BATCH = 1024

_RECORD_SCHEMA = "file string, record string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# A field is quoted only if it starts with a quote. Quotes inside it are escaped by doubling.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,\n]*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_COMPLETE_RECORD_PATTERN = re.compile(rf"{_RECORD_PATTERN}\n?".encode())


@dataclass(frozen=True)
class Layout:
    """Column names and numeric parsers for one type of CSV file.

    Free-text files contain quoted line breaks, and records with the wrong field count are dropped
    because their columns are misaligned. Other files have one record per line, which makes them
    splittable; in those files, missing fields become null and extra fields are ignored.
    """

    file_name: str
    columns: tuple[str, ...]
    numbers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    free_text: bool = False

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.columns)

    def typed(self, records: DataFrame) -> DataFrame:
        """Cast the numeric columns; invalid values become null."""
        converted = {name: parse(col(name)) for name, parse in self.numbers.items()}
        return records.withColumns(converted) if converted else records


MOVIES_LAYOUT = Layout("movies_metadata.csv", MOVIE_COLUMNS, free_text=True)
LINKS_LAYOUT = Layout(
    "links.csv", ("movie_id", "imdb_id", "tmdb_id"), {"movie_id": whole_number}
)
RATINGS = Layout(
    "ratings.csv",
    ("user_id", "movie_id", "rating", "rated_at"),
    {
        "user_id": whole_number,
        "movie_id": whole_number,
        "rating": partial(decimal_number, data_type="float"),
        "rated_at": whole_number,
    },
)
LAYOUTS_BY_FILE_NAME = {
    layout.file_name: layout for layout in (RATINGS, MOVIES_LAYOUT, LINKS_LAYOUT)
}


def read_records(
    reader: DataFrameReader | DataStreamReader, uri: str, layout: Layout
) -> DataFrame:
    """Read records under `uri` as strings, with a leading `file_id` parsed from the file name."""
    records = (
        _read_multiline_records(reader, uri)
        if layout.free_text
        else _read_line_records(reader, uri)
    )
    file_name = substring_index("file", "/", -1)
    # Use `explode` so the split is evaluated once, regardless of how many columns reference it.
    fields_df = records.select(
        substring_index(file_name, ".", 1).try_cast("bigint").alias("file_id"),
        explode(array(_split_raw_fields(col("record"), len(layout.columns)))).alias(
            "fields"
        ),
    )
    if layout.free_text:
        fields_df = fields_df.where(size("fields") == len(layout.columns))
    fields = (
        _unquote(get("fields", i)).alias(name) for i, name in enumerate(layout.columns)
    )
    return fields_df.select("file_id", *fields)


def parse_header_fields(file_name: Column, content: Column) -> Column:
    """Parse the header's column names from a file's full text; empty names become null."""
    skip_pattern = when(file_name == MOVIES_LAYOUT.file_name, r"(?:\r?\n)*+").otherwise(
        ""
    )
    pattern = concat(lit(r"\A"), skip_pattern, lit(f"({_RECORD_PATTERN})"))
    header = get(regexp_extract_all(content, pattern, 1), 0)
    return transform(
        _split_raw_fields(_strip_carriage_return(header), len(MOVIE_COLUMNS)), _unquote
    )


def _read_line_records(
    reader: DataFrameReader | DataStreamReader, uri: str
) -> DataFrame:
    """Read one (`file`, `record`) row per line, skipping headers and empty or space-only lines."""

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_marker = 0
        for batch in filter(len, batches):
            file_markers = np.asarray(batch["start_of"])
            is_header = (file_markers != 0) & (
                file_markers != np.append(previous_marker, file_markers[:-1])
            )
            previous_marker = file_markers[-1]
            yield batch.drop_columns("start_of").filter(~is_header)

    # Lines are read in order, so the header is the first line of a file's first input split.
    file_hash = xxhash64("_metadata.file_path").bitwiseOR(1)
    lines = reader.text(uri, lineSep="\n").select(
        col("_metadata.file_name").alias("file"),
        _strip_carriage_return(col("value")).alias("record"),
        when(col("_metadata.file_block_start") == 0, file_hash)
        .otherwise(0)
        .alias("start_of"),
    )
    return lines.mapInArrow(drop_headers, _RECORD_SCHEMA).where(trim("record") != "")


def _read_multiline_records(
    reader: DataFrameReader | DataStreamReader, uri: str
) -> DataFrame:
    """Read (`file`, `record`) rows, skipping headers. Each file is streamed by a single task."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch["path"].to_pylist())
        rows = (
            (file, record)
            for file in files
            for record in islice(_iter_file_records(file), 1, None)
        )
        while chunk := list(islice(rows, RECORDS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), names=["file", "record"])

    listing = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(uri)
    return listing.select("path").mapInArrow(read_files, _RECORD_SCHEMA)


def _iter_file_records(uri: str) -> Iterator[str]:
    """Yield a file's non-empty records, dropping any record with an unterminated quote."""
    lines = []
    with io.BufferedReader(open_from_task(uri)) as file:
        for line in file:
            # A continuation line starts inside a quoted field.
            is_complete = _COMPLETE_RECORD_PATTERN.fullmatch(
                b'"' + line if lines else line
            )
            lines.append(line)
            if is_complete:
                record, lines = (
                    b"".join(lines).removesuffix(b"\n").removesuffix(b"\r"),
                    [],
                )
                if record:
                    yield record.decode(errors="replace")


def _split_raw_fields(record: Column, num_fields: int) -> Column:
    """Split a record into fields, keeping quotes. Fields beyond `num_fields` may stay unsplit."""
    quoted = regexp_extract_all(
        concat(record, lit(",")), lit(f"((?:{_QUOTED_PATTERN})?+[^,]*+),"), 1
    )
    return when(record.contains('"'), quoted).otherwise(
        split(record, ",", num_fields + 1)
    )


def _unquote(raw: Column) -> Column:
    unescaped = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
    text = when(raw.startswith('"') & raw.endswith('"'), unescaped).otherwise(raw)
    return when(~raw.isin("", '""'), text)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
