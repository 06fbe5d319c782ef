"""The landing zone, which stores delivered files byte for byte."""

import hashlib
import logging
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    lit,
    nullif,
    substring,
    substring_index,
    when,
)

from recolake.operators.sizing import spread
from recolake.sources.csv_files import LAYOUTS_BY_FILE_NAME, Layout, read_records
from recolake.sources.files import Location, open_from_task, write_from_task
from recolake.sources.scratch import write_scratch

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = (
    "file_id bigint, file_name string, status string, size_bytes bigint, sha256 string"
)

# By default, a file stream ignores files over a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"

_MISSING_FILES_MESSAGE = (
    "Skipped %(missing)d of %(rows_written)d delivered files as missing, among them file "
    "%(first_missing)d. The receipts list them all."
)


class Landing:
    """Stores each delivery as `<file name>/<file id>.csv`, so landing it again overwrites it."""

    def __init__(self, folder: Location):
        self.folder = folder

    def land(
        self,
        deliveries: DataFrame,
        layouts: Iterable[Layout] = LAYOUTS_BY_FILE_NAME.values(),
    ) -> DataFrame:
        """Write the catalog, link and rating files in `deliveries` and return a receipt for each.

        Files are written on the executors. Files with null content are skipped with a warning.
        """
        matching_deliveries = deliveries.where(
            col("file_name").isin([layout.file_name for layout in layouts])
        )
        files = spread(
            matching_deliveries.select("file_id", "file_name", "content"), "file_id"
        )
        is_skipped = col("status") == "skipped"
        receipts = write_scratch(
            files.mapInArrow(partial(_write_files, self.folder.uri), RECEIPT_SCHEMA),
            missing=count_if(is_skipped),
            first_missing=F.min(when(is_skipped, col("file_id"))),
        )
        if receipts.metrics["missing"]:
            log.warning(_MISSING_FILES_MESSAGE, receipts.metrics)
        return receipts.frame

    def records(self, layout: Layout) -> DataFrame:
        """Read all landed files of the given layout as untyped text records."""
        return read_records(self.folder.spark.read, self._uri(layout), layout)

    def watch(self, layout: Layout, files_per_batch: int) -> DataFrame:
        """Stream `records`, processing each file once even if it is late or redelivered."""
        reader = self.folder.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        return read_records(reader, self._uri(layout), layout)

    def as_input_folder(self) -> str:
        """Return the URI for `RawTables`, creating missing subfolders so they read as empty tables."""
        for layout in LAYOUTS_BY_FILE_NAME.values():
            self._uri(layout)
        return self.folder.uri

    def _uri(self, layout: Layout) -> str:
        return (self.folder / layout.file_name).make_folder().uri


def copy_files(source: Location, target: Location) -> DataFrame:
    """Lazily copy files to the new folder `target` on the executors, returning each file's `name`."""
    target_uri = target.make_folder().uri

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, name in zip(*batch.to_pydict().values()):
                with open_from_task(uri) as source_file:
                    write_from_task(f"{target_uri}/{name}", source_file)
            yield batch.select(["name"])

    files = source.spark.read.load(source.uri, format="binaryFile")
    relative_path = substring("path", len(source.uri.rstrip("/")) + 2, length("path"))
    name = coalesce(nullif(relative_path, lit("")), substring_index("path", "/", -1))
    return files.select("path", name.alias("name")).mapInArrow(
        copy_partition, "name string"
    )


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests = [None] * len(batch), [None] * len(batch)
        for i, (file_id, file_name, content) in enumerate(zip(*batch.columns)):
            if content.is_valid:
                data = content.as_buffer()
                write_from_task(f"{folder}/{file_name}/{file_id}.csv", data)
                sizes[i], digests[i] = len(data), hashlib.sha256(data).hexdigest()
        statuses = ["skipped" if size is None else "landed" for size in sizes]
        yield (
            batch.drop_columns("content")
            .append_column("status", pa.array(statuses, pa.string()))
            .append_column("size_bytes", pa.array(sizes, pa.int64()))
            .append_column("sha256", pa.array(digests, pa.string()))
        )
