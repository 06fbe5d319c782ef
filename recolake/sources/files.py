"""I/O helpers for small files on shared storage: local directories, HDFS and object stores."""

import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


class Location:
    """A path on any filesystem accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri

    @classmethod
    def of(cls, spark: SparkSession, path) -> "Location":
        """Return the fully qualified location of a path that may be relative or lack a scheme."""
        location = cls(spark, str(path))
        return cls(spark, location._system.makeQualified(location._path).toString())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def fresh(self, prefix: str) -> "Location":
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> "Location":
        self._system.mkdirs(self._path)
        return self

    def temporary(self, name: str) -> "Location":
        """Get or create the subdirectory `name`. If created, it is deleted on process exit."""
        directory = self / name
        if not directory.exists():
            directory.make_folder()
            directory._system.deleteOnExit(directory._path)
        return directory

    @contextmanager
    def short_lived(self) -> Iterator["Location"]:
        """Yield a temporary subdirectory and delete it when the context exits."""
        temp_dir = self.fresh("brief").make_folder()
        try:
            yield temp_dir
        finally:
            temp_dir._system.delete(temp_dir._path, True)

    def fingerprint(self) -> str:
        """Return a string that changes when a file at or under this path is added or rewritten."""
        status = self._system.getFileStatus(self._path)
        if status.isFile():
            return f"{self.uri} {status.getLen()} {status.getModificationTime()}"
        files = self.spark.read.load(
            self.uri, format="binaryFile", recursiveFileLookup=True
        )
        checksum_df = files.agg(bit_xor(xxhash64("path", "length", "modificationTime")))
        return f"{self.uri} {checksum_df.first()[0]}"

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. The target must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. The file must not already exist."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.tmp")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_input_folder(df: DataFrame) -> str | None:
    """Return the DataFrame's input directory, or None if there is not exactly one."""
    directories = {posixpath.dirname(unquote(uri)) for uri in df.inputFiles()}
    return (
        Location.of(df.sparkSession, directories.pop()).uri
        if len(directories) == 1
        else None
    )


def write_from_task(uri: str, content: bytes | pa.NativeFile) -> None:
    """Atomically write a file from a Python task. Task retries overwrite it."""
    fs, path = resolve_task_path(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        source = (
            content if isinstance(content, pa.NativeFile) else pa.BufferReader(content)
        )
        shutil.copyfileobj(source, stream)
    fs.move(temp_path, path)


def open_from_task(uri: str) -> pa.NativeFile:
    """Open a file for reading from a Python task."""
    fs, path = resolve_task_path(uri)
    return fs.open_input_stream(path, compression=None)


def read_from_task(uri: str) -> bytes:
    """Read a whole file from a Python task."""
    with open_from_task(uri) as stream:
        return stream.read()


def map_or_read_from_task(uri: str) -> pa.Buffer | bytes:
    """Memory-map a local file for zero-copy partial reads, or fall back to `read_from_task`."""
    fs, path = resolve_task_path(uri)
    if not isinstance(fs, arrow_fs.LocalFileSystem):
        return read_from_task(uri)
    with pa.memory_map(path) as file:
        return file.read_buffer()


def tasks_can_open(uri: str) -> bool:
    """Return whether Python tasks can access the URI. Some filesystems work only through Spark."""
    try:
        fs, path = resolve_task_path(uri)
        fs.get_file_info(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def resolve_task_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and path for use in a Python task."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
