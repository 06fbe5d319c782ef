"""Intermediate results, persisted to shared storage to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from recolake.errors import InvalidSettingsError
from recolake.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"recolake-{uuid.uuid4().hex}"
_folder_init_lock = threading.Lock()
_scoped_scratch_folder: ContextVar[Location | None] = ContextVar(
    "brief_folder", default=None
)


class RowCountCache:
    """A bounded FIFO cache of row counts for recently written or counted files."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = {}
        self._changing = threading.Lock()

    def get(self, cache_key: str) -> int | None:
        return self._counts.get(cache_key)

    def note(self, cache_key: str, row_count: int) -> int:
        with self._changing:
            self._counts[cache_key] = row_count
            if len(self._counts) > self._capacity:
                del self._counts[next(iter(self._counts))]
        return row_count


ROW_COUNT_CACHE = RowCountCache(capacity=10_000)


@dataclass(frozen=True)
class Written:
    """The result of a write: a DataFrame over the output files, their URI and the write metrics."""

    frame: DataFrame
    uri: str
    metrics: dict[str, Any]

    @property
    def rows(self) -> int:
        return self.metrics["rows_written"]

    def reporting(self, **metrics: Any) -> "Written":
        """Return a copy with the given metrics merged in."""
        return replace(self, metrics={**self.metrics, **metrics})


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset.

    Spark's own checkpoints, such as those of model training, are sent there too.
    """
    sc = spark.sparkContext
    with _folder_init_lock:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not sc.getCheckpointDir():
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise InvalidSettingsError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="recolake-"))
        return Location.of(spark, checkpoint_dir or sc.getCheckpointDir())


def get_scratch_folder(spark: SparkSession) -> Location:
    """Return this run's scratch folder in shared storage, which lasts until the process exits."""
    return get_checkpoint_folder(spark).temporary(_RUN_FOLDER)


@contextmanager
def brief_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete a `with` block's scratch files on exit, so long-running jobs do not accumulate them."""
    with get_scratch_folder(spark).short_lived() as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def write_parquet(
    frame: DataFrame,
    target: Location,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
    **measures: Column,
) -> Written:
    """Write Parquet to a new folder, counting rows and evaluating `measures` in the same pass."""
    observation = Observation()
    aggregates = {"rows_written": count("*"), **measures}
    observed_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    writer = (
        observed_df.write.option("compression", codec) if codec else observed_df.write
    )
    writer.partitionBy(*partition_by).parquet(target.uri)
    stored_df = (
        target.spark.read.schema(frame.schema).parquet(target.uri).drop(*partition_by)
    )
    result = Written(stored_df, target.uri, dict(observation.get))
    ROW_COUNT_CACHE.note(result.uri, result.rows)
    return result


def new_scratch_path(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in the active scratch folder."""
    return (_scoped_scratch_folder.get() or get_scratch_folder(spark)).fresh(prefix)


def write_scratch(frame: DataFrame, **measures: Column) -> Written:
    """Write the DataFrame to a new scratch path with `write_parquet`."""
    return write_parquet(
        frame, new_scratch_path(frame.sparkSession, "rows"), **measures
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage."""
    return write_scratch(frame).frame
