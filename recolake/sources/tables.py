"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, so a failure in between loses
both. Here, every write goes to a new folder and then commits a small numbered manifest listing the
table's folders. A failure at any point leaves either the old version or the new one. Nothing is
deleted. Concurrency is optimistic: a commit based on a stale version is rejected.
"""

import json
import re
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any
from weakref import WeakValueDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from recolake.errors import MissingTableError, ConcurrentWriteError
from recolake.operators.buckets import BUCKET_COLUMN, BucketLayout, hash_to_bucket
from recolake.operators.frames import create_small_dataframe, union_all
from recolake.operators.joins import broadcast_if_small, filter_by_keys
from recolake.operators.ranking import first_per_group
from recolake.sources.files import Location
from recolake.sources.scratch import Written, write_parquet

# The newest folders are compacted into one when a table exceeds MAX_FOLDERS. An older folder is
# included only once the newer ones reach REWRITE_THRESHOLD times its row count.
MAX_FOLDERS = 8
REWRITE_THRESHOLD = 0.25

# Tables are long-lived, so they use stronger compression than Spark's default.
TABLE_CODEC = "zstd"

_writer_locks = WeakValueDictionary()
_writer_registry_lock = threading.Lock()


@dataclass(frozen=True)
class Version:
    """The manifest of one committed write."""

    number: int
    schema: dict
    # The table's folders, oldest first, with their row counts.
    folders: dict[str, int]
    metrics: dict[str, Any]
    # Progress markers set by writers; appends and upserts carry earlier markers forward.
    marks: dict[str, Any]
    # The folder added by this write, or None if it overwrote the table.
    added: str | None = None


class Table:
    """A versioned table. If it has a `key`, added rows are upserted on that key.

    A `bucketed` table stores all but its latest upserts in a `BucketLayout` on the first key
    column, so selective lookups on that column open only a few files.
    """

    def __init__(
        self, location: Location, key: Sequence[str] = (), bucketed: bool = False
    ):
        self.location = location
        self.spark = location.spark
        self.key = list(key)
        self.bucketed = bucketed
        with _writer_registry_lock:
            # Threads in the same process hold this lock to serialize writes to the table.
            self.writer_lock = _writer_locks.setdefault(location.uri, threading.Lock())

    def latest(self) -> Version | None:
        """Return the latest version, if any. Numbers are contiguous, so binary search avoids a listing."""
        low, high = 0, 1
        while self._record(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._record(mid).exists():
                low = mid
            else:
                high = mid
        return self.version(low) if low else None

    def current(self) -> Version:
        """Return the latest version, or raise `MissingTableError` if the table does not exist."""
        version = self.latest()
        if version is None:
            raise MissingTableError(f"No table has been stored at {self.location.uri}.")
        return version

    def version(self, number: int) -> Version:
        return Version(**json.loads(self._record(number).read_text()))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of `version` (default: current). Later writes do not affect it."""
        base_df, *delta_dfs = self._frames(version or self.current())
        if not delta_dfs:
            return base_df
        if self.key:
            upserted_keys = broadcast_if_small(union_all(delta_dfs).select(*self.key))
            base_df = base_df.join(upserted_keys, self.key, "left_anti").select(
                *base_df.columns
            )
        return base_df.unionByName(self._combine(delta_dfs))

    def count(self) -> int:
        """Return the row count from the manifest, scanning the table only if upserts may overlap."""
        version = self.current()
        if self.key and len(version.folders) > 1:
            return self.read(version).count()
        return sum(version.folders.values())

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. Other errors propagate."""
        version = self.latest()
        return (
            self.read(version)
            if version
            else create_small_dataframe(self.spark, [], schema)
        )

    def read_keys(self, keys: DataFrame, version: Version | None = None) -> DataFrame:
        """Read the rows matching `keys`. A small key set scans only its buckets, with no shuffle."""

        def build_bucket_filter(num_buckets: int) -> Column:
            bucket_rows = (
                keys.select(hash_to_bucket(col(self.key[0]), num_buckets))
                .distinct()
                .collect()
            )
            should_prune = len(bucket_rows) <= num_buckets / 2
            return (
                col(BUCKET_COLUMN).isin([row[0] for row in bucket_rows])
                if should_prune
                else lit(True)
            )

        return self._combine(
            self._frames(version or self.current(), build_bucket_filter), keys
        )

    def read_one(self, value: int) -> DataFrame:
        """Read the current rows whose first key column equals `value`."""
        key_literal = lit(value).cast("bigint")
        dfs = self._frames(
            self.current(),
            lambda num_buckets: col(BUCKET_COLUMN)
            == hash_to_bucket(key_literal, num_buckets),
        )
        return self._combine([df.where(col(self.key[0]) == key_literal) for df in dfs])

    def read_added(self, after: int, until: int, schema: str) -> DataFrame | None:
        """Read the rows added in versions (`after`, `until`], including extra columns in `schema`.

        Return None if the table was overwritten in that range.
        """
        folders = [self.version(number).added for number in range(after + 1, until + 1)]
        if not all(folders):
            return None
        return self.spark.read.schema(schema).parquet(*map(self._uri, folders))

    def draft(self, df: DataFrame, **measures: Column) -> Written:
        """Stage rows, which stay invisible to readers until committed with `overwrite` or `add`."""
        return write_parquet(
            df, self.location.fresh("rows"), codec=TABLE_CODEC, **measures
        )

    def draft_buckets(self, bucketed_df: DataFrame, layout: BucketLayout) -> Written:
        """Stage rows that are already bucketed, encoding the bucket count in the folder name."""
        folder = self.location.fresh(f"buckets{layout.count}")
        return write_parquet(bucketed_df, folder, [BUCKET_COLUMN], TABLE_CODEC)

    def overwrite(
        self, draft: Written, base_version: Version | None = None, **marks: Any
    ) -> Version:
        """Replace the table with the draft. If given, `base_version` must be the current version."""
        previous = base_version or self.latest()
        return self._commit(
            Version(
                number=previous.number + 1 if previous else 1,
                schema=draft.frame.schema.jsonValue(),
                folders={self._folder(draft): draft.rows},
                metrics=draft.metrics,
                marks=marks,
            )
        )

    def add(
        self, draft: Written, base_version: Version | None = None, **marks: Any
    ) -> Version:
        """Append the draft, or upsert it if the table has a key, without rewriting the table.

        If given, `base_version` must be the current version.
        """
        previous = base_version or self.current()
        version = Version(
            number=previous.number + 1,
            schema=previous.schema,
            folders={**previous.folders, self._folder(draft): draft.rows},
            metrics=draft.metrics,
            marks={**previous.marks, **marks},
            added=self._folder(draft),
        )
        if len(version.folders) > MAX_FOLDERS:
            version = self._folded(version)
        return self._commit(version)

    def compact(self) -> Version:
        """Rewrite the table into a single folder to avoid merging upserts on read."""
        with self.writer_lock:
            previous = self.current()
            draft = self._rewritten(previous)
            draft = draft.reporting(**previous.metrics | draft.metrics)
            return self.overwrite(draft, previous, **previous.marks)

    def create_if_absent(self, schema: str) -> None:
        """Create an empty table if it does not already exist."""
        if self.latest() is None:
            schema_json = StructType.fromDDL(schema).jsonValue()
            self._commit(
                Version(
                    1, schema_json, folders={}, metrics={"rows_written": 0}, marks={}
                )
            )

    def create_from(self, source: "Table") -> None:
        """Create this table as a shallow clone of the current version of `source`, sharing its files."""
        version = source.current()
        folders = {
            source._uri(folder): row_count
            for folder, row_count in version.folders.items()
        }
        self._commit(replace(version, number=1, folders=folders, added=None))

    def folders_in_use(self) -> list[str]:
        """Return the current version's folder URIs. Other folders hold only earlier versions."""
        return [self._uri(folder) for folder in self.current().folders]

    def _folded(self, version: Version) -> Version:
        folders = list(version.folders.items())
        counts = list(version.folders.values())
        candidate_starts = (
            i
            for i in range(len(counts))
            if sum(counts[i + 1 :]) >= REWRITE_THRESHOLD * counts[i]
        )
        start = min([*candidate_starts, len(counts) - 2])
        draft = self._rewritten(replace(version, folders=dict(folders[start:])))
        return replace(
            version, folders={**dict(folders[:start]), self._folder(draft): draft.rows}
        )

    def _rewritten(self, version: Version) -> Written:
        if not self.bucketed:
            return self.draft(self.read(version).hint("rebalance"))
        layout = BucketLayout(self.spark, self.key, sum(version.folders.values()))
        return self.draft_buckets(layout.arrange(self.read(version)), layout)

    def _combine(
        self, dfs: list[DataFrame], keys: DataFrame | None = None
    ) -> DataFrame:
        merged_df = union_all(
            df.withColumn("_write", lit(i)) for i, df in enumerate(dfs)
        )
        if keys is not None:
            merged_df = filter_by_keys(merged_df, keys)
        if self.key and len(dfs) > 1:
            merged_df = first_per_group(merged_df, self.key, [desc("_write")])
        return merged_df.select(*dfs[0].columns)

    def _frames(
        self, version: Version, bucket_filter: Callable[[int], Column] | None = None
    ) -> list[DataFrame]:
        """Return one DataFrame per folder. `bucket_filter` maps a bucket count to a pruning predicate."""
        schema = StructType.fromJson(version.schema)
        dfs = []
        for folder in version.folders:
            df = self.spark.read.schema(schema).parquet(self._uri(folder))
            if bucket_filter and BUCKET_COLUMN in df.columns:
                num_buckets = int(re.search(r"buckets(\d+)-\w+$", folder)[1])
                df = df.where(bucket_filter(num_buckets)) if num_buckets > 1 else df
            dfs.append(df.drop(BUCKET_COLUMN))
        return dfs or [create_small_dataframe(self.spark, [], schema)]

    def _folder(self, draft: Written) -> str:
        # Store the table's own folders as relative paths so the table can be moved.
        return draft.uri.removeprefix(f"{self.location.uri}/")

    def _uri(self, folder: str) -> str:
        return folder if "/" in folder else f"{self.location.uri}/{folder}"

    def _commit(self, version: Version) -> Version:
        try:
            self._record(version.number).create_text(json.dumps(asdict(version)))
        except FileExistsError:
            raise ConcurrentWriteError(
                f"Another job has changed {self.location.uri} meanwhile."
            ) from None
        return version

    def _record(self, number: int) -> Location:
        return self.location / f"_versions/{number:010d}.json"
