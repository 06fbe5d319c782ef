"""Remove boilerplate lines using an incremental index that supports inserts and deletes.

A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. A key is
common if it is non-empty and occurs in enough documents. Keys are stored as 128-bit digests.
"""

import hashlib
import json
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    conv,
    count_if,
    explode,
    length,
    lit,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
)

from recolake.errors import InvalidSettingsError
from recolake.limits import BROADCAST_BYTES, TASK_ROWS
from recolake.llm.corpus import (
    DOC_KEY_SCHEMA,
    select_text_bytes,
    document_id,
    pack_rows_with_key,
    map_text_batches,
    evaluate_once,
)
from recolake.llm.cuckoo import CuckooFilter
from recolake.operators.arrow import arrow_schema, rows_to_table
from recolake.operators.frames import create_small_dataframe
from recolake.operators.joins import broadcast_if_small, join_lookup
from recolake.sources.files import Location
from recolake.sources.scratch import materialize, write_scratch

TABLE_SCHEMAS = {
    "members": f"{DOC_KEY_SCHEMA}, keys array<binary>",
    "counts": "key binary, documents bigint",
    "filters": "shard bigint, slots binary",
}
# Digest layout: `shard` selects the shard, and `hash` locates the key in that shard's filter.
DIGEST_DTYPE = np.dtype([("shard", ">u4"), ("spare", "V4"), ("hash", "<u8")])


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the common lines in a set of documents. Updates return a new index.

    `members` lists the keys of each document, `counts` has each key's exact document frequency,
    and `filters` has a cuckoo filter of the common keys per shard. A key is added to or removed
    from its filter when its count crosses `min_documents`. The filters rule out nearly all other
    lines map-side, so only the remaining candidates are looked up in `counts`.
    """

    members: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_documents: int
    shards: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_documents: int = 10, shards: int = 16
    ) -> "LineIndex":
        """Create an empty index. The shard count doubles when shards exceed the task row limit."""
        if min(min_documents, shards) < 1:
            raise InvalidSettingsError(
                "The numbers of documents and of shards must be at least 1."
            )
        tables = (
            create_small_dataframe(spark, [], schema)
            for schema in TABLE_SCHEMAS.values()
        )
        return cls(*tables, min_documents, shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        index_dir = Location.of(spark, path)
        tables = (
            spark.read.schema(TABLE_SCHEMAS[name]).parquet((index_dir / name).uri)
            for name in TABLE_SCHEMAS
        )
        return cls(*tables, **json.loads((index_dir / "settings.json").read_text()))

    def save(self, path: str) -> None:
        """Write the index to a new directory so a later run can `load` and update it."""
        index_dir = Location.of(self.counts.sparkSession, path)
        for name in TABLE_SCHEMAS:
            getattr(self, name).write.parquet((index_dir / name).uri)
        settings = {"min_documents": self.min_documents, "shards": self.shards}
        (index_dir / "settings.json").create_text(json.dumps(settings))

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index. Duplicate or already indexed documents count once."""

        def extract_distinct_keys(batch: pa.RecordBatch) -> list:
            texts = batch["text"].to_pylist()
            return [
                batch["doc"],
                [sorted(set(_hash_lines(text).values())) for text in texts],
            ]

        keys_by_doc = map_text_batches(
            select_text_bytes(docs), extract_distinct_keys, TABLE_SCHEMAS["members"]
        )
        new_members = materialize(
            keys_by_doc.dropDuplicates(["doc"]).join(self.members, "doc", "left_anti")
        )
        return replace(
            self._recounted(new_members, +1),
            members=self.members.unionByName(new_members),
        )

    def delete(self, ids: DataFrame) -> "LineIndex":
        """Remove the documents with a `doc_id` in `ids`, as if they had never been inserted."""
        deleted_ids = broadcast_if_small(ids.select(document_id()).distinct())
        join_condition = col("doc.doc_id").eqNullSafe(col("doc_id"))
        remaining_members = materialize(
            self.members.join(deleted_ids, join_condition, "left_anti")
        )
        deleted_members = self.members.join(deleted_ids, join_condition, "left_semi")
        return replace(self._recounted(deleted_members, -1), members=remaining_members)

    def report(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_lines`, `n_dropped` and `text` with common lines removed, per row.

        Lines are split on line feeds. A null or empty text counts as one empty line and is kept.
        """
        return self._cleaned(docs.select("doc_id", "text")).select(
            "doc.doc_id",
            size(_split_lines()).cast("bigint").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
            coalesce("kept", lit("")).alias("text"),
        )

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from `text`, preserving all rows, columns and nulls."""
        row = col("row").withField("text", col("kept"))
        return self._cleaned(docs).select(row.alias("row")).select("row.*")

    def _recounted(self, changed_members: DataFrame, delta: int) -> "LineIndex":
        deltas = changed_members.select(
            explode("keys").alias("key"), lit(delta).alias("step")
        )
        old_count, net_change = (
            coalesce(F.sum(name), lit(0)) for name in ("documents", "step")
        )
        is_common = col("documents") >= self.min_documents
        checkpoint = write_scratch(
            self.counts.unionByName(deltas, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                (old_count + net_change).alias("documents"),
                (old_count >= self.min_documents).alias("was"),
            ),
            common=count_if(is_common),
        )
        num_shards = self.shards
        while checkpoint.metrics["common"] > num_shards * TASK_ROWS.of(
            changed_members.sparkSession
        ):
            num_shards *= 2
        shard = conv(F.hex(substring("key", 1, 4)), 16, 10).cast("bigint") % num_shards
        keys = checkpoint.frame.select(
            shard.alias("shard"), "key", "was", is_common.alias("now")
        )
        filters = _update_filters(
            self.filters.where(lit(num_shards == self.shards)), keys.where("was OR now")
        )
        counts = checkpoint.frame.where("documents > 0").drop("was")
        return replace(
            self, counts=counts, filters=materialize(filters), shards=num_shards
        )

    def _cleaned(self, docs: DataFrame) -> DataFrame:
        """Extend `pack_rows_with_key` with the `dropped` line numbers, if any, and `kept` text."""
        common_keys = self.counts.where(col("documents") >= self.min_documents).select(
            "key"
        )
        common_lines = join_lookup(
            materialize(self._suspects(docs)), common_keys, "key", "left_semi"
        )
        dropped_by_doc = materialize(
            common_lines.groupBy("doc").agg(collect_set("line").alias("dropped"))
        )

        def join_remaining_lines(lines: Column) -> Column:
            indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
            return array_join(transform(indices, lambda i: lines[i]), "\n")

        unchanged_text = when(col("dropped").isNull(), col("row.text"))
        joined = pack_rows_with_key(docs).join(
            broadcast_if_small(dropped_by_doc), "doc", "left"
        )
        return joined.withColumn(
            "kept",
            unchanged_text.otherwise(
                evaluate_once(_split_lines(), join_remaining_lines)
            ),
        )

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Return the candidate lines that the cuckoo filters cannot rule out.

        Filters are broadcast up to the size limit. All lines in the other shards are candidates.
        """
        spark, num_shards = docs.sparkSession, self.shards
        max_filter_bytes = self.filters.agg(F.max(length("slots"))).first()[0] or 1
        max_broadcast_shards = BROADCAST_BYTES.of(spark) // max_filter_bytes
        filter_rows = self.filters.where(col("shard") < max_broadcast_shards).collect()
        broadcast_filters = spark.sparkContext.broadcast(
            {row.shard: bytes(row.slots) for row in filter_rows}
        )

        def find_candidates(batch: pa.RecordBatch) -> list:
            keys_by_doc = [_hash_lines(text) for text in batch["text"].to_pylist()]
            row_indices = np.repeat(
                np.arange(len(keys_by_doc)),
                [len(line_keys) for line_keys in keys_by_doc],
            )
            line_numbers = np.array(
                [line for line_keys in keys_by_doc for line in line_keys], np.int32
            )
            flat_keys = [key for line_keys in keys_by_doc for key in line_keys.values()]
            digests = _parse_digests(flat_keys)
            shard_ids = digests["shard"] % num_shards
            is_candidate = shard_ids >= max_broadcast_shards
            for shard, slots in broadcast_filters.value.items():
                in_shard = shard_ids == shard
                is_candidate[in_shard] = CuckooFilter.from_bytes(slots).may_hold(
                    digests["hash"][in_shard]
                )
            candidate_keys = pa.array(flat_keys, pa.binary()).filter(is_candidate)
            return [
                batch["doc"].take(row_indices[is_candidate]),
                line_numbers[is_candidate],
                candidate_keys,
            ]

        return map_text_batches(
            select_text_bytes(docs),
            find_candidates,
            f"{DOC_KEY_SCHEMA}, line int, key binary",
        )


def _update_filters(filters: DataFrame, keys: DataFrame) -> DataFrame:
    """Add newly common keys to their shard's filter and remove keys that are no longer common."""
    schema = arrow_schema(TABLE_SCHEMAS["filters"])

    def update_shard(
        group_key: tuple, existing_filter: pa.Table, key_states: pa.Table
    ) -> pa.Table:
        hashes = _parse_digests(key_states["key"].to_pylist())["hash"]
        was_common = np.asarray(key_states["was"], bool)
        is_common = np.asarray(key_states["now"], bool)
        if len(existing_filter):
            cuckoo = CuckooFilter.from_bytes(
                bytearray(existing_filter["slots"][0].as_py())
            )
            cuckoo.remove(hashes[was_common & ~is_common])
        if not len(existing_filter) or not cuckoo.add(hashes[is_common & ~was_common]):
            cuckoo = CuckooFilter.of(hashes[is_common])
        return rows_to_table([(group_key[0].as_py(), cuckoo.to_bytes())], schema)

    cogrouped = filters.groupBy("shard").cogroup(keys.groupBy("shard"))
    return cogrouped.applyInArrow(update_shard, TABLE_SCHEMAS["filters"])


def _split_lines() -> Column:
    return split(coalesce("row.text", lit("")), "\n")


def _hash_lines(text: bytes) -> dict[int, bytes]:
    """Map each line number to the digest of its key, skipping empty keys."""
    normalized_lines = enumerate(map(bytes.strip, text.lower().split(b"\n")))
    return {
        line: hashlib.sha256(key).digest()[: DIGEST_DTYPE.itemsize]
        for line, key in normalized_lines
        if key
    }


def _parse_digests(keys: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), DIGEST_DTYPE)
