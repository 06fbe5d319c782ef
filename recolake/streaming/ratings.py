"""Incrementally update the clean ratings and the movie and user summaries as ratings arrive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from recolake.plans.ratings import CHANGE_SCHEMA, RATING_SCHEMA, select_valid_ratings
from recolake.plans.serving import popularity_score
from recolake.plans.split import is_active
from recolake.sources.lake import Lake
from recolake.sources.scratch import materialize
from recolake.stages.updates import keep_ratings, upsert_ratings
from recolake.streaming.runs import for_each_batch, start

RATINGS_TABLE = "bronze_ratings"


@dataclass(frozen=True)
class SummaryTable:
    """A keyed table of `rating_count`, `avg_rating` and `last_rated_at`, with `derived` columns.

    It consumes the ratings table's change feed and records the last version processed. An updated
    rating adjusts the sum by its delta, so an incremental refresh never reads unchanged ratings.
    """

    name: str
    derived: Callable[[], list[Column]]

    def refresh(self, lake: Lake) -> None:
        """Apply new rating changes, or fully recompute if the ratings table was overwritten."""
        ratings_table = lake[RATINGS_TABLE]
        table = lake[self.name]
        ratings_version = ratings_table.current()
        summary_version = table.latest()
        last_processed = (
            summary_version.marks["ratings_version"] if summary_version else 0
        )
        if last_processed == ratings_version.number:
            return
        changes_df = ratings_table.read_added(
            last_processed, ratings_version.number, CHANGE_SCHEMA
        )
        if changes_df is None:
            snapshot_df = ratings_table.read(ratings_version).withColumn(
                "previous_rating", lit(None).cast("float")
            )
            partials_df = _compute_deltas(snapshot_df, table.key)
            commit = table.overwrite
        else:
            deltas_df = _compute_deltas(changes_df, table.key)
            existing_df = table.read_keys(changes_df.select(*table.key).distinct())
            partials_df = deltas_df.unionByName(existing_df.select(*deltas_df.columns))
            commit = table.add
        totals_df = partials_df.groupBy(*table.key).agg(
            F.sum("rating_count").alias("rating_count"),
            F.sum("rating_sum").alias("rating_sum"),
            (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"),
            F.max("last_rated_at").alias("last_rated_at"),
        )
        commit(
            table.draft(totals_df.select("*", *self.derived())),
            ratings_version=ratings_version.number,
        )


MOVIE_POPULARITY = SummaryTable("live_movie_popularity", lambda: [popularity_score()])
USER_PROFILES = SummaryTable(
    "live_user_profiles", lambda: [is_active("rating_count").alias("hybrid_eligible")]
)


def stream_rating_upserts(
    stream_df: DataFrame,
    mapping_df: DataFrame,
    lake: Lake,
    summaries: Sequence[SummaryTable] = (MOVIE_POPULARITY, USER_PROFILES),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of raw ratings into the lake's clean ratings, then refresh the summaries.

    `mapping_df` is the result of `build_clean_movie_id_mapping`. All state lives in the lake
    tables, so the stream can continue from a batch build, a later build preserves the streamed
    ratings, and the checkpoint stays small.
    """
    ratings_table, mapping_df = lake[RATINGS_TABLE], materialize(mapping_df)
    ratings_table.create_if_absent(RATING_SCHEMA)

    def refresh_summaries() -> None:
        for summary in summaries:
            summary.refresh(lake)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_ratings(
            ratings_table,
            select_valid_ratings(keep_ratings(lake, batch_df).frame, mapping_df),
        )
        refresh_summaries()

    refresh_summaries()
    return start(for_each_batch(stream_df, process_batch), lake, "ratings", every)


def _compute_deltas(changes_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the count and sum deltas that each inserted or updated rating applies to its key."""
    rating_delta = col("rating").cast("double") - coalesce("previous_rating", lit(0.0))
    return changes_df.select(
        *key_columns,
        isnull("previous_rating").cast("bigint").alias("rating_count"),
        rating_delta.alias("rating_sum"),
        col("rated_at").alias("last_rated_at"),
    )
