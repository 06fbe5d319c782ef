"""Answer logged cold-start requests using point-in-time popularity statistics.

The statistics are never snapshotted per timestamp. Each movie has one *version* per change, valid
over [`since`, `until`), and each request is matched against the versions valid at its timestamp.
Time is partitioned into epochs, so a task sees only the versions for its own requests' epoch.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    nullif,
    sequence,
    size,
    struct,
)

from recolake.functions.arrays import sorted_distinct
from recolake.functions.dates import period_start
from recolake.operators.arrow import lengths, lists
from recolake.operators.blocks import (
    BLOCK_COLUMN,
    apply_to_blocks,
    hash_to_block,
    estimate_num_blocks,
)
from recolake.operators.frames import expand_rows, union_all
from recolake.operators.joins import join_lookup, filter_by_keys
from recolake.operators.matching import SearchSpec, merge_matches, score_tiles
from recolake.operators.ranking import number_rows, top_per_group
from recolake.operators.scorers import NO_MATCH, ScoreFn
from recolake.operators.sizing import write_scratch_with_row_size
from recolake.plans.cold_start import (
    WELL_KNOWN_PERCENTILE,
    answer_rows,
    by_popularity,
    genre_overlap,
    preferences,
    with_unit_weights,
)
from recolake.plans.ratings import (
    RATING_KEY,
    latest_ratings,
    dedup_priority,
    select_valid_ratings,
)
from recolake.plans.serving import (
    MAX_LENGTH,
    get_liked_count_buckets,
    popularity_score,
    filter_requests_by_mode,
)
from recolake.sources.scratch import Written, materialize, write_scratch

REFRESH_SECONDS = 300
ALWAYS, NEVER = -(2**60), 2**60

# Target number of requests per epoch. Requests in an epoch share one copy of the statistics.
REQUESTS_PER_EPOCH = 1024

RESPONSE_COLUMNS = (
    *("request_id", "rec_rank", "refreshed_at", "movie_id"),
    *("genre_overlap", "rating_count", "popularity_score"),
)


def build_popularity_history(
    ratings: DataFrame, feed: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Build versioned statistics per movie by replaying a raw feed onto the clean `ratings`.

    A rating takes effect at the first refresh after its `arrived_at`. A user's first rating of a
    movie increments the count, a rating that supersedes their previous one adjusts the sum, and
    any other rating is ignored.
    """
    since = (period_start("arrived_at", REFRESH_SECONDS) + REFRESH_SECONDS).alias(
        "since"
    )
    incoming = materialize(
        latest_ratings(select_valid_ratings(feed, mapping, since), ["since"])
    )
    existing = ratings.withColumn("since", lit(ALWAYS))
    affected = incoming.unionByName(
        filter_by_keys(existing, incoming.select(*RATING_KEY))
    )

    key_window = Window.partitionBy(*RATING_KEY).orderBy("since")
    effective_rating = F.max(dedup_priority()).over(key_window)["rating"].cast("double")
    transitions = affected.withColumn("kept", effective_rating).withColumn(
        "before", lag("kept").over(key_window)
    )
    changes = transitions.where(
        (col("since") > ALWAYS) & ~col("kept").eqNullSafe(col("before"))
    )
    deltas = changes.select(
        *("movie_id", "since", isnull("before").alias("is_new")),
        (col("kept") - coalesce("before", lit(0))).alias("rating"),
    ).union(existing.select("movie_id", "since", lit(True), "rating"))

    movie_window = Window.partitionBy("movie_id").orderBy("since")
    running_count = F.sum("added").over(movie_window)
    return (
        deltas.groupBy("movie_id", "since")
        .agg(count_if("is_new").alias("added"), F.sum("rating").alias("stars"))
        .select(
            *(
                "movie_id",
                "since",
                lead("since", 1, NEVER).over(movie_window).alias("until"),
            ),
            running_count.alias("rating_count"),
            (F.sum("stars").over(movie_window) / running_count).alias("avg_rating"),
        )
        .select("*", popularity_score())
    )


@dataclass(frozen=True)
class Epochs:
    """Fixed-width time buckets, with the first and last open-ended.

    They affect only the execution plan, not the results.
    """

    start: int
    seconds: int
    count: int

    @classmethod
    def of(cls, requests: Written) -> "Epochs":
        time_range = requests.frame.approxQuantile(
            "refreshed_at", [0.01, 0.99], 0.001
        ) or [0, 0]
        start = int(time_range[0])
        num_refreshes = int(time_range[1] - time_range[0]) // REFRESH_SECONDS + 1
        count = max(1, min(num_refreshes, requests.rows // REQUESTS_PER_EPOCH))
        return cls(start, math.ceil(num_refreshes / count) * REFRESH_SECONDS, count)

    def of_requests(self, requests: DataFrame) -> DataFrame:
        return requests.withColumn("epoch", self._at(col("refreshed_at")))

    def of_versions(self, versions: DataFrame) -> DataFrame:
        """Replicate each version to every `epoch` that its validity interval overlaps."""
        overlapping_epochs = sequence(
            self._at(col("since")), self._at(col("until") - 1)
        )
        return versions.withColumn("epoch", explode(overlapping_epochs))

    def _at(self, timestamp: Column) -> Column:
        index = floor((timestamp - self.start) / self.seconds)
        return least(greatest(index, lit(0)), lit(self.count - 1)).cast("int")


class LiveColdStart:
    """Point-in-time `ColdStart` that uses `build_popularity_history` instead of a static table."""

    def __init__(self, history: DataFrame, movies: DataFrame):
        details = movies.select(
            "movie_id", "title", sorted_distinct("genre_list").alias("terms")
        )
        # As in `ColdStart`, a version's id is its popularity rank, which breaks all ties.
        versions = materialize(history.join(details, "movie_id"))
        ranked = number_rows(versions, [*by_popularity(), "since"], "id")
        self._versions = materialize(ranked.drop("title", "avg_rating"))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one row per cold-start request and recommended movie, with point-in-time stats."""
        request_prefs = self._preferences(requests)
        epochs = Epochs.of(request_prefs)
        request_prefs = request_prefs.reporting(
            busiest_epoch=_max_rows_per_epoch(epochs.of_requests(request_prefs.frame))
        )
        with_thresholds = self._with_bars(request_prefs, epochs)
        buckets = get_liked_count_buckets(request_prefs.metrics["most_liked"] or 0)
        matches = union_all(
            self._search(with_thresholds, epochs, *bucket) for bucket in buckets
        )
        stats = self._versions.select(
            "id", "movie_id", "rating_count", "popularity_score"
        )
        return answer_rows(matches, stats).select(*RESPONSE_COLUMNS)

    def _search(
        self, request_prefs: Written, epochs: Epochs, min_liked: int, max_liked: int
    ) -> DataFrame:
        """Find matches for one liked-count bucket of requests, using one tile grid per epoch."""
        spark = request_prefs.frame.sparkSession
        metrics = request_prefs.metrics
        thresholds = metrics["lowest_bar"] or NEVER, metrics["highest_bar"] or 0
        candidates = write_scratch_with_row_size(
            self._contenders(MAX_LENGTH + max_liked, *thresholds)
        )
        corpus = epochs.of_versions(candidates.frame)
        row_bytes = max(metrics["row_bytes"], candidates.metrics["row_bytes"])
        passthrough_columns = ["length", "refreshed_at"]
        search = SearchSpec(
            _point_in_time_overlap_scorer,
            MAX_LENGTH,
            "request_id",
            row_bytes,
            passthrough_columns,
        )

        cores = math.ceil(spark.sparkContext.defaultParallelism / epochs.count)
        max_epoch_rows = metrics["busiest_epoch"], _max_rows_per_epoch(corpus)
        query_blocks, corpus_blocks = search.grid(spark, *max_epoch_rows, cores)
        grid = {
            "first_tile": col("epoch") * (query_blocks * corpus_blocks),
            "query_blocks": lit(query_blocks),
            "corpus_blocks": lit(corpus_blocks),
        }
        in_bucket = size("liked").between(min_liked, max_liked)
        queries = request_prefs.frame.where(in_bucket).withColumns(grid)
        corpus = corpus.withColumns(grid)
        tile_matches = score_tiles(
            queries, corpus, search, epochs.count * query_blocks * corpus_blocks
        )
        return merge_matches(tile_matches, search, corpus_blocks)

    def _preferences(self, requests: DataFrame) -> Written:
        """Build request `preferences` using an as-of join to each liked movie's versions."""
        valid_requests = filter_requests_by_mode(requests, "cold_start").dropna(
            subset="requested_at"
        )
        likes = valid_requests.select(
            *("request_id", "length", "genres"),
            period_start("requested_at", REFRESH_SECONDS).alias("refreshed_at"),
            explode_outer(sorted_distinct("liked_ids")).alias("movie_id"),
        ).withColumn("moment", struct("movie_id", col("refreshed_at").alias("since")))
        lookup_keys = likes.select("moment", "moment.*").dropna().distinct()
        versions = self._versions.select(
            "*", struct("terms", "rating_count").alias("figures")
        )
        # Within a movie, each lookup key sorts after the version valid at its timestamp.
        as_of_window = Window.partitionBy("movie_id").orderBy(
            "since", isnull("figures")
        )
        as_of_stats = (
            union_all([lookup_keys, versions])
            .withColumn("held", last("figures", ignorenulls=True).over(as_of_window))
            .select("moment", "held.*")
            .dropna()
        )
        return preferences(
            join_lookup(likes, materialize(as_of_stats), "moment", "left"),
            "refreshed_at",
        )

    def _with_bars(self, request_prefs: Written, epochs: Epochs) -> Written:
        """Add each request's `epoch` and rating count threshold (`bar`).

        The threshold comes from the histogram of movie rating counts at the request's timestamp.
        """
        count = col("rating_count")
        boundary_events = [
            {"since": col(boundary), "count": count, "step": delta}
            for boundary, delta in [("since", 1), ("until", -1)]
        ]
        count_window = Window.partitionBy("count").orderBy("since")
        histogram = materialize(
            expand_rows(self._versions, boundary_events)
            .groupBy("count", "since")
            .agg(F.sum("step").alias("step"))
            .select(
                *("count", "since", lead("since").over(count_window).alias("until")),
                F.sum("step").over(count_window).alias("movies"),
            )
            .where("movies > 0")
        )
        sizes = (
            request_prefs.metrics["busiest_epoch"],
            request_prefs.metrics["row_bytes"],
        )
        blocks_per_epoch = estimate_num_blocks(histogram.sparkSession, *sizes, cores=1)
        first_block = col("epoch") * blocks_per_epoch
        requests = epochs.of_requests(request_prefs.frame)
        epoch_blocks = explode(
            sequence(first_block, first_block + blocks_per_epoch - 1)
        )
        with_thresholds = apply_to_blocks(
            requests.withColumn(
                BLOCK_COLUMN,
                first_block + hash_to_block("request_id", blocks_per_epoch),
            ),
            epochs.of_versions(histogram).withColumn(BLOCK_COLUMN, epoch_blocks),
            epochs.count * blocks_per_epoch,
            _add_count_thresholds,
            requests.drop("liked_counts").schema.toNullable().add("bar", "long"),
        )
        bounds = {
            "lowest_bar": F.min(nullif("bar", lit(0))),
            "highest_bar": F.max("bar"),
        }
        return write_scratch(with_thresholds, **bounds).reporting(
            **request_prefs.metrics
        )

    def _contenders(
        self, depth: int, min_threshold: int, max_threshold: int
    ) -> DataFrame:
        """Return the candidate versions, pruning those that cannot appear in any response.

        A version is pruned if `depth` movies with the same genres always outrank it. If it may
        meet a rating count threshold, only movies that always meet every threshold are counted.
        """
        movie_bounds = materialize(
            self._versions.groupBy("movie_id", "terms")
            .agg(
                F.max("id").alias("worst"),
                F.min("rating_count").alias("fewest"),
                F.min("since").alias("since"),
            )
            .where(col("since") == ALWAYS)
        )
        always_qualifies = col("fewest") >= max_threshold
        threshold_groups = explode(array_distinct(array(lit(False), always_qualifies)))
        worst_ranks = movie_bounds.select(
            "terms", "worst", threshold_groups.alias("known")
        )
        cutoffs = (
            top_per_group(worst_ranks, ["terms", "known"], ["worst"], depth, "place")
            .where(col("place") == depth)
            .select(struct("terms", "known").alias("kind"), "worst")
        )
        may_qualify = (col("rating_count") >= min_threshold).alias("known")
        keyed_versions = self._versions.withColumn("kind", struct("terms", may_qualify))
        with_cutoffs = join_lookup(keyed_versions, materialize(cutoffs), "kind", "left")
        candidates = with_cutoffs.where("worst IS NULL OR id <= worst")
        return with_unit_weights(candidates.drop("kind", "worst", "popularity_score"))


def _max_rows_per_epoch(df: DataFrame) -> int:
    return df.groupBy("epoch").count().agg(F.max("count")).first()[0] or 0


def _add_count_thresholds(requests: pa.Table, tally: pa.Table) -> pa.Table:
    """Add each request's rating count threshold (`bar`).

    As in `ColdStart`, it is a percentile of the candidates' counts, rounded up to an actual count.
    """
    tally = tally.sort_by("count")
    counts, since, until, frequencies = (
        np.asarray(tally[name]) for name in ("count", "since", "until", "movies")
    )
    thresholds = np.zeros(len(requests), np.int64)
    timestamps = np.asarray(requests["refreshed_at"])
    liked_counts = lists(requests["liked_counts"])
    for row in np.flatnonzero(lengths(requests["terms"])):
        is_valid = (since <= timestamps[row]) & (timestamps[row] < until)
        num_excluded = np.searchsorted(
            np.sort(liked_counts[row]), counts[is_valid], side="right"
        )
        cumulative_freqs = np.cumsum(frequencies[is_valid]) - num_excluded
        if cumulative_freqs.any():
            percentile_index = math.ceil(
                WELL_KNOWN_PERCENTILE * (cumulative_freqs[-1] - 1)
            )
            thresholds[row] = counts[is_valid][
                np.searchsorted(cumulative_freqs, percentile_index, side="right")
            ]
    return requests.drop_columns([BLOCK_COLUMN, "liked_counts"]).append_column(
        "bar", pa.array(thresholds)
    )


def _point_in_time_overlap_scorer(versions: pa.Table) -> ScoreFn:
    score_overlap = genre_overlap(versions)
    since = versions["since"].to_numpy()
    until = versions["until"].to_numpy()

    def score(requests: pa.Table) -> np.ndarray:
        timestamps = requests["refreshed_at"].to_numpy()[:, None]
        return np.where(
            (since <= timestamps) & (timestamps < until),
            score_overlap(requests),
            NO_MATCH,
        )

    return score
