"""Build and refresh the lake end to end, and report stage metrics."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recolake.operators.frames import create_small_dataframe, union_all
from recolake.plans.evaluation import grade
from recolake.plans.hybrid import SCORE_COLUMNS
from recolake.plans.ratings import RATING_KEY
from recolake.plans.split import get_active_users
from recolake.sources.csv_files import LINKS_LAYOUT, RATINGS, Layout
from recolake.sources.lake import LATE_LINKS_TABLE, LATE_RATINGS_TABLE, Lake
from recolake.sources.raw import SCHEMAS
from recolake.stages import baseline, bronze, evaluate, gold, silver
from recolake.stages.updates import take_in, take_in_movies
from recolake.stages.workspace import Stage, Workspace, topological_sort

EVALUATION_STAGES = (
    evaluate.evaluate_als,
    evaluate.evaluate_hybrid_sampled,
    evaluate.evaluate_candidate_coverage,
)

# The lake's output tables. Intermediate stages are built as dependencies when needed.
PRODUCT_STAGES = (
    bronze.bronze_movies,
    bronze.bronze_ratings,
    silver.silver_genres_tfidf,
    silver.silver_synopsis_embeddings,
    gold.gold_als_model,
    gold.gold_vector_index,
    gold.gold_hybrid_recommendations,
    *EVALUATION_STAGES,
)

STAGES = {
    node.name: node
    for node in topological_sort(
        [*PRODUCT_STAGES, baseline.baseline_hybrid_recommendations]
    )
    if isinstance(node, Stage)
}
RECORDED_STAGE_NAMES = (*STAGES, evaluate.evaluate_serving_modes.name)

INCREMENTAL_INPUTS = ("csv_files", "rating_feed")


def build_lake(
    workspace: Workspace, stage_names: Iterable[str] = (), force_rebuild: bool = False
) -> DataFrame:
    """Land the inputs, then bring the named stages (default: `PRODUCT_STAGES`) up to date.

    Return one row per target stage with the row count of its table.
    """
    target_stages = [STAGES[name] for name in stage_names] or PRODUCT_STAGES
    workspace.land_inputs()
    workspace.build(target_stages, redo=target_stages if force_rebuild else ())
    rows = [
        (stage.name, stage.name.partition("_")[0], workspace.lake[stage.name].count())
        for stage in target_stages
    ]
    return create_small_dataframe(
        workspace.spark, rows, "stage string, layer string, row_count bigint"
    )


def refresh_lake(workspace: Workspace) -> DataFrame:
    """Ingest delivered files and the rating feed into an existing lake and rebuild downstream stages.

    Existing ratings are revalidated against the corrected catalog and links. Like `build_lake`,
    this is resumable and idempotent. Return the new hybrid recommendations, with each user's
    rating count and each movie's rank before this data was ingested.
    """
    lake, raw = workspace.lake, workspace.raw
    recs_table = lake["gold_hybrid_recommendations"]
    fingerprint = workspace.fingerprint(*INCREMENTAL_INPUTS)

    def read_deliveries(layout: Layout) -> DataFrame:
        return layout.typed(workspace.delivered_records(layout)).drop("file_id")

    def read_late_ratings() -> DataFrame:
        dfs = [create_small_dataframe(lake.spark, [], SCHEMAS["ratings"])]
        dfs += [read_deliveries(RATINGS)] if "csv_files" in raw else []
        dfs += [raw["rating_feed"]] if "rating_feed" in raw else []
        return union_all(dfs).select(*RATINGS.columns)

    take_in(
        lake[LATE_RATINGS_TABLE],
        read_late_ratings,
        fingerprint,
        lists_before=recs_table.current().number,
    )
    if "csv_files" in raw:
        take_in(
            lake[LATE_LINKS_TABLE],
            partial(read_deliveries, LINKS_LAYOUT),
            workspace.fingerprint("csv_files"),
        )
        take_in_movies(workspace)
    workspace.build(PRODUCT_STAGES)

    previous_recs = recs_table.read(
        recs_table.version(lake[LATE_RATINGS_TABLE].current().marks["lists_before"])
    )
    previous_ranks = previous_recs.select(
        *RATING_KEY, col("rec_rank").alias("previous_rank")
    )
    interaction_counts = get_active_users(lake["bronze_ratings"].read())
    return (
        recs_table.read()
        .join(interaction_counts, "user_id")
        .join(previous_ranks, RATING_KEY, "left")
        .select(
            "user_id",
            "rec_rank",
            "movie_id",
            *SCORE_COLUMNS,
            "interaction_count",
            "previous_rank"
        )
    )


def read_stage_metrics(
    lake: Lake, stage_names: Iterable[str] = RECORDED_STAGE_NAMES
) -> DataFrame:
    """Return all counts and metrics recorded with the current version of each stored stage."""
    versions = {name: lake[name].latest() for name in stage_names}
    rows = [
        (name, metric, None if value is None else float(value), grade(metric, value))
        for name, version in versions.items()
        if version
        for metric, value in version.metrics.items()
    ]
    return create_small_dataframe(
        lake.spark, rows, "stage string, metric string, value double, grade string"
    )
