"""Build, update, evaluate and serve a movie recommendation data lake."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from recolake.errors import RecolakeError
from recolake.plans.index_search import DIMENSIONS
from recolake.plans.serving import compute_movie_popularity
from recolake.queries import discover_queries
from recolake.recommender import Recommender
from recolake.session import build_session, session_settings
from recolake.sources.lake import Lake
from recolake.stages import bronze, exports, gold, updates, whole_lake
from recolake.stages.workspace import LAKE_SETTING, Workspace
from recolake.streaming import answers, landed, monthly, ratings
from recolake.streaming.runs import watch

Options = argparse.Namespace

MAX_DISPLAY_ROWS = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command in its own Spark session."""
    options = build_parser().parse_args(argv)
    if options.command is None:
        print(format_query_overview())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("recolake").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        run(spark, options)
    except RecolakeError as error:
        raise SystemExit(f"recolake: {error}") from None
    finally:
        spark.stop()


def run(spark: SparkSession, options: Options) -> None:
    """Execute a parsed command and show or write its result, if any."""
    with session_settings(spark, {LAKE_SETTING: options.lake} if options.lake else {}):
        result = options.command(spark, options)
    if result is not None and options.out:
        result.write.parquet(options.out)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def format_query_overview() -> str:
    """List each query's name with the first line of its docstring."""
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in discover_queries().items()
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="recolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *required: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        if "data" in required:
            sub.add_argument("--data", required=True, help="the folder of input tables")
        sub.add_argument(
            "--lake", required="lake" in required, help="the root folder of the lake"
        )
        sub.add_argument(
            "--out", help="a new folder for the result as Parquet; else it is shown"
        )
        sub.add_argument(
            "--master", help="the Spark master, if spark-submit has not set one"
        )
        sub.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="NAME=VALUE",
        )
        return sub

    def add_stream_command(name: str, handler: Callable, *required: str) -> None:
        sub = add_command(name, handler, "lake", *required)
        if "inbox" in required:
            sub.add_argument(
                "--inbox", required=True, help="where Parquet files arrive"
            )
        sub.add_argument(
            "--every", help="such as '1 minute'; without it, catch up and stop"
        )
        sub.add_argument("--files-per-batch", type=int, default=1000)

    build = add_command("build", _build, "data", "lake")
    build.add_argument(
        "--stage", action="append", default=[], choices=whole_lake.STAGES
    )
    build.add_argument(
        "--redo", action="store_true", help="also if they are up to date"
    )
    query = add_command("query", _query, "data")
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see `recolake list`"
    )
    subparsers.add_parser("list", help="Say what each query does.").set_defaults(
        command=None
    )
    add_command("metrics", _metrics, "lake")

    serve = add_command("serve", _serve, "lake")
    serve.add_argument("mode", choices=["hybrid", "on-demand", "history"])
    serve.add_argument("--user", type=int, required=True)
    serve.add_argument("--top-k", type=int)
    cold_start = add_command("cold-start", _cold_start, "lake")
    cold_start.add_argument("--genre", action="append", default=[])
    cold_start.add_argument(
        "--liked", action="append", default=[], type=int, metavar="MOVIE_ID"
    )
    cold_start.add_argument("--top-k", type=int)
    more_like = add_command("more-like", _find_similar_movies, "lake")
    more_like.add_argument("movie", type=int, metavar="MOVIE_ID")
    more_like.add_argument("--by", choices=DIMENSIONS, default="synopsis")
    more_like.add_argument("--top-k", type=int, default=10)

    add_command("refresh", _refresh, "data", "lake")
    add_command("export", _export, "lake").add_argument(
        "--to", required=True, help="the export folder"
    )
    add_command("merge-feed", _merge_feed, "data", "lake")
    add_command("upsert-index", _upsert_index, "data", "lake")
    add_stream_command("stream-ratings", _stream_ratings, "data", "inbox")
    add_stream_command("stream-monthly", _stream_monthly, "inbox")
    add_stream_command("stream-cold-start", _stream_cold_start, "inbox")
    add_stream_command("stream-landed", _stream_landing_files)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build(spark: SparkSession, options: Options) -> DataFrame:
    """Build all or selected stages, skipping those that are up to date."""
    return whole_lake.build_lake(
        Workspace(spark, options.data), options.stage, options.redo
    )


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one job or report by name."""
    return discover_queries()[options.name](spark, options.data)


def _metrics(spark: SparkSession, options: Options) -> DataFrame:
    """Show the counts and metrics recorded by the materialized stages."""
    return whole_lake.read_stage_metrics(Lake(spark, options.lake))


def _serve(spark: SparkSession, options: Options) -> DataFrame:
    """Return an existing user's precomputed or on-demand recommendations, or recent ratings."""
    recommender = Recommender(Lake(spark, options.lake))
    if options.mode == "history":
        return recommender.history(options.user)
    recommend = (
        recommender.hybrid if options.mode == "hybrid" else recommender.on_demand
    )
    return recommend(options.user, options.top_k)


def _cold_start(spark: SparkSession, options: Options) -> DataFrame:
    """Recommend popular movies to a new user."""
    recommender = Recommender(Lake(spark, options.lake))
    return recommender.cold_start(options.genre, options.liked, options.top_k)


def _find_similar_movies(spark: SparkSession, options: Options) -> DataFrame:
    """Search the vector index for a movie's nearest neighbours."""
    recommender = Recommender(Lake(spark, options.lake))
    return recommender.more_like(options.movie, options.by, options.top_k)


def _refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest delivered files and the rating feed into an existing lake and rebuild downstream."""
    return whole_lake.refresh_lake(Workspace(spark, options.data))


def _export(spark: SparkSession, options: Options) -> DataFrame:
    """Export the current tables and the model in formats that any Spark job can load by path."""
    exports.export(Lake(spark, options.lake), options.to)
    return exports.describe_export(spark, options.to)


def _merge_feed(spark: SparkSession, options: Options) -> DataFrame:
    """Upsert the rating feed into the bronze ratings."""
    workspace = Workspace(spark, options.data)
    workspace.build([bronze.bronze_ratings])
    return updates.merge_feed(workspace).groupBy("change_kind").count()


def _upsert_index(spark: SparkSession, options: Options) -> DataFrame:
    """Upsert movies from the delivered catalog files into the vector index."""
    workspace = Workspace(spark, options.data)
    workspace.build([gold.gold_vector_index])
    return updates.apply_deliveries(workspace).groupBy("change_kind").count()


def _stream_ratings(spark: SparkSession, options: Options) -> None:
    """Stream rating updates into the bronze ratings, movie popularity and user profiles."""
    workspace = Workspace(spark, options.data)
    movies, _ = workspace.read_all(bronze.bronze_movies, bronze.bronze_ratings)
    mapping = updates.current_links(workspace, movies)
    lake = workspace.lake
    feed = watch(spark, options.inbox, "rating_feed", options.files_per_batch)
    ratings.stream_rating_upserts(
        feed, mapping, lake, every=options.every
    ).awaitTermination()


def _stream_monthly(spark: SparkSession, options: Options) -> None:
    """Track the count and mean of raw ratings per month."""
    feed = watch(spark, options.inbox, "ratings", options.files_per_batch)
    monthly.track_monthly_ratings(
        feed, Lake(spark, options.lake), options.every
    ).awaitTermination()


def _stream_cold_start(spark: SparkSession, options: Options) -> None:
    """Serve cold-start requests as they arrive."""
    lake = Lake(spark, options.lake)
    popularity = compute_movie_popularity(
        lake["bronze_ratings"].read(), lake["bronze_movies"].read()
    )
    requests = watch(spark, options.inbox, "serving_requests", options.files_per_batch)
    answers.start_cold_start_stream(
        requests, popularity, lake, options.every
    ).awaitTermination()


def _stream_landing_files(spark: SparkSession, options: Options) -> None:
    """Ingest each rating file in the lake's landing directory exactly once."""
    lake = Lake(spark, options.lake)
    landed.ingest_landed_ratings(
        lake, options.files_per_batch, options.every
    ).awaitTermination()
