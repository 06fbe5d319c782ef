"""Filter, deduplicate, search and encode a text corpus."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from recolake.errors import RecolakeError
from recolake.llm import queries
from recolake.session import build_session

JOBS = (
    queries.toxicity_severity,
    queries.bpe_round_trip,
    queries.balanced_shards,
    queries.secret_spans,
    queries.similar_documents,
    queries.common_line_removal,
    queries.archived_pages,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.repeated_passage_removal,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job in its own Spark session."""
    options = build_parser().parse_args(argv)
    spark = build_session(options.master)
    try:
        run(spark, options)
    except RecolakeError as error:
        raise SystemExit(f"recolake.llm: {error}") from None
    finally:
        spark.stop()


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Execute the selected job and write or show its result."""
    result = options.job(spark, options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="recolake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        sub = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        sub.add_argument("--data", required=True, help="the folder of input tables")
        sub.add_argument(
            "--out", help="a new folder for the result as Parquet; else it is shown"
        )
        sub.add_argument(
            "--master", help="the Spark master, if spark-submit has not set one"
        )
    return parser
