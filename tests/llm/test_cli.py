import pytest
from pyspark.errors import AnalysisException

from recolake.llm import cli, queries
from tests.support import rows_of


def test_job_writes_result_and_fails_if_output_exists(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path / "tokens")
    args = cli.build_parser().parse_args(
        ["bpe_round_trip", "--data", tiny_dir, "--out", output_dir]
    )
    cli.run(spark, args)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.run(spark, args)
    assert rows_of(spark.read.parquet(output_dir)) == rows_of(
        queries.bpe_round_trip(spark, tiny_dir)
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__ in help_text for job in cli.JOBS)
