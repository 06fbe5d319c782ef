"""Tests for physical plans: scans, shuffles and task retries."""

import re

import numpy as np
import pytest
from pyspark import TaskContext

from recolake.operators.buckets import BucketLayout
from recolake.operators.joins import join_lookup
from recolake.operators.ranking import number_rows
from recolake.plans.ratings import RATING_KEY, clean_ratings
from recolake.plans.split import chronological_split
from recolake.queries import discover_queries, exploration, splits
from recolake.sources.scratch import write_scratch
from recolake.stages import bronze
from recolake.stages.workspace import Workspace
from tests.brute_force import group_rows_by
from tests.support import run_reference_sql, rows_of


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode=mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return capture_plan


def get_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)


def test_cleaning_and_splitting_each_shuffle_ratings_once(spark, sample_dir, plan_of):
    workspace = Workspace(spark, sample_dir)
    movies, ratings = workspace.read_all(bronze.bronze_movies, bronze.bronze_ratings)
    raw = workspace.raw
    buckets = BucketLayout(spark, RATING_KEY, 10**6)
    clean_plan = plan_of(clean_ratings(raw["ratings"], raw["links"], movies, buckets))
    assert [keys for keys in get_shuffle_keys(clean_plan) if "user_id" in keys] == []
    assert (
        len(re.findall("Exchange .*_task", clean_plan))
        == clean_plan.count("Sort [")
        == 1
    )
    split_plan = plan_of(chronological_split(ratings))
    assert (
        get_shuffle_keys(split_plan) == ["user_id"] and split_plan.count("Window ") == 1
    )
    assert "Exchange" not in plan_of(splits.seen_movies(spark, sample_dir))


def test_hot_user_ratings_are_deduplicated_before_shuffle(
    spark, skewed_dir, large_data_plans, plan_of
):
    workspace = Workspace(spark, skewed_dir)
    buckets = BucketLayout(spark, RATING_KEY, 3000)
    raw = workspace.raw
    movies = workspace.read(bronze.bronze_movies)
    clean_plan = plan_of(clean_ratings(raw["ratings"], raw["links"], movies, buckets))
    assert re.search(
        r"hashpartitioning\(_pieces, user_id, movie_id.*\n.*partial_max", clean_plan
    )


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(splits.seed_movies(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "synopsis_neighbours",
        "genre_neighbours",
        "content_recommendations",
        "merged_ratings",
    ],
)
def test_plans_avoid_cartesian_products(
    spark, skewed_dir, large_data_plans, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, skewed_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_task_retries_do_not_change_results(spark, large_data_plans):
    def fail_once(batches):
        yield from batches
        context = TaskContext.get()
        if context.partitionId() % 2 and not context.attemptNumber():
            raise OSError("failed on purpose")

    def inject_failures(df):
        return df.mapInArrow(fail_once, df.schema)

    facts_df = spark.range(0, 600, 1, 4).selectExpr("id", "least(id % 9, 3) AS key")
    joined_df = join_lookup(
        inject_failures(facts_df), spark.range(4).toDF("key"), "key"
    )
    output = write_scratch(
        inject_failures(number_rows(joined_df, ["id"], "number").repartition(4))
    )
    assert output.rows == 600
    assert rows_of(output.frame.select("id", "number")) == [
        (n, n + 1) for n in range(600)
    ]


def test_approximate_aggregates_are_within_error_bounds(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        rows_by_year = group_rows_by(
            run_reference_sql(data_dir, "dated_ratings"), "rating_year"
        )
        profile = rows_of(exploration.approx_yearly_profile(spark, data_dir))
        assert {row[0] for row in profile} == rows_by_year.keys() - {None}
        for year, row_count, user_count, movie_count, median in profile:
            assert row_count == len(rows_by_year[year])
            for estimate, column in (
                (user_count, "user_id"),
                (movie_count, "movie_id"),
            ):
                exact_count = len({row[column] for row in rows_by_year[year]} - {None})
                assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
            stars = np.array(
                [row["stars"] for row in rows_by_year[year] if row["stars"] is not None]
            )
            assert median in stars
            assert (
                max((stars < median).sum(), (stars > median).sum())
                <= 0.51 * len(stars) + 1
            )
