"""Tests that skew-aware operators match Spark's built-ins and spread hot keys across partitions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    desc_nulls_last,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from recolake import limits
from recolake.operators import distributions, joins, ranking, sizing
from recolake.operators.frames import union_with_label
from recolake.plans.rating_stats import describe_columns
from recolake.session import session_settings
from recolake.sources.scratch import materialize
from tests.support import rows_of

ROW_COUNT = 3000


@pytest.fixture
def many_partitions(spark, large_data_plans):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 97)
    return materialize(spark.range(ROW_COUNT).withColumn("key", key))


def max_partition_fraction(df):
    sizes = [size for _, size in rows_of(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, many_partitions, how):
    lookup_df = spark.range(120).select(
        (col("id") % 60).alias("key"), col("id").alias("value")
    )
    salted_df = joins.join_lookup(skewed, lookup_df, "key", how)
    assert rows_of(salted_df) == rows_of(skewed.join(lookup_df, "key", how))


def test_hot_key_is_spread_across_partitions(spark, skewed, many_partitions):
    lookup_df = spark.range(97).toDF("key")
    assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        max_partition_fraction(joins.join_lookup(skewed, lookup_df, "key", "left"))
        < 0.3
    )
    assert (
        max_partition_fraction(
            joins.join_many_to_many(lookup_df, skewed, "key", "left")
        )
        < 0.3
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_handles_skew_on_both_sides(
    spark, skewed, many_partitions, how
):
    # Exact duplicates in one partition get the same salt, leaving the key's other buckets empty.
    duplicates = spark.createDataFrame(
        [(0,)] * 110 + [(5,)] * 200 + [(None,), (6,)], "key bigint"
    )
    left = skewed.where("id < 300")
    right = duplicates.coalesce(1)
    salted_df = joins.join_many_to_many(left, right, "key", how)
    assert rows_of(salted_df) == rows_of(left.join(right, "key", how))


def test_broadcast_check_uses_uncompressed_text_size(spark):
    text_df = materialize(
        spark.range(2000).withColumn("text", repeat(lit("word "), 200))
    )
    with session_settings(spark, {limits.BROADCAST_BYTES.setting: 1_000_000}):
        assert sizing.is_small(text_df)
        assert sizing.fits_broadcast(text_df.select("id"))
        assert not sizing.fits_broadcast(text_df)


@pytest.mark.parametrize("written_here", [True, False])
def test_small_file_with_many_duplicate_rows_is_not_broadcast(
    spark, tmp_path, written_here
):
    duplicates = spark.range(0, 5_000_000, 1, 1).selectExpr("7L AS key", "1L AS value")
    if written_here:
        stored_df = materialize(duplicates)
    else:
        duplicates.write.parquet(str(tmp_path / "rows"))
        stored_df = spark.read.parquet(str(tmp_path / "rows"))
    assert not sizing.fits_broadcast(stored_df)
    assert [key for key, _ in sizing.find_hot_keys(stored_df, "key").collect()] == [7]


def test_salt_bucket_limit_increases_bucket_size(skewed, large_data_plans, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_PIECES", 12)
    assert rows_of(sizing.find_hot_keys(skewed, "key")) == [(0, 11), (None, 2)]


def test_range_partitioned_row_numbers_match_window(skewed, many_partitions):
    df = skewed.withColumn("half", col("id") < 100)
    order = [desc_nulls_last("key"), "id"]
    actual = ranking.number_rows(df, order, "number", by=["half"])
    expected = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("half").orderBy(*order))
    )
    assert rows_of(actual) == rows_of(expected)
    assert max_partition_fraction(actual) < 0.3


def test_group_aggregates_with_hot_key_match_window(skewed, many_partitions):
    df = skewed.dropna()
    window = Window.partitionBy("key")
    actual = ranking.with_group_aggregates(
        df, "key", {"mean": avg("id")}, ("n", [desc("id")])
    )
    row_number = F.row_number().over(window.orderBy(desc("id")))
    assert rows_of(actual) == rows_of(
        df.select("*", row_number, avg("id").over(window))
    )
    assert max_partition_fraction(actual.where("n > 0")) < 0.3


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group_matches_window(skewed, limit):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    expected = skewed.withColumn("place", row_number).where(col("place") <= limit)
    actual = ranking.top_per_group(skewed, ["key"], [desc("id")], limit, "place")
    assert rows_of(actual) == rows_of(expected)


def test_range_partitioned_quantiles_match_numpy(spark, many_partitions):
    rng = np.random.default_rng(0)
    series = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "few": rng.normal(size=12).tolist(),
        "ties": rng.integers(0, 9, 40).astype(float).tolist(),
    }
    dfs = {
        name: spark.createDataFrame(zip(x), "x double") for name, x in series.items()
    }
    counts = union_with_label(
        "series", {n: distributions.count_values(df, col("x")) for n, df in dfs.items()}
    )
    partitioned_df = distributions.range_partition_by_value(counts)
    for fractions in ([0.5], [0.25, 0.75], np.linspace(0, 1, 14).tolist()):
        quantiles = {f"q{index}": fraction for index, fraction in enumerate(fractions)}
        actual = {
            name: x
            for name, *x in rows_of(
                distributions.compute_quantiles(partitioned_df, **quantiles)
            )
        }
        assert actual == {
            n: pytest.approx(np.quantile(x, fractions)) for n, x in series.items()
        }


@pytest.mark.parametrize(
    "rows, partitions", [(1, 1), (2000, 3), (2002, 40), (300_002, 60)]
)
def test_describe_columns_returns_exact_quartiles(spark, rows, partitions):
    df = spark.range(0, rows, 1, partitions).selectExpr(
        "id AS rising",
        "pow(xxhash64(id) / 1e18, 5) AS wild",
        f"id + if(id < {rows // 2}, 0, 1e12) AS gap_at_the_median",
    )
    summary_df = describe_columns(df).select("column_name", "p25", "p50", "p75")
    values = df.toArrow()
    for name, *quartiles in rows_of(summary_df):
        assert quartiles == pytest.approx(
            np.quantile(values[name], [0.25, 0.5, 0.75]), 1e-12, 0
        )


def test_constant_series_has_histogram_but_no_density(spark):
    counts = spark.createDataFrame(
        [("s", 3.0, 7)], "series string, value double, n bigint"
    )
    expected = [("s", 0, 2.5, 3.0, 0), ("s", 1, 3.0, 3.5, 7)]
    assert rows_of(distributions.compute_histogram(counts, 2)) == expected
    assert distributions.estimate_density(counts, 5).isEmpty()
