"""Helpers for creating, combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames with `union_all`, prepending each one's key in `dfs` as `label_col`."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into a single row."""
    union_df = union_all(summary_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def expand_rows(
    summary_df: DataFrame, rows: Iterable[dict[str, Column | str | int]]
) -> DataFrame:
    """Expand each row of `summary_df` into `rows`, whose values are columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return summary_df.select(inline(array(*structs)))


def explode_with_rank(df: DataFrame, rank_col: str, *array_cols: str) -> DataFrame:
    """Explode equal-length array columns together, adding the 1-based position as `rank_col`."""
    first_col, *other_cols = array_cols
    exploded_df = df.select("*", posexplode(first_col).alias("_place", "_entry"))
    elements = {
        first_col: col("_entry"),
        **{name: get(name, "_place") for name in other_cols},
    }
    return exploded_df.withColumns({**elements, rank_col: col("_place") + 1}).drop(
        "_place", "_entry"
    )


def with_share(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add `output_col` with each row's fraction of the `count_col` total."""
    return df.withColumn(
        output_col, try_divide(count_col, df.agg(F.sum(count_col)).scalar())
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to read."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
