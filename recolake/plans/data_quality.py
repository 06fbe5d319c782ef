"""Data quality reports on the raw inputs: shape, missing values and duplicate rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnan,
    isnull,
    lit,
    row_number,
)

from recolake.functions.numbers import total, whole_number
from recolake.operators.frames import expand_rows, union_with_label
from recolake.operators.joins import join_lookup
from recolake.operators.sizing import materialize_if_large
from recolake.plans.merged import MERGED_TYPES, MergedTables

_ROW_COUNT_COLUMN = "_rows"


def build_shape_report(
    ratings: DataFrame, links: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per column of the raw and merged tables, with the table's dimensions."""
    raw_tables = {"ratings": ratings, "links": links, "movies_metadata": catalog}
    shapes = {
        name: _build_shape_rows(
            df.agg(F.count("*").alias(_ROW_COUNT_COLUMN)), dict(df.dtypes)
        )
        for name, df in raw_tables.items()
    }
    movie_counts = MergedTables(ratings, links, catalog).with_copies(
        ratings.groupBy("movie_id").count()
    )
    merged_row_count = movie_counts.agg(
        total(col("count") * col("copies")).alias(_ROW_COUNT_COLUMN)
    )
    return union_with_label(
        "dataset",
        {**shapes, "merged_ratings": _build_shape_rows(merged_row_count, MERGED_TYPES)},
    )


def build_missing_value_report(
    ratings: DataFrame, links: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report the columns with null, NaN or empty values in the raw and merged tables."""
    tables = MergedTables(ratings, links, catalog)
    # One scan of the ratings provides the counts for both the raw and the merged table.
    movie_counts = materialize_if_large(
        _count_missing(tables.ratings, _source="movie_id")
    )
    counts = {
        "ratings": movie_counts.agg(
            *(total(name).alias(name) for name in [_ROW_COUNT_COLUMN, *ratings.columns])
        ),
        "links": _count_missing(links),
        "movies_metadata": _count_missing(_with_numeric_id(catalog)),
        "merged_ratings": _count_missing_after_join(
            movie_counts, _count_missing_details(tables), "_source", by=[]
        ),
    }
    unpivoted = {
        name: missing_counts.unpivot(
            _ROW_COUNT_COLUMN, None, "column_name", "missing_count"
        )
        for name, missing_counts in counts.items()
    }
    # Use integer arithmetic to guarantee half-up rounding.
    basis_points = expr(
        f"(20000 * missing_count + {_ROW_COUNT_COLUMN}) div (2 * {_ROW_COUNT_COLUMN})"
    )
    rank_window = Window.partitionBy("dataset").orderBy(
        desc("missing_count"), "column_name"
    )
    return (
        union_with_label("dataset", unpivoted)
        .where(col("missing_count") > 0)
        .select(
            *("dataset", "column_name", "missing_count"),
            (basis_points / 100).alias("missing_pct"),
            row_number().over(rank_window).alias("list_position"),
        )
    )


def duplicate_rows(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count exact duplicate rows in the raw ratings and catalog, excluding first occurrences."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        row_counts = df.groupBy(*df.columns).agg(F.count("*").alias(_ROW_COUNT_COLUMN))
        return row_counts.agg(
            total(_ROW_COUNT_COLUMN).alias("total_rows"),
            total(col(_ROW_COUNT_COLUMN) - 1).alias("duplicate_rows"),
        )

    datasets = {"ratings": ratings, "movies_metadata": _with_numeric_id(catalog)}
    return union_with_label(
        "dataset", {name: count_duplicates(df) for name, df in datasets.items()}
    )


def _with_numeric_id(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("id", whole_number(col("id"))).dropna(subset="id")


def _build_shape_rows(
    row_count_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    columns = [
        {
            "column_name": name,
            "data_type": data_type,
            "row_count": col(_ROW_COUNT_COLUMN),
        }
        for name, data_type in column_types.items()
    ]
    return expand_rows(row_count_df, columns).withColumn(
        "column_count", lit(len(column_types))
    )


def _count_missing(df: DataFrame, **keys: str) -> DataFrame:
    """Count rows and missing values per column, grouped by `keys` given as `alias=column`."""
    return df.groupBy(*(col(name).alias(alias) for alias, name in keys.items())).agg(
        F.count("*").alias(_ROW_COUNT_COLUMN),
        *(
            count_if(_is_missing(name, data_type)).alias(name)
            for name, data_type in df.dtypes
        ),
    )


def _is_missing(name: str, data_type: str) -> Column:
    if data_type == "string":
        return isnull(name) | (col(name) == "")
    if data_type in ("float", "double"):
        return isnull(name) | isnan(name)
    return isnull(name)


def _count_missing_details(tables: MergedTables) -> DataFrame:
    """Count missing values in the links left-joined to the catalog, per source movie id."""
    # The merged table always has a genre list, and takes each join key from the left side.
    catalog_counts = _count_missing(
        tables.catalog.drop("genre_list"), _target="tmdb_id"
    ).drop("tmdb_id")
    link_counts = _count_missing(
        tables.links, _source="movie_id", _target="tmdb_id"
    ).drop("movie_id")
    return _count_missing_after_join(
        link_counts, catalog_counts, "_target", by=["_source"]
    )


def _count_missing_after_join(
    left: DataFrame, right: DataFrame, join_key: str, by: list[str]
) -> DataFrame:
    """Derive a left join's missing value counts from the `_count_missing` output of each side."""
    lookup = materialize_if_large(
        right.withColumnRenamed(_ROW_COUNT_COLUMN, "_partners")
    )
    joined = join_lookup(materialize_if_large(left), lookup, join_key, "left")
    # An unmatched left row appears once, with every right-side column missing.
    counts = {
        name: col(name) * coalesce("_partners", lit(1))
        for name in left.drop(join_key, *by).columns
    } | {
        name: col(_ROW_COUNT_COLUMN) * coalesce(name, lit(1))
        for name in right.drop(join_key, _ROW_COUNT_COLUMN).columns
    }
    return joined.groupBy(*by).agg(
        *(total(count).alias(name) for name, count in counts.items())
    )
