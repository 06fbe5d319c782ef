"""Infer the column types of delivered CSV files to detect schema violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from recolake.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from recolake.operators.frames import union_all
from recolake.sources.csv_files import LAYOUTS_BY_FILE_NAME, parse_header_fields
from recolake.sources.landing import Landing

# Ordered narrowest to widest. A column gets the widest type that any of its values needs.
INFERRED_TYPES = ("empty", "integer", "decimal", "text")


def infer_column_types(landing: Landing, deliveries: DataFrame) -> DataFrame:
    """Infer types from all values, returning one row per column of each non-empty landed file."""
    fields = union_all(
        landing.records(layout).select(
            "file_id", posexplode(array(*layout.columns)).alias("index", "value")
        )
        for layout in LAYOUTS_BY_FILE_NAME.values()
    )
    column_stats = fields.groupBy("file_id", "index").agg(
        lit(list(INFERRED_TYPES))[F.max(_infer_type_index(col("value")))].alias(
            "inferred_type"
        ),
        count("*").alias("record_count"),
        count_if(isnull("value")).alias("null_count"),
    )
    header = parse_header_fields(col("file_name"), col("content")).alias("header")
    return column_stats.join(
        deliveries.select("file_id", "file_name", header), "file_id"
    ).select(
        "file_id",
        (col("index") + 1).alias("column_position"),
        "file_name",
        get("header", "index").alias("column_name"),
        *("inferred_type", "record_count", "null_count"),
    )


def _infer_type_index(text: Column) -> Column:
    is_integer = text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()
    return (
        when(text.isNull(), INFERRED_TYPES.index("empty"))
        .when(is_integer, INFERRED_TYPES.index("integer"))
        .when(text.rlike(DECIMAL_PATTERN), INFERRED_TYPES.index("decimal"))
        .otherwise(INFERRED_TYPES.index("text"))
    )
