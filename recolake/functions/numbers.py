"""Numeric parsing for dirty string columns, and safe arithmetic.

Non-numeric values become null instead of raising an error.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index, try_divide, when

# A plain decimal number: ASCII digits with optional sign, fraction and surrounding spaces.
# Spark's casts are more permissive and also accept '1e3', 'NaN' and tabs, for example.
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def decimal_number(text: Column, data_type: str = "double") -> Column:
    """Parse a plain decimal string as `data_type`."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def whole_number(text: Column) -> Column:
    """Parse the integer part of a plain decimal string as a bigint, or null on overflow."""
    return when(
        text.rlike(DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_digits(text: Column) -> Column:
    """Parse a digits-only string as a bigint."""
    return when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(col_name)
    return when((value > -math.inf) & (value < math.inf), value)


def total(values: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no values."""
    return coalesce(F.sum(values), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sparsity(num_ratings: Column, num_users: Column, num_movies: Column) -> Column:
    """Return the fraction of empty cells in the user-movie matrix, or 1 if it has no cells."""
    return 1 - safe_divide(num_ratings, num_users.cast("double") * num_movies)
