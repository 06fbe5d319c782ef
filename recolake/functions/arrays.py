"""Small helpers for array columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    exists,
    from_json,
    get,
    lit,
    sort_array,
    sqrt,
    transform,
    try_divide,
    zip_with,
)


def array_or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def sorted_distinct(values: Column | str) -> Column:
    """Return the distinct non-null elements in ascending order. The result is never null."""
    return sort_array(array_distinct(array_compact(array_or_empty(values))))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors in double precision."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def unit_vector(vector: Column | str) -> Column:
    """L2-normalize a vector in double precision. A zero vector is returned unchanged."""

    def divide_by_norm(sum_squares: Column) -> Column:
        return transform(
            vector, lambda x: coalesce(try_divide(x, sqrt(sum_squares)), x)
        )

    return aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2), divide_by_norm)


def is_nonzero(vector: Column | str) -> Column:
    """Check whether the vector has a nonzero element, as cosine similarity requires."""
    # Checking the first element almost always short-circuits the much slower lambda.
    return (get(vector, 0) != 0) | exists(vector, lambda x: x != 0)
