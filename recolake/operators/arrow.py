"""Convert list columns between Arrow and NumPy in tasks, avoiding per-element Python objects."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ListColumn = pa.Array | pa.ChunkedArray


def lengths(column: ListColumn) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return np.asarray(pc.list_value_length(column).fill_null(0))


def split_like(values: np.ndarray, column: ListColumn) -> list[np.ndarray]:
    """Split flat `values` into one array per row, matching the list lengths in `column`."""
    return split_by(values, lengths(column))


def split_by(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Split `values` into consecutive arrays of the given sizes."""
    ends = np.cumsum(sizes).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def lists(column: ListColumn) -> list[np.ndarray]:
    """Convert a list column to one NumPy array per row."""
    return split_like(np.asarray(pc.list_flatten(column)), column)


def to_matrix(column: ListColumn) -> np.ndarray:
    """Copy a non-empty column of equal-length lists into a float64 matrix, one row per list."""
    return np.array(pc.list_flatten(column), dtype=np.float64).reshape(len(column), -1)


def matrix_to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1.0)


def iter_slices(table: pa.Table, max_rows: int) -> Iterator[pa.Table]:
    """Iterate over consecutive zero-copy slices of at most `max_rows` rows."""
    return (table.slice(start, max_rows) for start in range(0, len(table), max_rows))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema for `rows_to_table`.

    Requires an active SparkSession, so call it on the driver.
    """
    return to_arrow_schema(StructType.fromDDL(ddl))


def rows_to_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from rows of scalars and NumPy arrays."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table(columns, schema=schema)
