"""Test helpers for writing small input tables, running reference SQL and comparing results."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from recolake import limits
from recolake.queries.sql import resolve_dependencies, statements
from recolake.sources.csv_files import MOVIE_COLUMNS

LARGE_DATA_CONF = {
    limits.BROADCAST_BYTES.setting: 0,
    limits.TASK_ROWS.setting: 50,
    limits.BLOCK_BYTES.setting: 60_000,
    limits.HISTORY_ROWS.setting: 30,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_RATING_TYPES = {
    "user_id": pa.int64(),
    "movie_id": pa.int64(),
    "rating": pa.float32(),
    "rated_at": pa.int64(),
}
INPUT_TYPES = {
    "ratings": _RATING_TYPES,
    "links": {"movie_id": pa.int64(), "imdb_id": pa.string(), "tmdb_id": pa.string()},
    "movies_metadata": dict.fromkeys(MOVIE_COLUMNS, pa.string()),
    "csv_files": {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "delivered_at": pa.timestamp("us"),
        "content": pa.string(),
    },
    "rating_feed": {
        "feed_id": pa.int64(),
        **_RATING_TYPES,
        "arrived_at": pa.timestamp("us"),
    },
    "serving_requests": {
        "request_id": pa.int64(),
        "requested_at": pa.timestamp("us"),
        "serve_mode": pa.string(),
        "user_id": pa.int64(),
        "top_k": pa.int32(),
        "genres": pa.list_(pa.string()),
        "liked_ids": pa.list_(pa.int64()),
    },
    "word_vectors": {"word": pa.string(), "weights": pa.list_(pa.float32())},
}


def make_input_table(name, rows):
    """Build an Arrow table with the named input schema from tuples or (possibly partial) dicts."""
    types = INPUT_TYPES[name]
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_input_df(spark, name, rows):
    return spark.createDataFrame(make_input_table(name, rows))


def write_tables(output_dir, **rows):
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    Path(output_dir).mkdir(exist_ok=True)
    for name in INPUT_TYPES:
        pq.write_table(
            make_input_table(name, rows.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@cache
def _get_database(data_dir):
    database = duckdb.connect()
    for name in INPUT_TYPES:
        database.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return database


def run_reference_sql(data_dir, name):
    """Run the named reference query on the tables in `data_dir` and return an Arrow table."""
    database = _get_database(data_dir)
    for step in [*resolve_dependencies(name), name]:
        database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS\n{statements()[step]}")
    return database.sql(f"SELECT * FROM {name}").to_arrow_table()


def rows_of(df):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(c is None, c) for c in row]
    )


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables match within float tolerance, ignoring row order."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            rtol = 1e-6 if actual_col.type == pa.float32() else 1e-10
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=rtol, atol=2e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = enumerate(zip(actual_col.to_pylist(), expected_col.to_pylist()))
            mismatch_index = next(
                index for index, (left, right) in pairs if left != right
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _sort_rows(rows):
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    exact_keys, float_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            float_keys[name] = column
        elif not pa.types.is_list(column.type):
            exact_keys[name] = column
        elif not pa.types.is_floating(column.type.value_type):
            exact_keys[name] = pa.array(map(repr, column.to_pylist()), pa.string())
    keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
