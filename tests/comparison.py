"""Helpers for comparing Spark and DuckDB query results, ignoring row order and floating-point rounding errors."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.sources.dataset import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    actual, expected = _canonicalize(actual), _canonicalize(expected)
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            is_equal = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
            is_equal &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        elif actual[name].equals(expected[name]):
            continue
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual[name].to_pylist(), expected[name].to_pylist()
                    )
                ]
            )
        mismatch = np.flatnonzero(~is_equal)[:1]
        assert (
            is_equal.all()
        ), f"{name}: {actual.take(mismatch).to_pylist()} != {expected.take(mismatch).to_pylist()}"


def _canonicalize(table: pa.Table) -> pa.Table:
    def normalize_column(column: pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us"))
        if pa.types.is_nested(column.type):
            return pa.array([repr(value) for value in column.to_pylist()], pa.string())
        return column

    table = pa.table(
        {name: normalize_column(table[name]) for name in table.column_names}
    )
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])
