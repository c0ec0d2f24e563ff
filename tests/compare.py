"""Helpers for comparing Spark results with DuckDB results and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railhouse.plans.specs import with_vocabulary


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def expected_rows(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query with the shared SQL definitions available and return its rows."""
    return run_sql(data_dir, with_vocabulary(sql)).to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    table = df.toArrow()
    return pa.table(
        [_normalize_timestamps(column) for column in table.columns], table.column_names
    ).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or df.columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    actual_table = _sort_rows(actual.toArrow())
    expected_table = _sort_rows(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\n!=\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            matches = np.isclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-10,
                atol=1e-10,
                equal_nan=True,
            )
        else:
            matches = np.asarray(
                pc.equal(actual_table[name], expected_table[name]).fill_null(True),
                dtype=bool,
            )
        matches = matches & np.asarray(
            pc.equal(actual_table[name].is_null(), expected_table[name].is_null()),
            dtype=bool,
        )
        mismatch = np.flatnonzero(~matches)[:1]
        assert (
            not mismatch.size
        ), f"{actual_table.take(mismatch).to_pylist()} != {expected_table.take(mismatch).to_pylist()}"


def _normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    columns = [
        (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_list(column.type)
            else _normalize_timestamps(column)
        )
        for column in table.columns
    ]
    table = pa.table(columns, table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
