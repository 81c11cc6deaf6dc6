"""Helpers for comparing a DataFrame with a DuckDB reference query over the same data."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from linepulse.sources.datasets import DATASETS, dataset_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the datasets present in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in DATASETS:
            path = Path(dataset_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(sql).to_arrow_table()


def to_sorted_tuples(table: pa.Table) -> list[tuple]:
    """Convert a table to sorted tuples, with timestamps as microseconds.

    Float columns come last in the sort key because their values may differ slightly.
    """
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    key_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if row[i] is None else (2,) if row[i] != row[i] else (1, row[i])
            for i in key_indices
        ]

    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=sort_key
    )


def same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert all(
            map(same_value, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "the data gives this query nothing to find"
    assert_same_table(df.toArrow(), expected)
