"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<int>": "INTEGER[]",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a snapshot."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def to_multiset(rows: DataFrame | list) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicates."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in collected_rows
    )


def assert_matches_sql(
    result_df: DataFrame, sql: str, folder: str | Path, may_be_empty: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB query. Doubles are compared with a tolerance."""
    connection = connect(folder)
    expected_schema = [
        (name, str(dtype))
        for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ] == expected_schema

    actual = result_df.collect()
    expected = connection.sql(sql).fetchall()
    assert expected or may_be_empty, "The snapshot gives this query nothing to return."
    double_indices = [
        index for index, (_, dtype) in enumerate(result_df.dtypes) if dtype == "double"
    ]

    def drop_doubles(row: tuple) -> tuple:
        return tuple(
            value for index, value in enumerate(row) if index not in double_indices
        )

    actual_counts = to_multiset(list(map(drop_doubles, actual)))
    expected_counts = to_multiset(list(map(drop_doubles, expected)))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected.most_common(3)}, missing: {missing.most_common(3)}"
    for index in double_indices:
        values = [
            {drop_doubles(row): row[index] for row in rows if row[index] is not None}
            for rows in (actual, expected)
        ]
        assert values[0] == pytest.approx(values[1], rel=1e-9, abs=1e-15)
