"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cratewise import schemas


def query_duckdb(folder: str | Path, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            if (path := Path(folder) / f"{name}.parquet").exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(sql).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value + 0.0:.10g}"
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def row_counts(rows: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, rounding floats to ten significant digits."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = row_counts(actual)
    expected_counts = row_counts(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str | Path, sql: str
) -> None:
    """Assert that a result has the same column names, types and rows as the reference SQL query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query_duckdb(folder, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
