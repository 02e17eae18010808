"""Helpers for comparing Spark results with each other and with DuckDB reference queries."""

from __future__ import annotations

import json
import math
from importlib import import_module
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starassay.queries.catalog import QUERIES
from starassay.sources.schemas import INPUT_TABLES


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(
        import_module(f"{QUERIES[query_name].__module__}_sql"), query_name.upper(), None
    )


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run DuckDB SQL against the input tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as conn:
        for table_name in INPUT_TABLES:
            conn.read_parquet(str(Path(data_dir, f"{table_name}.parquet"))).create_view(
                table_name
            )
        result = conn.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def rows_of(df: DataFrame) -> list[dict]:
    """Collect all rows as plain dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(
    actual: list[dict] | DataFrame, expected: list[dict] | DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            name: actual_row[name]
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"got {mismatches} in place of {expected_row}"


def assert_matches_sql(query_name: str, result_df: DataFrame, data_dir: str) -> None:
    """Assert that a query's result matches the output of its DuckDB reference SQL."""
    actual = rows_of(result_df)
    expected = run_sql(get_reference_sql(query_name), data_dir)
    if query_name == "ingest_archive_lines":
        # The two engines may escape the same JSON value differently.
        for row in actual + expected:
            row["payload"] = row["payload"] and json.dumps(json.loads(row["payload"]))
    assert_same_rows(actual, expected)


def _sort_rows(rows: list[dict] | DataFrame) -> list[dict]:
    rows = rows_of(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        rows,
        key=lambda row: [repr(v) for v in row.values() if not isinstance(v, float)],
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
