"""Helpers for comparing Spark results with expected rows and with DuckDB."""

import math
import os
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def scale_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write hand-built rows as Parquet input tables with the generated tables' schemas, and return the directory."""
    for table_name, rows in tables.items():
        schema = pq.read_schema(Path(scale_dir("sf0.001")) / f"{table_name}.parquet")
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp in March 2024."""
    return datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle of an already executed DataFrame."""

    def collect_counts(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        children = node.children()
        return node_counts + [
            count
            for i in range(children.size())
            for count in collect_counts(children.apply(i))
        ]

    return collect_counts(df._jdf.queryExecution().executedPlan())


@cache
def _get_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the tables in `data_dir` and return the rows as dicts."""
    cursor = _get_duckdb_connection(data_dir).execute(sql)
    column_names = [column[0] for column in cursor.description]
    return [dict(zip(column_names, values)) for values in cursor.fetchall()]


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        floats_last = sorted(value, key=lambda item: isinstance(item, float))
        return "[" + ",".join(map(_sort_key, floats_last)) + "]"
    if isinstance(value, float):
        return f"{value + 0.0:.5g}"
    return str(value.timestamp()) if isinstance(value, datetime) else repr(value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, dict):
        return list(actual) == list(expected) and _values_match(
            list(actual.values()), list(expected.values()), tolerance
        )
    if isinstance(expected, list | tuple):
        items = list(actual.values()) if isinstance(actual, dict) else actual
        return (
            items is not None
            and len(items) == len(expected)
            and all(_values_match(a, e, tolerance) for a, e in zip(items, expected))
        )
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | list, expected: list, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order. Expected rows are tuples, or dicts to also check column names."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {str(actual_row)[:600]}, expected {str(expected_row)[:600]}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    assert_rows(df, run_duckdb_query(data_dir, sql), tolerance)
