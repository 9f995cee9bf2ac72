"""Helpers for comparing Spark results with each other and with DuckDB reference queries."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("raw_sales", "sales_feed", "sales_export", "sales_csv_lines")


def run_reference_sql(query: str, data_dir: str, **named_dfs: DataFrame) -> pa.Table:
    """Run a DuckDB query over the input tables in `data_dir` and any named Spark DataFrames."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        for name, df in named_dfs.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def to_comparable_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows to hashable tuples in which NaNs compare equal and timestamps are in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, including duplicates, with no numeric tolerance."""
    actual_counts = Counter(to_comparable_rows(actual))
    expected_counts = Counter(to_comparable_rows(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} surplus rows such as {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} missing rows such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str, ordered: bool = False):
    """Assert that a DataFrame has the same columns, types and rows as a SQL query's result."""
    actual = df.toArrow()
    expected = run_reference_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)
    if ordered:
        assert to_comparable_rows(actual) == to_comparable_rows(expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(field: pa.Field) -> str:
        if pa.types.is_list(field.type):
            return f"list of {field.type.value_type}"
        return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)

    return [(field.name, get_type_name(field)) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime):
        return value.utctimetuple()[:6]
    return tuple(value) if isinstance(value, list) else value
