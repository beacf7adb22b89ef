"""Helpers for comparing Spark results against reference SQL queries."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from metercast.sources.schemas import INPUT_TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), rtol=1e-9, atol=1e-6, err_msg=name
        )
    else:
        assert actual.equals(expected), f"values differ in {name}"


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert _column_types(actual) == _column_types(expected), set(
        _column_types(actual)
    ) ^ set(_column_types(expected))
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, left, right in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        _assert_same_values(name, left.combine_chunks(), right.combine_chunks())


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of running ``query`` on the tables in ``data_dir``."""
    assert_same_rows(df.toArrow(), run_sql(query, data_dir))


def to_sorted_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(order_by), ignore_index=True)
