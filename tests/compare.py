"""Helpers for comparing results regardless of row order."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from veilmart.catalog import discover_queries


def run_sql(data_dir, sql):
    """Run DuckDB SQL against a dataset's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def get_reference_sql(query_name):
    """Return the reference SQL for a query, or None if it has none."""
    module = discover_queries()[query_name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module), query_name.upper(), None)
        if find_spec(module)
        else None
    )


def read_all_parquet_files(spark, folder, schema=None):
    """Recursively read all Parquet part files under ``folder``, including hidden directories."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*map(str, Path(folder).rglob("part-*.parquet")))


def read_input_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_distinct_records(data_dir):
    """Return the raw records, deduplicated and keyed by ``seq``."""
    return {row["seq"]: row for row in read_input_rows(data_dir, "raw_persons")}


def read_staged_persons(data_dir):
    return [
        row
        for row in read_input_rows(data_dir, "persons")
        if 18 <= (row["age"] or 0) <= 80
    ]


def extract_provider(email):
    return None if email is None else (email + "@").split("@")[1]


def find_connected_components(edges):
    """Return the connected components as vertex sets, using union by size."""
    component_by_vertex = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_vertex.setdefault(v, {v}) for v in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_vertex.update(dict.fromkeys(smaller, larger))
    return list(
        {
            id(component): component for component in component_by_vertex.values()
        }.values()
    )


def collect_sorted_tuples(df, *columns):
    """Collect the DataFrame's rows as a sorted list of tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_frame_equal(df, expected):
    """Assert that the DataFrame has the same columns, types and rows as the Arrow table."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-12, abs=1e-12)
        if isinstance(value, float)
        else value
    )


def _get_column_types(table):
    def normalize_type(dtype):
        if pa.types.is_list(dtype):
            return f"list of {normalize_type(dtype.value_type)}"
        return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _get_sorted_rows(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = pa.table(columns, table.column_names).to_pylist()
    return sorted(
        rows,
        key=lambda row: repr([v for v in row.values() if not isinstance(v, float)]),
    )
