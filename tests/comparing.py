"""Helpers for comparing Spark results with reference SQL and with each other."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ullage.plain_sql import render_plain_sql


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            source = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(source)).create_view(table.stem)
        return pa.table(connection.sql(sql))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    table = table.sort_by(sort_keys)
    # Null and NaN are indistinguishable in pandas, so add null indicator columns.
    for name in table.column_names:
        table = table.append_column(f"{name} is null", table[name].is_null())
    return table.to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type.id == expected_field.type.id, actual_field.name
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-8, atol=1e-8
    )


def assert_matches_sql(actual: DataFrame | pa.Table, name: str, data_dir: str) -> None:
    """Assert that a job's result matches its plain SQL definition."""
    assert_same_rows(actual, run_sql(data_dir, render_plain_sql(name)))


def files_under(folder: Path) -> dict[Path, int]:
    """Map each file under `folder` to its modification time, for detecting changes."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
    assert mtimes, f"{folder} is empty"
    return mtimes
