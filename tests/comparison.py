"""Helpers to run DuckDB SQL on a data folder and compare results regardless of row order."""

import gzip
import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxtrends.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, within a tolerance for floating-point values."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_lines(folder: str | Path) -> list[str]:
    """Read the lines of all part files under a folder, in path order."""
    part_files = sorted(Path(folder).rglob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def read_gzip_lines(folder: str | Path) -> list[str]:
    """Like :func:`read_lines`, but every part file must be gzip-compressed."""
    contents = (
        gzip.decompress(part_file.read_bytes())
        for part_file in sorted(Path(folder).rglob("part-*"))
    )
    return [line for content in contents for line in content.decode().splitlines()]


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(actual, expected, rtol=1e-8, atol=1e-7, err_msg=name)
    else:
        assert actual.equals(expected.cast(actual.type)), f"values differ in {name}"


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
