"""Helpers for comparing query results as multisets of rows."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.sources.snapshot import TABLE_SCHEMAS


def connect_to_snapshot(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the snapshot tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create_view(name)
    return connection


def _except_all(
    left: pa.Table, right: pa.Table, sort_columns: list[str]
) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("these", left)
        connection.register("those", right)
        order_by = ", ".join(f'"{name}"' for name in sort_columns)
        return connection.sql(
            f"FROM these EXCEPT ALL FROM those ORDER BY {order_by}"
        ).fetchall()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | duckdb.DuckDBPyRelation
) -> None:
    """Assert that column names, column order and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    expected_table = (
        expected.toArrow()
        if isinstance(expected, DataFrame)
        else expected.to_arrow_table()
    )
    assert actual_table.column_names == expected_table.column_names
    sort_columns = sorted(
        actual_table.column_names,
        key=lambda name: pa.types.is_floating(actual_table[name].type),
    )
    extra = _except_all(actual_table, expected_table, sort_columns)
    missing = _except_all(expected_table, actual_table, sort_columns)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra {extra[:2]}, {len(missing)} missing {missing[:2]}"
    mismatches = [
        (a, b)
        for a, b in zip(extra, missing, strict=True)
        if not all(map(_is_close, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (found, wanted): {mismatches[:2]}"
