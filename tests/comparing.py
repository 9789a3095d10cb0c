"""Helpers for comparing query results against their reference SQL."""

import re

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulsight.queries.plain_sql import load_statements, inline_views
from haulsight.sources.inputs import SCHEMAS

STATEMENTS = load_statements()


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_view(sql: str, data_dir) -> pa.Table:
    """Run a statement that selects from the library's SQL views."""
    return run_sql(inline_views(sql), data_dir)


def _normalize_location(location: str | None) -> str | None:
    """Normalize a WKT point, as engines format small numbers differently: ``1.0E-5``, ``1e-05`` or ``0.00001``."""
    match = re.fullmatch(
        r"POINT\((-?[0-9.]+(?:[eE]-?\d+)?) (-?[0-9.]+(?:[eE]-?\d+)?)\)", location or ""
    )
    return f"POINT({float(match[1])} {float(match[2])})" if match else location


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = {
        name: (
            values.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(values.type)
            else values
        )
        for name, values in zip(table.column_names, table.columns)
    }
    if {"location", "lon"} <= columns.keys():
        columns["location"] = pa.array(
            map(_normalize_location, columns["location"].to_pylist()), pa.string()
        )
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )[:2]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def assert_matches_sql(result, name: str, data_dir) -> None:
    assert_same_rows(result.toArrow(), run_sql(STATEMENTS[name], data_dir))
