"""Helpers for comparing query results against reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from reelmill.queries.statements import load_statement


def run_reference_sql(query_name: str, folder: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against a snapshot's tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(load_statement(query_name)).to_arrow_table()


def values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(values_match, a, b))
    return type(a) is type(b) and a == b


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by exactly comparable columns first, then by float and list columns."""
    is_inexact = [
        pa.types.is_floating(dtype) or pa.types.is_list(dtype)
        for dtype in table.schema.types
    ]
    column_order = sorted(range(table.num_columns), key=is_inexact.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [str(row[index]) for index in column_order])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert values_match(
            actual_row, expected_row
        ), f"{actual.column_names}\n  got {actual_row}\n  wanted {expected_row}"
    assert actual.num_rows == expected.num_rows
