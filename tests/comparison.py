"""Helpers for comparing full results, ignoring row order and allowing for floating-point error."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both inputs have the same columns, types and rows, including duplicates, in any row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif not isinstance(expected, pa.Table):
        expected = pa.Table.from_pylist(
            [dict(zip(actual.column_names, row, strict=True)) for row in expected],
            actual.schema,
        )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-7, atol=1e-12, equal_nan=True
            )
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: "
            f"{actual.take(mismatches[:2]).to_pylist()} instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
