"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_duckdb(statement: str, data_dir: str) -> pa.Table:
    """Run SQL with every table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and values match, comparing floats with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-7, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder the rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
