"""Type, NOT NULL and unique key constraints, enforced by the job that writes a table's draft.

The checks need no extra pass over the data. A violation fails the job, so nothing is published.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import StructField

from lastro.schemas import TableSpec

# Tombstone flag: marks a row that deletes its key from the table.
DELETED_COLUMN = "_deleted"

_VIOLATION_PREFIX = "Constraint violated: "


class ConstraintViolation(ValueError):
    """Raised when a write violates a constraint. The table is left unchanged."""


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast `df` to the table schema, filling missing columns with nulls."""
    input_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        value = field.name if field.name in input_columns else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS {field.name}"

    return df.selectExpr(
        *map(build_cast_expr, spec.schema), *(input_columns & {DELETED_COLUMN})
    )


def enforce_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fail on nulls in non-nullable columns. Tombstones require only their key columns.

    This projection hides the output partitioning from Spark, so apply it after the key check.
    """
    tombstone_columns = {DELETED_COLUMN} & set(df.columns)

    def build_null_check(field: StructField) -> str:
        error_expr = f"raise_error('{_VIOLATION_PREFIX}{spec.name}.{field.name} may not be null')"
        if tombstone_columns and field.name not in spec.key:
            error_expr = f"IF({DELETED_COLUMN}, NULL, {error_expr})"
        return field.name if field.nullable else f"coalesce({field.name}, {error_expr})"

    return df.selectExpr(
        *(f"{build_null_check(c)} AS {c.name}" for c in spec.schema), *tombstone_columns
    )


def repartition_by_unique_key(
    df: DataFrame, spec: TableSpec, by_range: bool
) -> DataFrame:
    """Hash- or range-partition by the table key in a single shuffle, failing on duplicate keys.

    Without `by_range`, rows that were just grouped by this key are not shuffled again.
    """
    # Cast double keys to strings, or the window would shuffle again to normalize -0.0 and 0.0.
    double_keys = [
        name for name, dtype in df.dtypes if dtype == "double" and name in spec.key
    ]
    key = [f"_{name}" if name in double_keys else name for name in spec.key]
    keyed_df = df.withColumns(
        {f"_{name}": (col(name) + 0.0).cast("string") for name in double_keys}
    )
    partitioned_df = keyed_df.repartitionByRange(*key) if by_range else keyed_df
    ranked_df = partitioned_df.withColumn(
        "_copy", row_number().over(Window.partitionBy(*key).orderBy(*key))
    )
    key_json = f"to_json(struct({', '.join(spec.key)}))"
    error_expr = f"raise_error('{_VIOLATION_PREFIX}{spec.name} would hold this key twice: ' || {key_json})"
    return ranked_df.filter(f"IF(_copy = 1, true, {error_expr})").select(*df.columns)


@contextmanager
def reporting_violations() -> Iterator[None]:
    """Re-raise job failures caused by these checks as `ConstraintViolation`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(
            rf"USER_RAISED_EXCEPTION\] {_VIOLATION_PREFIX}(.*) SQLSTATE", str(error)
        ):
            raise ConstraintViolation(match[1]) from error
        raise
