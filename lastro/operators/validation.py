"""Parse string columns into typed columns and report validation failures."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, struct, when

from lastro.functions.parsing import present
from lastro.operators.keyed import lookup
from lastro.schemas import TableSpec

Parser = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """A typed column `name`, parsed from the string column `source`.

    An optional field may be empty, but any non-empty value must parse successfully.
    """

    name: str
    source: str
    parse: Parser = present
    required: bool = True

    @property
    def parsed(self) -> str:
        """Name of the temporary column that holds the parsed value."""
        return f"_parsed_{self.name}"

    @property
    def violation(self) -> str:
        """SQL expression that returns 'bad_type' or 'not_null' for an invalid value, else null."""
        if_missing = "'not_null'" if self.required else "NULL"
        return f"IF({self.parsed} IS NULL, IF({self.source} != '', 'bad_type', {if_missing}), NULL)"


class ValidationResult(NamedTuple):
    """Accepted typed rows, and rejected raw rows with a rejection `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns and block predicate pushdown so later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions. It does not
    push a filter on generated columns below the generator, which here emits one row per input row.
    """
    column_list = ", ".join(columns)
    projected_df = df.withColumns(dict(columns))
    return projected_df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def validate(df: DataFrame, fields: Sequence[Field]) -> ValidationResult:
    """Parse `fields`, rejecting a row for the first that fails: `bad_type:price`, for example.

    Accepted rows have the typed fields in place of their sources. Other columns pass through.
    """
    parsed_df = _parse_fields(df, fields)
    field_reasons = ", ".join(
        f"{field.violation} || ':{field.name}'" for field in fields
    )
    reason = f"coalesce({field_reasons})"
    source_columns = {field.source for field in fields}
    passthrough_columns = [name for name in df.columns if name not in source_columns]
    typed_exprs = [f"{field.parsed} AS {field.name}" for field in fields]
    return ValidationResult(
        parsed_df.filter(f"{reason} IS NULL").selectExpr(
            *passthrough_columns, *typed_exprs
        ),
        parsed_df.filter(f"{reason} IS NOT NULL").selectExpr(
            *df.columns, f"{reason} AS reason"
        ),
    )


def build_fields_from_spec(
    spec: TableSpec, sources: Mapping[str, str], parsers: Mapping[str, Parser]
) -> list[Field]:
    """Build fields using the data types and nullability declared in a table spec.

    `sources` maps table columns to source string columns, and `parsers` maps type names to parsers.
    """
    parsers_by_type = {"string": present, **parsers}
    return [
        Field(
            c.name,
            sources[c.name],
            parsers_by_type[c.dataType.simpleString()],
            not c.nullable,
        )
        for c in spec.schema.fields
        if c.name in sources
    ]


def with_violations(
    df: DataFrame, fields: Sequence[Field], key: Sequence[str]
) -> DataFrame:
    """Add a `violations` array with one (column_name, violation) struct per invalid field.

    In addition to field-level violations, all rows that share a fully non-null `key` are flagged
    with 'duplicate_key' on the key's source columns.
    """
    sources = {field.name: field.source for field in fields}
    key_columns = [sources.get(name, name) for name in key]
    per_key = df.dropna(subset=key_columns).groupBy(*key_columns)
    duplicate_keys = per_key.agg(count("*").alias("_uses")).filter("_uses > 1")

    def build_violation_struct(field: Field) -> Column:
        violation = expr(field.violation)
        if field.name in key:
            violation = coalesce(violation, when(col("_uses") > 1, "duplicate_key"))
        return struct(
            lit(field.source).alias("column_name"), violation.alias("violation")
        )

    violations = F.filter(
        array(*map(build_violation_struct, fields)),
        lambda x: x["violation"].isNotNull(),
    )
    parsed_df = _parse_fields(lookup(df, duplicate_keys, key_columns), fields)
    return parsed_df.select(*df.columns, violations.alias("violations"))


def _parse_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    return with_pushdown_barrier(
        df, {field.parsed: field.parse(col(field.source)) for field in fields}
    )
