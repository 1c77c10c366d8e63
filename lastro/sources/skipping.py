"""Laying a table's files out so that reads can skip most of them, and the filters that do.

Rows lie in a folder per year and are sorted by key. A period then becomes a partition filter. A
batch of keys becomes a filter that Parquet answers from its statistics, page index and Bloom
filter, so a lookup reads the pages around its keys and only the footers of other files.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    format_string,
    lit,
    year,
)

from lastro.functions.periods import Period
from lastro.operators import keyed
from lastro.schemas import TableSpec

YEAR_COLUMN = "year"

# How a lookup names its values of the leading key column, by their number: each with a range of
# the next column, as one list, or only by their bounds. The rows that it finds are the same.
MAX_RANGES = 32
MAX_LISTED = 10_000

_SORTED_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 4096,
    # Reading any page of a column chunk means reading its whole dictionary.
    "parquet.dictionary.page.size": 64 << 10,
    "parquet.bloom.filter.adaptive.enabled": True,
}
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled": True,
    # Lets a row group's filter shrink with its number of keys, from 1 MiB down to 1 KiB.
    "parquet.bloom.filter.candidates.number": 11,
}

# Per column type: SQL that reads a value without loss, and the constant that states it again.
_SQL_LITERAL_TEMPLATES = {
    "int": ("{}", "{}"),
    "bigint": ("{}", "{}L"),
    "date": ("unix_date({})", "date_from_unix_date({})"),
    "string": ("hex({})", "CAST(X'{}' AS STRING)"),
}


def build_partitioned_writer(rows: DataFrame, spec: TableSpec) -> DataFrameWriter:
    """A writer that puts the rows in the folders of their years, sorted by key."""
    folders = [YEAR_COLUMN] if spec.dated_by else []
    placed = rows.withColumn(YEAR_COLUMN, _partition_year(spec)) if folders else rows
    if not spec.key:
        return placed.write.partitionBy(*folders)
    writer = placed.sortWithinPartitions(*folders, *spec.key).write.partitionBy(
        *folders
    )
    leading = {
        f"{option}#{spec.key[0]}": value
        for option, value in _BLOOM_FILTER_OPTIONS.items()
    }
    return writer.options(**_SORTED_PARQUET_OPTIONS, **leading)


@dataclass(frozen=True)
class ReadFilter:
    """The rows that a read wants: those that meet both SQL conditions and agree with `keys`.

    `on_key` holds for every write of a key or for none. `on_row` can differ between them, as when
    a correction moves a swap to another year.
    """

    on_key: str = "true"
    on_row: str = "true"
    keys: DataFrame | None = None

    @classmethod
    def during(cls, period: Period | None, spec: TableSpec) -> ReadFilter:
        """The rows dated in a period, which leaves out undated ones; without a period, all."""
        if period is None:
            return cls()
        if not spec.dated_by:
            raise ValueError(f"{spec.name} is not stored by date")
        first, last = period
        years = _build_partition_filter(f"BETWEEN {first.year} AND {last.year}")
        condition = (
            f"{years} AND {spec.dated_by} BETWEEN DATE'{first}' AND DATE'{last}'"
        )
        return (
            cls(on_key=condition)
            if spec.dated_by in spec.key
            else cls(on_row=condition)
        )

    @classmethod
    def matching(cls, keys: DataFrame, spec: TableSpec) -> ReadFilter:
        """The rows that agree with one of `keys`, which one job here measures and bounds."""
        kinds = {
            c.name: c.dataType.simpleString() for c in spec.schema if not c.nullable
        }
        usable = {
            name for name in keys.columns if kinds.get(name) in _SQL_LITERAL_TEMPLATES
        }
        prefix = {
            name: kinds[name] for name in takewhile(usable.__contains__, spec.key[:2])
        }
        if not prefix:
            return cls(keys=keyed.get_distinct_keys(keys))

        typed = keys.withColumns(
            {name: col(name).cast(kind) for name, kind in prefix.items()}
        )
        distinct = typed.dropna(subset=list(prefix)).distinct()
        leading = spec.key[0]
        years = (
            collect_set(_partition_year(spec))
            if spec.dated_by in keys.columns
            else lit(None)
        )
        per_value = distinct.rollup(leading).agg(
            concat_ws(
                " AND ", *(_build_range_predicate(*column) for column in prefix.items())
            ).alias("bounds"),
            _format_sql_literal(f"min({leading})", prefix[leading]).alias("value"),
            F.sum(keyed.estimate_row_bytes(distinct)).alias("size"),
            years.alias("years"),
        )
        if not (measured := per_value.orderBy(leading).take(MAX_LISTED + 2)):
            return cls(on_key="false")
        overall, *values = measured
        if overall.size <= keyed.MAX_BROADCAST_BYTES:
            distinct = broadcast(distinct)
        return cls(_build_key_predicate(leading, overall, values), keys=distinct)

    def of_layer(self, rows: DataFrame) -> DataFrame:
        """A layer's rows whose keys are wanted."""
        near = rows.filter(self.on_key)
        if self.keys is None:
            return near
        return keyed.lookup(near, self.keys, self.keys.columns, "left_semi")


def _build_key_predicate(leading: str, overall: Row, values: list[Row]) -> str:
    conditions = [overall.bounds]
    if overall.years:
        conditions.append(
            _build_partition_filter(
                f"IN ({', '.join(map(str, sorted(overall.years)))})"
            )
        )
    if len(values) <= MAX_RANGES:
        conditions.append(f"({' OR '.join(row.bounds for row in values)})")
    elif len(values) <= MAX_LISTED:
        conditions.append(f"{leading} IN ({', '.join(row.value for row in values)})")
    return " AND ".join(conditions)


def _build_range_predicate(name: str, kind: str) -> Column:
    """The aggregate that spells out `<name> BETWEEN <lowest> AND <highest>`."""
    ends = (_format_sql_literal(f"{end}({name})", kind) for end in ("min", "max"))
    return format_string(f"{name} BETWEEN %s AND %s", *ends)


def _format_sql_literal(value: str, kind: str) -> Column:
    read, state = _SQL_LITERAL_TEMPLATES[kind]
    return format_string(state.format("%s"), expr(read.format(value)))


def _partition_year(spec: TableSpec) -> Column:
    """A row's folder. Undated rows lie in that of the year 0."""
    return coalesce(year(spec.dated_by), lit(0))


def _build_partition_filter(years: str) -> str:
    """A partition filter. It lets through a layer that was written without year folders."""
    return f"({YEAR_COLUMN} {years} OR {YEAR_COLUMN} IS NULL)"
