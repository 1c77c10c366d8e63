"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastro import schemas
from lastro.functions.periods import Period
from lastro.schemas import TableSpec
from lastro.sources.filesystem import Folder, escape_glob
from lastro.sources.outputs import ParquetOutput
from lastro.sources.tables import Table
from lastro.sources.warehouse import Warehouse

_IMPORT_LABEL = "imported"

# Maps typed inputs to the warehouse tables they seed.
_WAREHOUSE_SPEC_BY_INPUT = {
    schemas.QUOTATIONS: schemas.PRICES,
    schemas.STOCK_TRADES: schemas.TRADES,
    schemas.CRYPTO_SWAPS: schemas.SWAPS,
    schemas.INSPECTED_KEYS: schemas.REVIEWED_KEYS,
    schemas.ALLOCATIONS: schemas.BALANCES,
}


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the declared columns, raising if any are missing."""
    missing = [name for name in spec.columns if name not in df.columns]
    if missing:
        raise ValueError(f"{spec.name} lacks the required columns {', '.join(missing)}")
    return df.select(*(col(c.name).cast(c.dataType) for c in spec.schema.fields))


@dataclass(frozen=True)
class Inputs:
    """A directory of input tables, read with their declared schemas.

    If the warehouse is in the same directory, its loaded tables take precedence over the inputs
    that seeded them, so reports show the latest state.
    """

    spark: SparkSession
    folder: str

    def imports(self, spec: TableSpec) -> ParquetOutput:
        """Return the output for imported files. The latest import supersedes `<table>.parquet`."""
        return ParquetOutput(self.spark, f"{self.folder}/{_IMPORT_LABEL}/{spec.name}")

    def has(self, spec: TableSpec) -> bool:
        return bool(self._files.names(self._name(spec)))

    def path(self, spec: TableSpec) -> str:
        return self._files / self._name(spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(escape_glob(self.path(spec)))

    def kept(self, spec: TableSpec) -> Table:
        """Return a warehouse table in this directory. It may not have been written yet."""
        return Warehouse(self.spark, self.folder).table(spec)

    def latest(self, spec: TableSpec, period: Period | None = None) -> DataFrame:
        """Read a typed input, or the warehouse table that supersedes it.

        `period` filters trades, prices and swaps by date, pruning other years' partitions.
        """
        if spec not in _WAREHOUSE_SPEC_BY_INPUT:
            return self.read(spec)
        table = self.kept(_WAREHOUSE_SPEC_BY_INPUT[spec])
        date_range = period if table.spec.dated_by else None
        if table.version:
            return table.read(period=date_range).select(*spec.columns)
        df = self.read(spec)
        return df.filter(date_range.covers(table.spec.dated_by)) if date_range else df

    def trades_through(self, end_date: date) -> DataFrame:
        return self.latest(schemas.STOCK_TRADES, Period.through(end_date))

    @cached_property
    def _files(self) -> Folder:
        return Folder(self.spark, self.folder)

    def _name(self, spec: TableSpec) -> str:
        if import_versions := self.imports(spec).versions.published():
            return f"{_IMPORT_LABEL}/{spec.name}/{import_versions[-1].name}"
        return f"{spec.name}.parquet"

    def _read_checked(self, spec: TableSpec) -> DataFrame:
        """Read a table with user-editable columns, raising if a declared column is missing."""
        return conform_to_schema(
            self.spark.read.parquet(escape_glob(self.path(spec))), spec
        )

    @property
    def ledger_entries(self) -> DataFrame:
        return self.read(schemas.LEDGER_ENTRIES)

    @property
    def export_files(self) -> DataFrame:
        return self.read(schemas.EXPORT_FILES)

    @property
    def quote_payloads(self) -> DataFrame:
        return self.read(schemas.QUOTE_PAYLOADS)

    @property
    def fill_reports(self) -> DataFrame:
        return self._read_checked(schemas.FILL_REPORTS)

    @property
    def trade_sheet(self) -> DataFrame:
        return self._read_checked(schemas.TRADE_SHEET)

    @property
    def income_sheet(self) -> DataFrame:
        return self._read_checked(schemas.INCOME_SHEET)

    @property
    def allocation_sheet(self) -> DataFrame:
        return self._read_checked(schemas.ALLOCATION_SHEET)

    @property
    def quote_series(self) -> DataFrame:
        return self.read(schemas.QUOTE_SERIES)

    @property
    def quotations(self) -> DataFrame:
        return self.latest(schemas.QUOTATIONS)

    @property
    def stock_trades(self) -> DataFrame:
        return self.latest(schemas.STOCK_TRADES)

    @property
    def crypto_swaps(self) -> DataFrame:
        return self.latest(schemas.CRYPTO_SWAPS)

    @property
    def inspected_keys(self) -> DataFrame:
        return self.latest(schemas.INSPECTED_KEYS)

    @property
    def allocations(self) -> DataFrame:
        return self.latest(schemas.ALLOCATIONS)
