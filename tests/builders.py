"""Builders for small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro import schemas
from lastro.schemas import TableSpec

LOAD_TIME = datetime(2025, 8, 1, 3, 30)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing values with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl).toNullable())
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(ddl, rows), StructType.fromDDL(ddl).toNullable()
    )


def write_tables(folder: Path, tables: Mapping[TableSpec, Iterable[Sequence]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for spec, rows in tables.items():
        pq.write_table(
            make_arrow_table(spec.ddl, rows), folder / f"{spec.name}.parquet"
        )
    return str(folder)


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    collected = map(tuple, (rows.select(*columns) if columns else rows).collect())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def trades(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build one user's trades, in load order, from (date, ticker, quantity, price, taxes)."""
    numbered = (
        (n, 1, day(iso_date), *rest)
        for n, (iso_date, *rest) in enumerate(rows, start=1)
    )
    return make_df(spark, schemas.STOCK_TRADES.ddl, numbered)


def quotations(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build price quotations from (date, asset, currency, value)."""
    return make_df(
        spark,
        schemas.QUOTATIONS.ddl,
        ((day(iso_date), *rest) for iso_date, *rest in rows),
    )


def make_swaps_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build one user's zero-fee swaps from (date, paid, paid coin, received, received coin)."""
    swap_rows = (
        (
            1,
            f"{n:04d}",
            day(iso_date),
            received,
            0,
            paid,
            received_coin,
            None,
            paid_coin,
            "binance",
        )
        for n, (iso_date, paid, paid_coin, received, received_coin) in enumerate(rows)
    )
    return make_df(spark, schemas.CRYPTO_SWAPS.ddl, swap_rows)


def make_ledger_rows(*legs: tuple, first_line: int = 1) -> list[tuple]:
    """Build one user's raw ledger rows from (second, operation, coin, change[, account])."""
    return [
        (
            n,
            1,
            event_id(second),
            next(iter(account), "Spot"),
            operation,
            coin,
            str(change),
        )
        + (None, "export.csv", LOAD_TIME)
        for n, (second, operation, coin, change, *account) in enumerate(
            legs, start=first_line
        )
    ]


def event_id(second: int) -> str:
    return f"2024-01-05 10:{second // 60:02d}:{second % 60:02d}"


def uploads(spark: SparkSession, kind: str, *bodies: str | None) -> DataFrame:
    """Build one user's uploaded files of the given kind, numbered from 1."""
    files = (
        (n, 1, kind, f"{n}.csv", LOAD_TIME, body)
        for n, body in enumerate(bodies, start=1)
    )
    return make_df(spark, schemas.EXPORT_FILES.ddl, files)
