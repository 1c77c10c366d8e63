"""Helpers for running a plan on small, hand-written synthetic inputs. All dates are ISO strings."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from lastro import schemas
from tests.builders import LOAD_TIME, make_ledger_rows, collect_sorted, write_tables


def approx_rows(*rows: Sequence) -> list:
    """Return expected rows whose numeric values are compared with a rounding tolerance."""

    def approx(cell: object) -> object:
        return (
            pytest.approx(cell, rel=1e-9, abs=1e-12)
            if isinstance(cell, int | float)
            else cell
        )

    return [tuple(map(approx, row)) for row in rows]


def make_trade(
    day: str,
    ticker: str,
    quantity: float,
    price: float = 1,
    fee: float = 0,
    user: int = 1,
):
    return user, _parse_date(day), ticker, quantity, price, fee


def make_swap(
    day: str | None,
    paid: tuple,
    received: tuple,
    fee: tuple = (0, None),
    user: int = 1,
    **overrides,
):
    """Build a swap from (amount, currency) pairs. `overrides` may set `exchange` or `event`."""
    amounts, currencies = zip(received, fee, paid)
    exchange = overrides.get("exchange", "binance")
    return (
        user,
        overrides.get("event"),
        _parse_date(day),
        *amounts,
        *currencies,
        exchange,
    )


class InputTablesBuilder:
    """Builds a directory of input tables. Rows are numbered from 1 in the order given."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark, self.folder = spark, folder

    def fill(self, **rows: Sequence[tuple]) -> InputTablesBuilder:
        """Write all tables. Sheets, fills, uploads and ledger legs belong to user 1."""

        def pop_rows(name: str) -> Sequence[tuple]:
            return rows.pop(name, ())

        def pop_numbered_rows(name: str, *user_id: int) -> list[tuple]:
            return [
                (n, *user_id, *row) for n, row in enumerate(pop_rows(name), start=1)
            ]

        tables = {
            schemas.STOCK_TRADES: pop_numbered_rows("trades"),
            schemas.CRYPTO_SWAPS: [
                (user, event or f"{n:03d}", *rest)
                for n, user, event, *rest in pop_numbered_rows("swaps")
            ],
            schemas.QUOTATIONS: [
                (_parse_date(day), *rest) for day, *rest in pop_rows("quotes")
            ],
            schemas.ALLOCATIONS: [
                (1, _parse_date(day), *rest) for day, *rest in pop_rows("allocations")
            ],
            schemas.LEDGER_ENTRIES: [
                *make_ledger_rows(*pop_rows("legs")),
                *pop_rows("entries"),
            ],
            schemas.TRADE_SHEET: pop_numbered_rows("trade_sheet", 1),
            schemas.INCOME_SHEET: pop_numbered_rows("incomes", 1),
            schemas.ALLOCATION_SHEET: pop_numbered_rows("allocation_sheet", 1),
            schemas.FILL_REPORTS: pop_numbered_rows("fills", 1),
            schemas.QUOTE_SERIES: pop_numbered_rows("series"),
            schemas.INSPECTED_KEYS: [],
            schemas.EXPORT_FILES: [
                (n, 1, kind, f"{n}.csv", LOAD_TIME, "\n".join(body))
                for n, kind, *body in pop_numbered_rows("uploads")
            ],
            schemas.QUOTE_PAYLOADS: [
                (n, provider, symbol, LOAD_TIME, json.dumps(elements))
                for n, provider, symbol, elements in pop_numbered_rows("payloads")
            ],
        }
        assert not rows, f"Unknown tables: {list(rows)}"
        write_tables(self.folder, tables)
        return self

    def run(
        self, plan: Callable[..., DataFrame], columns: str = "", **options
    ) -> list[tuple]:
        """Run the plan and return sorted rows, optionally selecting space-separated `columns`."""
        rows = collect_sorted(
            plan(self.spark, str(self.folder), **options), *columns.split()
        )
        return [
            tuple(str(v) if isinstance(v, date) else v for v in row) for row in rows
        ]


def _parse_date(day: str | None) -> date | None:
    return day and date.fromisoformat(day)
