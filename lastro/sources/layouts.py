"""CSV layouts of exchange and spreadsheet exports, with their original header names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class CsvLayout:
    """The layout of one kind of CSV file. `columns` maps source headers to column names.

    Headers are matched by exact name in any order. Without a header row, columns are positional.
    `unread` headers are not loaded, but are required to confirm that a file is of this kind.
    """

    kind: str
    separator: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    unread: tuple[str, ...] = ()
    has_header: bool = True

    @property
    def required(self) -> list[str]:
        return [
            name for name in (*self.columns, *self.unread) if name not in self.optional
        ]


def _identity_mapping(*headers: str) -> dict[str, str]:
    return {header: header for header in headers}


_SWAP_HEADERS = (
    "date",
    "received_amount",
    "paid_taxes_amount",
    "paid_amount",
    "received_currency",
    "paid_taxes_currency",
    "paid_currency",
    "exchange_name",
)

_TRADE_COLUMNS = {
    "date": "date_text",
    "ticker": "ticker",
    "quantity": "quantity_text",
    "price": "price_text",
    "taxes": "taxes_text",
}

LEDGER = CsvLayout(
    "ledger",
    ",",
    {
        "UTC_Time": "utc_time",
        "Account": "account",
        "Operation": "operation",
        "Coin": "coin",
        "Change": "coin_change",
        "Remark": "remark",
    },
    optional=("Remark",),
    unread=("User_ID",),
)
WITHDRAWALS = CsvLayout(
    "withdrawals",
    ";",
    {
        "Date(UTC+0)": "time_text",
        "Coin": "coin",
        "Amount": "amount_text",
        "Fee": "fee_text",
        "Address": "address",
    },
)
FILL_REPORT = CsvLayout(
    "fill_report",
    ",",
    {
        "TransReportDatetime": "report_time",
        "Instrument": "instrument",
        "Side": "side",
        "BaseSettlementAmount": "base_amount",
        "Fee": "fee",
        "Notional": "notional",
    },
)
DEPOSIT_POSTINGS = CsvLayout(
    "deposit_postings", ",", {"PostingDatetime": "time_text", "CR": "credit_text"}
)
CORRECTED_SWAPS = CsvLayout(
    "corrected_swaps", ";", _identity_mapping("id", *_SWAP_HEADERS)
)
REVIEWED_IDS = CsvLayout("reviewed_ids", ";", {"id": "event_id"})
HAND_SWAPS = CsvLayout("hand_swaps", ",", _identity_mapping(*_SWAP_HEADERS))
TRADE_SHEET = CsvLayout("trade_sheet", ",", _TRADE_COLUMNS)
INCOME_SHEET = CsvLayout(
    "income_sheet",
    ",",
    {
        "date": "date_text",
        "ticker": "ticker",
        "type": "income_type",
        "source": "income_source",
        "value": "amount_text",
    },
)
ALLOCATION_SHEET = CsvLayout(
    "allocation_sheet",
    ",",
    {
        "year_month": "month_text",
        "macroallocation": "macroallocation",
        "value": "amount_text",
    },
)
LEGACY_SHEET = CsvLayout(
    "legacy_sheet",
    ",",
    {
        "Data": "date_text",
        "Papel": "ticker",
        "Qtde": "quantity_text",
        "Preço": "price_text",
        "Taxas": "taxes_text",
    },
    unread=(
        "Mês",
        "IRRF",
        "Montante sem corretagem",
        "Montante com corretagem",
        "Preço com corretagem",
        "Estoque posição",
        "Estoque preço médio",
        "Compra ou Venda?",
        "Corretora",
    ),
)
LEGACY_TRADES = CsvLayout("legacy_trades", ",", _TRADE_COLUMNS, has_header=False)
