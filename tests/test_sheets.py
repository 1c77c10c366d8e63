"""Tests for manually maintained sheets and trade reports, using hand-calculated expected rows."""

from __future__ import annotations

from lastro.plans import quotes, tax, trades
from lastro.sources.layouts import LEGACY_SHEET
from tests.books import approx_rows, make_trade
from tests.builders import collect_sorted


def test_normalize_trade_sheet_casts_types_and_flags_invalid_rows(books):
    books.fill(
        trade_sheet=[
            ("5/1/2024", "AAA3", "10", "R$ 1.234,56", "R$ -"),
            ("05/01/2024", "aaa3 ", "-0.5", "R$ 1,234.56", "12,5"),
            ("29/2/2024", "BBB4", "1e2", "1.234.567", "1.234"),
            ("29/2/2023", "", "x", "1", "1"),
            ("1/3/2024", "", "x", None, "-2"),
            ("1/3/2024", "BBB4", "1,5", "3", "no fee"),
        ]
    )
    assert books.run(trades.normalize_trade_sheet) == [
        (1, 1, "2024-01-05", "AAA3", 10, 1234.56, 0, False, True, None),
        (2, 1, "2024-01-05", "aaa3 ", -0.5, 1234.56, 12.5, False, False, None),
        (3, 1, "2024-02-29", "BBB4", 100, 0, 1.234, True, False, None),
        (4, 1, None, None, None, 1, 1, False, False, "bad_date"),
        (5, 1, "2024-03-01", None, None, 0, -2, True, False, "no_ticker"),
        (6, 1, "2024-03-01", "BBB4", None, 3, 0, False, True, "bad_quantity"),
    ]


def test_legacy_sheet_maps_columns_by_header_and_skips_non_data_rows(books, warehouse):
    header = ",".join(["Taxas", "Papel", "Data", "Qtde", "Preço", *LEGACY_SHEET.unread])
    rows = [
        'R$ -,AAA3,5/1/2024,(1.200),"R$ 12,50"',
        ',Total,,7,"R$ 1,00"',
        '"-1,5",BBB4,06/01/2024,300,R$ 7',
        'R$ -,BBB4,7/1/2024,1,"R$ 1.234,50"',
    ]
    books.fill(
        uploads=[("legacy_sheet", header, *rows), ("legacy_sheet", header[6:], *rows)]
    )
    assert books.run(trades.legacy_sheet_cleanse, output_dir=warehouse.root) == [
        (1, 1, 1, "2024-01-05", "AAA3", -1200, 12.5, 0),
        (1, 3, 1, "2024-01-06", "BBB4", 300, 7, 1.5),
    ]
    row_quarantine, file_quarantine = (
        warehouse.quarantine(f"legacy_sheet_{n}") for n in ("rows", "files")
    )
    assert collect_sorted(row_quarantine.read(), "row_no", "reason") == [
        (4, "bad_type:price")
    ]
    assert collect_sorted(file_quarantine.read(), "file_id", "missing_headers") == [
        (2, ["Taxas"])
    ]


def test_earning_key_can_include_coin(books):
    rewards = [
        (0, "Staking Rewards", coin, n) for n, coin in enumerate(["SOL", "ADA", "SOL"])
    ]
    books.fill(legs=rewards)
    key = "user_id,event_id,coin,source"
    stored_rows = books.run(
        trades.caller_keyed_load, "asset quantity overwritten", earning_key=key
    )
    assert stored_rows == [("ADA", 1, 0), ("SOL", 2, 1)]


def test_equity_quotes_keep_latest_valid_close_per_local_date(books):
    def make_close(timestamp, value):
        return {"Date": timestamp, "Close": value}

    first = [make_close("2024-01-05T23:30:00-03:00", 1), make_close("2024-01-08", 2)]
    second = [
        make_close("2024-01-08", 3),
        make_close("2024-01-08", "4"),
        make_close("2024-01-05", None),
    ]
    books.fill(payloads=[("yfinance", "A.SA", first), ("yfinance", "A.SA", second)])
    prices = books.run(quotes.equity_quotes, "quote_date quote_value payload_id")
    assert prices == [("2024-01-05", 1, 1), ("2024-01-08", 4, 2)]


def test_realized_profit_by_month_and_year(books):
    books.fill(
        trades=[
            make_trade("2022-12-01", "AAA", 10, 5, fee=10),
            make_trade("2022-12-20", "AAA", -2, 8, fee=1),
            make_trade("2024-01-10", "AAA", -4, 7),
            make_trade("2024-03-10", "AAA", -4, 4, fee=2),
        ]
    )
    assert books.run(tax.monthly_realized_profit) == approx_rows(
        (1, "2022-12-01", 1, 16, 11, 3, 3),
        (1, "2024-01-01", 1, 28, 0, 4, 4),
        (1, "2024-03-01", 1, 16, 2, -10, -6),
    )
    assert books.run(tax.multi_year_stock_report) == approx_rows(
        (1, "AAA", 2022, 0, 0, 8, 48, 11, 3),
        (1, "AAA", 2023, 8, 48, 8, 48, 0, 0),
        (1, "AAA", 2024, 8, 48, 0, 0, 2, -6),
    )
