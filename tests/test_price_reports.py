"""Tests for the price plans, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date

import pytest

from lastro.plans import market, quotes
from tests.books import approx_rows, make_trade


def test_latest_quotes(books):
    values = {"2020-01-01": 8, "2025-07-29": 10, "2025-07-30": None, "2025-07-31": 0}
    rows = [(day, "A", "BRL", value) for day, value in values.items()]
    books.fill(
        quotes=[*rows, ("2025-07-31", "a", "BRL", 3), ("2025-08-01", "a", "BRL", 4)]
    )
    assert books.run(market.latest_quotes) == [
        ("A", "BRL", "2025-07-29", 10, "2020-01-01", 8, 25, 2),
        ("a", "BRL", "2025-07-31", 3, None, None, None, 0),
    ]


def test_reports_quote_gaps_of_at_least_five_days(books):
    values = {10: 1, 15: 2, 18: 0, 19: None, 21: 3, 26: 4}
    rows = [(f"2025-07-{day}", "A", "BRL", value) for day, value in values.items()]
    extra_rows = [("2025-08-01", "A", "BRL", 9), ("2025-07-27", "B", "BRL", 1)]
    books.fill(quotes=[*rows, *extra_rows, ("2025-01-01", "CDI", "prc", 1)])
    assert books.run(market.quote_gaps) == [
        ("A", "BRL", "2025-07-16", "2025-07-20", 5, False, 2),
        ("A", "BRL", "2025-07-27", "2025-07-31", 5, True, 4),
    ]


def test_compounded_rates(books):
    values = {"2023-12-01": 10, "2024-01-01": -50, "2024-02-01": None, "2024-05-01": 0}
    rows = [(day, "CDI", "prc", value) for day, value in values.items()]
    books.fill(
        quotes=[*rows, ("2024-01-01", "cdi", "prc", 1), ("2024-01-01", "CDI", "BRL", 1)]
    )
    assert books.run(market.compounded_rate_index) == approx_rows(
        ("CDI", "2023-12-01", 10, 1.1, 10),
        ("CDI", "2024-01-01", -50, 0.55, -50),
        ("CDI", "2024-05-01", 0, 0.55, -50),
        ("cdi", "2024-01-01", 1, 1.01, 1),
    )


def test_trend_projection_allows_negative_values(books):
    values = {"07-28": 0, "07-29": 12, "07-30": 14, "07-31": 10, "08-01": 99}
    rows = [
        (f"2025-{day}", "A", c, value)
        for day, value in values.items()
        for c in ("BRL", "prc")
    ]
    books.fill(quotes=[*rows, ("2025-01-01", "ALONE", "BRL", 1)])
    days_ahead = {
        "2025-12-31": 153,
        "2028-07-31": 1096,
        "2030-07-31": 1826,
        "2035-07-31": 3652,
    }
    assert books.run(market.trend_projection) == approx_rows(
        *(("A", "BRL", target, 3, -1, 11 - days) for target, days in days_ahead.items())
    )


def test_currency_conversion_uses_as_of_rate_without_chaining(books):
    books.fill(
        quotes=[
            *[("2024-01-01", "BTC", "USDT", 2), ("2024-01-02", "USD", "BRL", 5)],
            *[("2024-01-03", "USD", "BRL", 0), ("2024-01-04", "BTC", "USDT", 3)],
            *[("2024-01-05", "FAR", "BTC", 4), ("2024-01-01", "CDI", "prc", 1)],
        ]
    )
    assert books.run(market.convert_currency) == [
        ("2024-01-01", "BTC", "USDT", 2, None, None, None),
        ("2024-01-02", "USD", "BRL", 5, "2024-01-02", 1, 5),
        ("2024-01-04", "BTC", "USDT", 3, "2024-01-02", 5, 15),
        ("2024-01-05", "FAR", "BTC", 4, None, None, None),
    ]


def test_quote_revisions_compare_values_numerically(books):
    def make_bids(epoch_seconds, *values):
        return [{"timestamp": epoch_seconds, "bid": value} for value in values]

    books.fill(
        payloads=[
            (
                "awesome",
                "USD-BRL",
                make_bids(0, "4.90", 7, None) + make_bids(86400, "2.0"),
            ),
            ("awesome", "USD-BRL", make_bids(86399, 3, 4.9) + make_bids(86400, 2)),
            ("awesome", "usd-brl", make_bids(0, 1)),
        ]
    )
    assert books.run(quotes.quote_revisions) == [
        ("awesome", "USD-BRL", "1970-01-01", 4, 3, 4.9, 4.9, 3, 7, 2)
    ]


@pytest.fixture
def registered(books):
    return books.fill(
        series=[
            ("binance", "btcusdt", "BTC", "USDT", None, 1),
            ("awesome", "USD-BRL", "USD", "BRL", date(2025, 7, 1), 0),
            ("awesome", "USD-BRL", "USD", "BRL", None, 0),
            ("yfinance", "new.sa", "NEW", "BRL", None, 0),
        ],
        quotes=[
            *[("2025-07-01", "BTC", "USDT", 1), ("2025-07-30", "BTC", "USDT", None)],
            *[("2025-08-09", "USD", "BRL", 5), ("2025-07-30", "AAA", "BRL", 1)],
        ],
        trades=[
            make_trade("2024-01-01", "AAA", 1),
            make_trade("2024-01-01", "SHORT", -1),
        ],
    )


def test_high_water_marks_include_null_values(registered):
    assert registered.run(quotes.quote_high_water_marks) == [
        ("AAA", "BRL", "2025-07-30"),
        ("BTC", "USDT", "2025-07-30"),
        ("USD", "BRL", "2025-08-09"),
    ]


def test_fetch_windows(registered):
    assert registered.run(quotes.quote_fetch_windows) == [
        (
            1,
            "binance",
            "BTCUSDT",
            "BTC",
            "USDT",
            "2025-07-30",
            "2025-07-30",
            "2025-07-31",
            2,
        ),
        (
            2,
            "awesome",
            "USD-BRL",
            "USD",
            "BRL",
            "2025-08-09",
            "2025-07-01",
            "2025-07-31",
            31,
        ),
        (
            3,
            "awesome",
            "USD-BRL",
            "USD",
            "BRL",
            "2025-08-09",
            "2025-08-10",
            "2025-07-31",
            0,
        ),
        (4, "yfinance", "new.sa", "NEW", "BRL", None, "2020-01-02", "2025-07-31", 2038),
    ]


def test_requests_are_paginated_and_formatted_per_provider(registered):
    pages = [("2020-01-02", "2022-09-27"), ("2022-09-28", "2025-06-23")]
    pages.append(("2025-06-24", "2025-07-31"))
    assert registered.run(quotes.quote_requests) == [
        ("awesome", "USD-BRL", "2025-07-01", "2025-07-31", "20250701", "20250731"),
        (
            "binance",
            "BTCUSDT",
            "2025-07-30",
            "2025-07-31",
            "1753833600000",
            "1753920000000",
        ),
        ("yfinance", "AAA.SA", *["2025-07-31"] * 4),
        *(("yfinance", "new.sa", *page, *page) for page in pages),
    ]


def test_unregistered_series_loads_from_start_date_or_high_water_mark(books):
    def make_closes(**values):
        return [
            {"Date": f"2025-07-{day[1:]}", "Close": value}
            for day, value in values.items()
        ]

    books.fill(
        payloads=[
            ("yfinance", "X.SA", make_closes(d01=9, d02=9, d31=9)),
            (
                "yfinance",
                "X.SA",
                make_closes(d31=4, d02=2) + [{"Date": "2025-08-01", "Close": 9}],
            ),
            ("yfinance", "x.sa", make_closes(d03=9)),
        ],
        quotes=[("2025-07-01", "X", "BRL", 1), ("2025-07-02", "X", "BRL", None)],
    )
    series = {"provider": "yfinance", "symbol": "X.SA", "asset": "X", "currency": "BRL"}
    assert books.run(
        quotes.single_series_load, start_date=date(2025, 7, 2), **series
    ) == [
        ("2025-07-01", "X", "BRL", 1, 1, 1, "kept"),
        ("2025-07-02", "X", "BRL", 2, None, 2, "updated"),
        ("2025-07-31", "X", "BRL", 3, None, 4, "inserted"),
    ]
    incremental_df = quotes.single_series_load(books.spark, str(books.folder), **series)
    assert [row.action for row in incremental_df.collect()] == [
        "kept",
        "kept",
        "inserted",
    ]
    with pytest.raises(ValueError, match="Unknown provider"):
        books.run(quotes.single_series_load, provider="Binance")


def test_explicit_symbol_is_case_sensitive(books):
    def make_payload(symbol, close):
        return "binance", symbol, [[1751328000000, "1", "1", "1", close]]

    books.fill(payloads=[make_payload("btcusdt", "5"), make_payload("BTCUSDT", "9")])
    series = {
        "provider": "binance",
        "symbol": "btcusdt",
        "asset": "BTC",
        "currency": "USDT",
    }
    loaded_rows = books.run(
        quotes.single_series_load, "quote_date quote_value", **series
    )
    assert loaded_rows == [("2025-07-01", 5)]
    with pytest.raises(ValueError, match="needs a provider, a symbol"):
        books.run(quotes.single_series_load, provider="binance")


def test_rate_series_is_sorted_by_date(spark, sample_dir):
    dates = [
        row.quote_date for row in quotes.rate_series_quotes(spark, sample_dir).collect()
    ]
    assert dates == sorted(dates) != []
