"""Test the holdings, income and keyed load plans against hand-calculated values."""

from __future__ import annotations

import pytest

from lastro import schemas
from lastro.operators.exchanges.entries import STAKING_REWARD
from lastro.operators.ordered import MAX_GROUP_ROWS_SETTING
from lastro.plans import tax, trades
from tests.books import approx_rows, make_swap, make_trade


def test_open_positions(books):
    quantities_by_user = {1: [2, 0.5], 2: [4], 3: [-9], 4: [0.1, 0.2, -0.3], 5: [4e-7]}
    rows = [
        make_trade("2024-01-01", "AAA", q, user=user)
        for user, quantities in quantities_by_user.items()
        for q in quantities
    ]
    books.fill(
        trades=[
            *rows,
            make_trade("2024-01-01", "aaa ", 1),
            make_trade("2024-01-01", "SHORT", -1),
        ]
    )
    positions = books.run(trades.open_positions)
    assert positions == [("AAA", "AAA.SA", 2, 6.5), ("aaa ", "aaa .SA", 1, 1)]


def test_running_quantities_and_oversold_periods(books):
    history = [
        (5, -1),
        (1, 0.3),
        (2, -0.1),
        (2, -0.2),
        (3, -2),
        (3, 0),
        (3, -1),
        (4, 3),
    ]
    books.fill(
        trades=[
            make_trade(f"2024-01-0{day}", "AAA", quantity) for day, quantity in history
        ]
    )
    running_quantities = books.run(
        trades.running_quantity, "trade_seq current_quantity"
    )
    assert running_quantities == list(
        enumerate([-1, 0.3, 0.2, 0, -2, -2, -3, 0], start=1)
    )
    assert books.run(trades.oversold_spells) == [
        (1, 1, "AAA", "2024-01-05", None, 1, -1),
        (5, 1, "AAA", "2024-01-03", "2024-01-04", 3, -3),
    ]


def test_trade_price_check_uses_seven_day_quote_lookback(books):
    prices = [(9, 99), (10, 20), (10, 5), (10, 20.5), (17, 0), (18, 99)]
    books.fill(
        trades=[
            make_trade(f"2024-01-{day:02d}", "AAA", 1, price) for day, price in prices
        ],
        quotes=[
            *[("2024-01-10", "AAA", "BRL", 10), ("2024-01-16", "AAA", "BRL", 0)],
            ("2024-01-18", "AAA", "USD", 1),
        ],
    )
    assert books.run(trades.trade_price_check) == [
        (4, 1, "AAA", "2024-01-10", 20.5, "2024-01-10", 10, 2.05),
        (5, 1, "AAA", "2024-01-17", 0, "2024-01-10", 10, 0),
    ]


def test_yearly_income_report_with_position_closed_to_exactly_zero(books):
    quantities = {"2022-01-01": 0.1, "2023-12-31": 0.2, "2024-01-01": -0.3}
    payments = [
        ("2021-06-01", "x", None),
        ("2023-01-01", "x", "9"),
        ("2023-01-01", "x", "5"),
    ]
    payments += [
        ("2023-01-01", "X", "-1"),
        ("2023-02-01", "x", "1,5"),
        ("2024-12-31", "x", "2"),
    ]
    books.fill(
        trades=[
            make_trade(day, "AAA", quantity) for day, quantity in quantities.items()
        ],
        incomes=[
            (day, "AAA", "dividend", source, amount) for day, source, amount in payments
        ],
    )
    assert books.run(tax.yearly_income_report) == [
        (1, 2021, "AAA", "dividend", 1, 1, 0, None),
        (1, 2023, "AAA", "dividend", 2, 2, 4, 0.3),
        (1, 2024, "AAA", "dividend", 1, 1, 2, 0),
    ]


@pytest.mark.parametrize("max_rows", [10_000, 2])
def test_losses_are_carried_forward_per_asset_class(books, configure, max_rows):
    configure(MAX_GROUP_ROWS_SETTING, max_rows)
    sales = [
        ("2023-10-01", 15),
        ("2023-12-01", 2),
        ("2023-12-31", 8),
        ("2024-03-01", 14),
    ]
    books.fill(
        trades=[
            make_trade("2023-01-01", "AAA", 9, 10),
            *(make_trade(day, "AAA", -1, price) for day, price in sales),
            make_trade("2024-04-01", "AAA", -1, 20, fee=1),
        ],
        swaps=[
            make_swap("2024-01-01", (100, "BRL"), (4, "BTC")),
            make_swap("2024-01-02", (2, "BTC"), (5, "ETH")),
            make_swap("2024-01-03", (1, "BTC"), (5, "BRL")),
            make_swap("2024-02-01", (9, "ETH"), (80, "BRL")),
            make_swap("2024-02-02", (1, "UNHELD"), (1, "BRL")),
            make_swap("2024-03-01", (0, None), (7, "BRL")),
            make_swap(None, (1, "BTC"), (99, "BRL")),
        ],
    )
    assert books.run(tax.tax_loss_carryforward) == approx_rows(
        (1, "Crypto", "2024-01-01", 1, -20, 0, 0, 20),
        (1, "Crypto", "2024-02-01", 2, 31, 20, 11, 0),
        (1, "Stocks", "2023-10-01", 1, 5, 0, 5, 0),
        (1, "Stocks", "2023-12-01", 2, -10, 0, 0, 10),
        (1, "Stocks", "2024-03-01", 1, 4, 10, 0, 6),
        (1, "Stocks", "2024-04-01", 1, 9, 6, 3, 0),
    )


def test_custom_keys_keep_duplicate_trades_and_persist_across_loads(books, warehouse):
    sheet = [("2/1/2024", "AAA", "1", "10", "2"), ("2/1/2024", "AAA", "1", "10", "0")]
    rewards = [
        (0, STAKING_REWARD, *reward) for reward in [("SOL", 1), ("ETH", 2), ("SOL", 3)]
    ]
    books.fill(trade_sheet=sheet, legs=rewards)
    for invalid_kwargs in (
        {"trade_key": "user_id,ticker,nothing"},
        {"earning_key": "nothing"},
    ):
        with pytest.raises(ValueError, match="nothing"):
            books.run(
                trades.caller_keyed_load, output_dir=warehouse.root, **invalid_kwargs
            )
    assert warehouse.written_tables() == []

    for _ in range(2):
        assert books.run(trades.caller_keyed_load, output_dir=warehouse.root) == [
            (
                "earnings",
                2,
                1,
                "2024-01-05",
                "ETH",
                2,
                "binance_staking",
                None,
                None,
                0,
            ),
            (
                "earnings",
                3,
                1,
                "2024-01-05",
                "SOL",
                3,
                "binance_staking",
                None,
                None,
                1,
            ),
            ("trades", 1, 1, "2024-01-02", "AAA", 1, None, 12, 1, 0),
            ("trades", 2, 1, "2024-01-02", "AAA", 1, None, 11, 2, 0),
        ]
    books.fill(trade_sheet=[*sheet, sheet[0]])
    quantities = books.run(
        trades.incremental_trade_load, "current_quantity", output_dir=warehouse.root
    )
    assert quantities == [(1,), (2,), (3,)]
    with pytest.raises(ValueError, match="already keyed"):
        warehouse.choose_keys({schemas.TRADES: schemas.TRADE_KEY})
