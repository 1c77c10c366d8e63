"""Test the wallet report plans against manually calculated expected values."""

from __future__ import annotations

import pytest

from lastro.operators.exchanges.entries import BUY, DEPOSIT, FEE, SPEND, STAKING_REWARD
from lastro.plans import tax, wallet
from tests.books import approx_rows, make_swap
from tests.builders import event_id


@pytest.fixture
def wallets(books):
    """Load swaps and price quotes for two users.

    User 1 holds 2.5 BTC (1 airdropped), 10 USDT, 4 XYZ (no price quote) and -1 ETH.
    User 2 holds only 1 airdropped BTC.
    """
    return books.fill(
        swaps=[
            make_swap("2025-05-31", (100, "BRL"), (2, "BTC"), fee=(4, "BRL")),
            make_swap("2025-07-01", (0, None), (1, "BTC")),
            make_swap("2025-07-02", (0.25, "BTC"), (10, "USDT"), fee=(0.25, "BTC")),
            make_swap("2025-07-03", (0, "BRL"), (4, "XYZ")),
            make_swap("2025-07-31", (1, "ETH"), (8, "BRL")),
            make_swap("2025-08-01", (1, "BRL"), (99, "BTC")),
            make_swap(None, (1, "BRL"), (99, "BTC")),
            make_swap("2025-07-01", (0, None), (1, "BTC"), user=2),
        ],
        quotes=[
            ("2025-06-01", "BTC", "USDT", 50),
            ("2025-07-30", "BTC", "USDT", 12),
            ("2025-07-31", "BTC", "USDT", 0),
            ("2025-08-01", "BTC", "USDT", 999),
            ("2025-07-01", "ETH", "USDT", 7),
            ("2025-07-01", "USDT", "USDT", 3),
            ("2020-01-01", "USD", "BRL", 5),
        ],
    )


def test_coin_allocation_shares_with_and_without_airdrops(wallets):
    assert wallets.run(wallet.coin_allocation_shares) == approx_rows(
        (1, "BTC", 2.5, 1, 12, 30, 30 / 40, 18 / 28),
        (1, "USDT", 10, 0, 1, 10, 10 / 40, 10 / 28),
        (1, "XYZ", 4, 0, None, None, None, None),
        (2, "BTC", 1, 1, 12, 12, 1, None),
    )


def test_wallet_profit(wallets):
    assert wallets.run(wallet.wallet_profit) == approx_rows(
        (1, 104, 8, 40, 200, 104, 100), (2, 0, 0, 12, 60, 60, None)
    )
    wallets.fill(swaps=[make_swap("2025-01-01", (6, "BRL"), (1, "USDT"))])
    assert wallets.run(wallet.wallet_profit) == [(1, 6, 0, 1, None, None, None)]


def test_wallet_value_by_month(wallets):
    assert wallets.run(wallet.wallet_value_series) == approx_rows(
        (1, "2025-05-31", 1, 1, 0, None),
        (1, "2025-06-30", 1, 0, 100, 2),
        (1, "2025-07-31", 3, 1, 40, 40 / 12),
        (2, "2025-07-31", 1, 0, 12, 1),
    )


def test_peak_value_estimate(wallets):
    assert wallets.run(wallet.peak_value_estimate) == [
        (1, 3, 1, 40, 135),
        (2, 1, 0, 12, 50),
    ]


def test_coin_balances_prefer_legs_over_stored_swap_and_deduct_only_fee_on_withdrawal(
    books,
):
    books.fill(
        swaps=[
            make_swap("2024-01-05", (9, "BRL"), (9, "OLD"), event=event_id(0)),
            make_swap(None, (5, None), (0.1, "BTC")),
        ],
        legs=[
            *[(0, BUY, "BTC", 0.2), (0, SPEND, "BRL", -70), (0, FEE, "BNB", -1)],
            *[(1, STAKING_REWARD, "SOL", 8), (1, STAKING_REWARD, "SOL", 3)],
            *[(2, DEPOSIT, "BRL", 100), (3, DEPOSIT, "BTC", 5)],
        ],
        uploads=[
            (
                "withdrawals",
                "Date(UTC+0);Coin;Amount;Fee;Address",
                "24-01-06 00:00:00;BTC;7;0.3;x",
            )
        ],
    )
    assert books.run(wallet.coin_balances) == [
        (1, "BNB", 0, 0, 0, 0, 1, 0, -1),
        (1, "BRL", 0, 0, 100, 70, 0, 0, 30),
        (1, "BTC", 0.3, 0, 0, 0, 0, 0.3, 0),
        (1, "SOL", 0, 3, 0, 0, 0, 0, 3),
    ]


def test_tax_holdings_per_exchange(books):
    books.fill(
        swaps=[
            make_swap("2023-12-31", (10, "BRL"), (1, "BTC")),
            make_swap("2024-01-01", (30, "BRL"), (2, "BTC"), fee=(0.5, "BTC")),
            make_swap("2024-12-31", (1, "BTC"), (6, "ETH"), exchange=None),
            make_swap("2025-01-01", (1, "BRL"), (1, "LATE")),
            make_swap(None, (1, "BRL"), (1, "BTC")),
            make_swap("2023-01-01", (1, "GONE"), (1, "GONE")),
        ]
    )
    assert books.run(tax.crypto_tax_holdings) == [
        (1, "binance", "BTC", 1, 2, 0.5, 2.5, 30),
        (1, "unknown", "BTC", 0, 0, 1, -1, 0),
        (1, "unknown", "ETH", 0, 6, 0, 6, 0),
    ]


def test_coin_mean_price_prefers_paid_side_for_valuation(books):
    books.fill(
        swaps=[
            make_swap("2024-01-01", (100, "BRL"), (2, "BTC")),  # Valued at 20 USD
            make_swap("2024-01-02", (0, None), (2, "BTC")),  # Airdrop, valued at 0 USD
            make_swap("2024-01-03", (1, "BTC"), (3, "ETH")),  # Valued at 30 USD
            make_swap(
                "2024-01-03", (5, "XYZ"), (1, "BTC")
            ),  # Falls back to received side: 30 USD
            make_swap(
                "2024-01-04", (1, "XYZ"), (1, "ETH")
            ),  # Unpriced: neither side has a quote
            make_swap(None, (1, "USDT"), (1, "ETH")),
        ],
        quotes=[
            ("2024-01-01", "USD", "BRL", 5),
            ("2024-01-01", "BTC", "USDT", 30),
            ("2024-01-04", "BTC", "USDT", 900),
        ],
    )
    assert books.run(wallet.coin_mean_price) == approx_rows(
        (1, "BTC", 4, (3 * 5 + 30) / 4), (1, "ETH", 3, 10), (1, "XYZ", -5, 0)
    )


def test_rewards_are_valued_as_of_receipt_date(books):
    rewards = [
        ("SOL", 2),
        ("SOL", 2),
        ("USDT", 3),
        ("BRL", 7),
        ("NEW", 1),
        ("SOL", "junk"),
    ]
    books.fill(
        legs=[(0, STAKING_REWARD, *reward) for reward in rewards]
        + [(1, BUY, "SOL", 9)],
        quotes=[
            ("2023-01-01", "SOL", "USDT", 10),
            ("2024-01-05", "SOL", "USDT", None),
            ("2024-01-06", "NEW", "USDT", 1),
            ("2024-01-05", "USD", "BRL", 5),
        ],
    )
    assert books.run(wallet.earnings_valuation) == [
        (1, 2024, "BRL", 1, 0, 7, 7),
        (1, 2024, "NEW", 1, 1, 1, None),
        (1, 2024, "SOL", 2, 0, 4, 200),
        (1, 2024, "USDT", 1, 0, 3, 15),
    ]
