from __future__ import annotations

import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from lastro.operators import ordered
from lastro.operators.ordered import MAX_GROUP_ROWS_SETTING, SEGMENT
from lastro.operators.stocks import cost_basis
from lastro.operators.stocks.cost_basis import STATE_COLUMNS
from lastro.operators.stocks.holdings import compute_running_holdings
from lastro.plans.trades import average_cost
from tests.builders import make_df, trades, collect_sorted
from tests.comparison import get_physical_plan

# Input trades as (quantity, price, taxes), and the expected (average price, holding) after each.
TRADE_HISTORIES = {
    "buys only": ([(10, 5, 1), (5, 6, 0.5)], [(5.1, 10), (81.5 / 15, 15)]),
    "buy, sell, buy": (
        [(10, 5, 1), (-4, 0, 0), (6, 7, 0.5)],
        [(5.1, 10), (5.1, 6), (73.1 / 12, 12)],
    ),
    "buy, sell": ([(8, 10, 2), (-3, 0, 0)], [(10.25, 8), (10.25, 5)]),
    "zero quantity": ([(0, 10, 0)], [(0, 0)]),
    "close and reopen": (
        [(10, 5, 0), (-10, 8, 3), (4, 7, 2)],
        [(5, 10), (5, 0), (7.5, 4)],
    ),
    "buy while short": ([(2, 5, 0), (-8, 6, 0), (4, 7, 1)], [(5, 2), (5, -6), (0, -2)]),
    "cover exactly": ([(2, 5, 0), (-6, 6, 0), (4, 7, 1)], [(5, 2), (5, -4), (0, 0)]),
    "short to long": ([(2, 5, 0), (-6, 6, 0), (8, 7, 0)], [(5, 2), (5, -4), (9, 4)]),
    "tenths cancel": (
        [(-0.3, 1, 0), (0.1, 1, 0), (0.2, 1, 0)],
        [(0, -0.3), (0, -0.2), (0, 0)],
    ),
}

FRACTIONAL_TRADES = [
    ("2024-01-01", ticker, quantity, 100 + n, 0)
    for ticker, quantities in {
        "THIRDS": [1 / 3, 1 / 3, 1 / 3, -1],
        "DUST": [4e-9, 1.4e-8, -1e-9],
        "LONG": [0.12345678, 0.123456789012, -0.1],
    }.items()
    for n, quantity in enumerate(quantities)
]


def collect_states(cost_basis_df):
    return [
        state
        for _, *state in collect_sorted(cost_basis_df, "trade_seq", *STATE_COLUMNS)
    ]


def approx_states(expected):
    return [pytest.approx(list(state), rel=1e-9, abs=1e-9) for state in expected]


def reference_states(rows):
    """Compute the cost basis state after each trade in pure Python, returned in load order."""
    positions = defaultdict(lambda: (0.0, 0.0))
    states_by_seq = {}
    for trade in sorted(rows, key=lambda trade: (trade.trade_date, trade.trade_seq)):
        avg_price, prev_quantity = positions[trade.user_id, trade.ticker]
        new_quantity = prev_quantity + trade.quantity
        if trade.quantity > 0:
            total_cost = (
                avg_price * prev_quantity + trade.price * trade.quantity + trade.taxes
            )
            avg_price = total_cost / new_quantity if new_quantity > 0 else 0.0
        states_by_seq[trade.trade_seq] = positions[trade.user_id, trade.ticker] = (
            avg_price,
            new_quantity,
        )
    return [states_by_seq[trade_seq] for trade_seq in sorted(states_by_seq)]


@pytest.mark.parametrize("name", TRADE_HISTORIES)
def test_computes_cost_basis_after_each_trade(spark, name):
    history, expected = TRADE_HISTORIES[name]
    trades_df = trades(spark, *(("2024-01-01", "AAA", *trade) for trade in history))
    assert collect_states(cost_basis.with_cost_basis(trades_df)) == approx_states(
        expected
    )


@pytest.mark.parametrize(
    ("saved", "history", "expected"),
    [
        ((0, 0), *TRADE_HISTORIES["buys only"]),
        ((0, 0), *TRADE_HISTORIES["buy, sell, buy"]),
        ((10, 3), [(5, 8, 2), (-2, 0, 0)], [(9, 8), (9, 6)]),
        ((5, 10), [(0, 10, 0)], [(5, 10)]),
        ((5, -4), [(8, 7, 0)], [(9, 4)]),
        ((5, 0), [(-1, 7, 0)], [(5, -1)]),
        ((0, 0), [], []),
    ],
)
def test_resumes_from_saved_state(spark, saved, history, expected):
    ddl = "user_id BIGINT, ticker STRING, avg_price DOUBLE, current_quantity DOUBLE"
    trades_df = trades(spark, *(("2024-01-01", "AAA", *trade) for trade in history))
    incremental_df = cost_basis.continue_cost_basis(
        trades_df, make_df(spark, ddl, [(1, "AAA", *saved)])
    )
    assert collect_states(incremental_df) == approx_states(expected)


def test_partitions_by_ticker_and_orders_by_date_before_load_order(spark):
    trades_df = trades(
        spark,
        ("2024-01-02", "AAA", 5, 6, 0.5),
        ("2024-01-01", "BBB", 8, 10, 2),
        ("2024-01-01", "AAA", 10, 5, 1),
        ("2024-01-02", "BBB", -3, 0, 0),
    )
    expected = [(81.5 / 15, 15), (10.25, 8), (5.1, 10), (10.25, 5)]
    assert collect_states(cost_basis.with_cost_basis(trades_df)) == approx_states(
        expected
    )


@pytest.mark.parametrize("max_rows", [10_000, 2])
def test_preserves_fractional_quantity_precision(spark, configure, max_rows):
    configure(MAX_GROUP_ROWS_SETTING, max_rows)
    trades_df = trades(spark, *FRACTIONAL_TRADES)
    expected = reference_states(trades_df.collect())
    actual = collect_states(cost_basis.with_cost_basis(trades_df))
    assert actual == [
        pytest.approx(list(state), rel=1e-12, abs=0) for state in expected
    ]
    holdings = collect_sorted(
        compute_running_holdings(trades_df), "trade_seq", "current_quantity"
    )
    assert [quantity for _, quantity in holdings] == [
        quantity for _, quantity in actual
    ]
    assert collect_states(cost_basis.compute_final_states(trades_df)) == [
        actual[3],
        actual[6],
        actual[9],
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_states(cost_basis.with_cost_basis(trades(spark))) == []


def test_overflow_does_not_affect_other_positions(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    trades_df = trades(
        spark, ("2024-01-01", "AAA", 10, 1e308, 0), ("2024-01-01", "BBB", 2, 3, 0)
    )
    assert collect_states(cost_basis.with_cost_basis(trades_df))[1] == [3, 2]


@pytest.mark.parametrize(("max_rows", "listed"), [(10_000, 100), (12, 100), (12, 1)])
def test_states_are_independent_of_position_segmentation(
    odd, configure, monkeypatch, max_rows, listed
):
    configure(MAX_GROUP_ROWS_SETTING, max_rows)
    monkeypatch.setattr("lastro.operators.average_cost.BLOCK_STEPS", 3)
    monkeypatch.setattr(ordered, "MAX_LISTED_GROUPS", listed)
    expected = reference_states(odd.stock_trades.collect())
    cost_basis_df = cost_basis.with_cost_basis(odd.stock_trades)
    assert collect_states(cost_basis_df) == approx_states(expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(cost_basis_df))


def test_long_high_turnover_history_matches_reference_with_one_shuffle(spark):
    alternating_trades = (
        ("2024-01-01", "AAA", (1000, -999.5)[n % 2], n % 13, 1) for n in range(3000)
    )
    trades_df = trades(spark, *alternating_trades).withColumn(
        "tags", create_map(lit("k"), "trade_seq")
    )
    cost_basis_df = cost_basis.with_cost_basis(trades_df)
    expected = approx_states(reference_states(trades_df.collect()))
    assert get_physical_plan(cost_basis_df).count("Exchange") == 1
    assert collect_states(cost_basis_df.where("tags.k = trade_seq")) == expected
    assert collect_states(cost_basis.compute_final_states(trades_df)) == expected[-1:]


def test_skewed_single_day_position_is_segmented_within_row_limit(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 50)
    trades_df = trades(
        spark,
        *(("2024-01-01", "HOT", n * 7 % 11 - 4.5, n % 13, 1) for n in range(2000)),
    )
    histories = cost_basis.build_position_histories(trades_df)
    assert histories.rows.groupBy(SEGMENT).count().agg(F.max("count")).first()[0] <= 50
    assert collect_states(cost_basis.with_cost_basis(trades_df)) == approx_states(
        reference_states(trades_df.collect())
    )


@pytest.mark.parametrize("max_rows", [10_000, 5])
def test_incremental_run_from_snapshot_matches_full_recompute(odd, configure, max_rows):
    configure(MAX_GROUP_ROWS_SETTING, max_rows)
    trades_df = odd.stock_trades
    cutoff = date(2024, 6, 30)
    is_in_snapshot = col("trade_date") <= cutoff
    snapshot_df = cost_basis.compute_final_states(trades_df.where(is_in_snapshot))
    incremental_df = cost_basis.continue_cost_basis(
        trades_df.where(~is_in_snapshot),
        odd.spark.createDataFrame(snapshot_df.toArrow()),
    )
    rows = sorted(trades_df.collect())
    expected = [
        state
        for trade, state in zip(rows, reference_states(rows))
        if trade.trade_date > cutoff
    ]
    assert collect_states(incremental_df) == approx_states(expected)


def test_cost_basis_filtered_by_ticker_and_period_reflects_earlier_trades(
    spark, odd_dir
):
    period = {"first_day": date(2024, 1, 1), "last_day": date(2024, 12, 31)}
    predicate = (col("ticker") == "AAA3") & col("trade_date").between(*period.values())
    expected = collect_sorted(average_cost(spark, odd_dir).where(predicate))
    assert (
        collect_sorted(average_cost(spark, odd_dir, ticker="AAA3", **period))
        == expected
        != []
    )
