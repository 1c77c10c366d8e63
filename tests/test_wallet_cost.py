from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from lastro.operators import transfers
from lastro.operators.ordered import MAX_GROUP_ROWS_SETTING, OrderedGroups
from lastro.operators.wallet.cost import compute_carryover_basis, compute_average_costs
from tests.books import approx_rows
from tests.builders import quotations, make_swaps_df, collect_sorted


def reference_carried_costs(rows):
    """Compute [quantity, cost basis, realised gain] per user and coin in plain Python."""
    positions = defaultdict(lambda: [Decimal(0), 0.0, 0.0])
    valid_swaps = [
        s for s in rows if s.swap_date and s.paid_amount >= 0 and s.received_amount >= 0
    ]
    for swap in sorted(valid_swaps, key=lambda s: (s.swap_date, s.event_id)):
        cost_basis = swap.paid_amount if swap.paid_currency == "BRL" else 0.0
        if swap.paid_currency not in ("BRL", None):
            source = positions[swap.user_id, swap.paid_currency]
            disposed_quantity = min(Decimal(f"{swap.paid_amount:.8f}"), source[0])
            cost_basis = (
                source[1] * float(disposed_quantity / source[0]) if source[0] else 0.0
            )
            source[:2] = source[0] - disposed_quantity, source[1] - cost_basis
            if swap.received_currency == "BRL":
                source[2] += swap.received_amount - cost_basis
        if swap.received_currency != "BRL":
            target = positions[swap.user_id, swap.received_currency]
            target[:2] = (
                target[0] + Decimal(f"{swap.received_amount:.8f}"),
                target[1] + cost_basis,
            )
    return positions


def assert_matches_reference(swaps_df):
    assert collect_sorted(compute_carryover_basis(swaps_df)) == [
        (
            *key,
            float(quantity),
            pytest.approx(cost, abs=1e-7),
            pytest.approx(gain, abs=1e-7),
        )
        for key, (quantity, cost, gain) in sorted(
            reference_carried_costs(swaps_df.collect()).items()
        )
    ]


@pytest.mark.parametrize(
    ("data", "max_rows"), [("odd", 10_000), ("odd", 9), ("sample", 100)]
)
def test_carryover_basis_matches_reference(request, configure, data, max_rows):
    configure(MAX_GROUP_ROWS_SETTING, max_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    assert_matches_reference(request.getfixturevalue(data).crypto_swaps)


@pytest.mark.parametrize("max_rows", [10_000, 1])
def test_closed_position_has_exactly_zero_cost_basis(spark, configure, max_rows):
    configure(MAX_GROUP_ROWS_SETTING, max_rows)
    swaps_df = make_swaps_df(
        spark,
        ("2024-01-01", 0.1, "BRL", 0.1, "BTC"),
        ("2024-01-02", 0.7, "BRL", 0.2, "BTC"),
        ("2024-01-03", 0.1, "BTC", 3, "ETH"),
        ("2024-01-03", 0.2, "BTC", 4, "ETH"),
        ("2024-01-04", 9, "ETH", 1.8, "BRL"),
    )
    assert collect_sorted(compute_carryover_basis(swaps_df)) == [
        (1, "BTC", 0, 0, 0),
        (1, "ETH", 0, 0, pytest.approx(1)),
    ]


def test_high_volume_wallet_matches_reference(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 500)
    rng = Random(7)
    coins = ["BRL", "BTC", "ETH", "SOL"]

    def make_leg():
        return rng.randrange(1, 10**6) / 10**4, rng.choice(coins)

    days = [f"2024-0{month}-1{day}" for month in (1, 3) for day in range(5)]
    swaps_df = make_swaps_df(
        spark, *((rng.choice(days), *make_leg(), *make_leg()) for _ in range(4000))
    )
    assert_matches_reference(swaps_df)


@pytest.mark.parametrize(("n_swaps", "days_apart"), [(600, 0), (6000, 0), (6000, 3)])
def test_group_size_is_bounded_as_wallet_grows(
    spark, configure, monkeypatch, n_swaps, days_apart
):
    configure(MAX_GROUP_ROWS_SETTING, 200)
    rng = Random(8)
    coins = ["BRL", "BTC", "ETH", "SOL"]
    captured_groups = []
    original_by_row_count = OrderedGroups.by_row_count
    original_reduce = transfers._reduce_in_order

    def spy_by_row_count(*args, **kwargs):
        captured_groups.append(original_by_row_count(*args, **kwargs))
        return captured_groups[-1]

    def spy_reduce(groups, *args):
        captured_groups.append(groups)
        return original_reduce(groups, *args)

    def make_leg():
        return rng.randrange(1, 10**6) / 10**4, rng.choice(coins)

    monkeypatch.setattr(OrderedGroups, "by_row_count", spy_by_row_count)
    monkeypatch.setattr(transfers, "_reduce_in_order", spy_reduce)
    days = (date(1980, 1, 1) + timedelta(n * days_apart) for n in range(n_swaps))
    swaps_df = make_swaps_df(
        spark, *((str(day), *make_leg(), *make_leg()) for day in days)
    )
    assert_matches_reference(swaps_df)
    prices_df = quotations(
        spark, *(("1980-01-01", coin, "USDT", ord(coin[0])) for coin in coins)
    )
    segmented_costs = collect_sorted(compute_average_costs(swaps_df, prices_df))
    group_size_dfs = (
        groups.rows.groupBy(*groups.parts).count() for groups in captured_groups
    )
    assert max(df.agg(F.max("count")).first()[0] or 0 for df in group_size_dfs) == 200

    configure(MAX_GROUP_ROWS_SETTING, 10**6)
    assert segmented_costs == approx_rows(
        *collect_sorted(compute_average_costs(swaps_df, prices_df))
    )
