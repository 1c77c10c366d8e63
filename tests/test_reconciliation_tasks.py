"""Tests that each ledger reconciliation task aggregates a bounded number of holdings."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from lastro.operators.exchanges import entries
from lastro.operators.ordered import MAX_GROUP_ROWS_SETTING
from lastro.plans.catalog import PLANS
from tests.builders import collect_sorted
from tests.comparison import get_physical_plan


@pytest.mark.parametrize("busy_seconds", [10, 100])
def test_partition_count_scales_with_holding_count(books, configure, busy_seconds):
    configure(MAX_GROUP_ROWS_SETTING, 50)
    coins = [f"C{n:03d}" for n in range(600)]
    changes = {entries.STAKING_REWARD: 1.1, entries.WITHDRAW: -0.3, "Cashback": 0.1}
    uniform_legs = [
        (second, entries.AIRDROP, coin, 2) for second, coin in enumerate(coins)
    ]
    hot_key_legs = [
        (second, operation, "SOL", change)
        for second in range(busy_seconds)
        for operation, change in changes.items()
    ]
    books.fill(legs=uniform_legs + hot_key_legs)
    totals_df = PLANS["ledger_reconciliation"](books.spark, str(books.folder))

    hot_key_totals = (tenths * busy_seconds / 10 for tenths in (9, 11, -3, 1))
    assert collect_sorted(totals_df) == [
        *((1, coin, 2, 2, 0, 0) for coin in coins),
        (1, "SOL", *hot_key_totals),
    ]
    assert max(
        collect_sorted(totals_df.groupBy(spark_partition_id()).count(), "count")
    ) < (75,)

    # Expect no map-side aggregation on input splits, and a second shuffle only for a large holding.
    aggregation_plan = get_physical_plan(totals_df).partition("Union")[0]
    assert "Aggregate" not in aggregation_plan[aggregation_plan.rindex("Exchange") :]
    assert aggregation_plan.count("Exchange") == (2 if len(hot_key_legs) > 50 else 1)
