"""Ledger operator tests with one event per rule, numbered by the seconds in its timestamp."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, right, when

from lastro import schemas
from lastro.operators.exchanges import entries, events, routing
from lastro.operators.exchanges.entries import (
    AIRDROP,
    BUY,
    CONVERT,
    DEPOSIT,
    FEE,
    REVIEW_EXEMPT_OPERATIONS,
    REVENUE,
    SAVINGS_REWARDS,
    SOLD,
    SPEND,
    STAKING_REWARD,
    SUBSCRIPTION,
    WITHDRAW,
)
from tests.builders import event_id, make_df, make_ledger_rows, collect_sorted

EVENTS = {
    0: [(BUY, "BTC", 2), (SPEND, "BRL", -100), (FEE, "BTC", -0.25)],
    1: [(SOLD, "ETH", -4), (REVENUE, "USDT", 80), (FEE, "USDT", -0.5)],
    2: [(BUY, "SOL", 3), (SPEND, "USDT", -30)],
    3: [(BUY, "BTC", 1), (BUY, "BTC", "1.0"), (SPEND, "BRL", -50), (SPEND, "BRL", -50)],
    4: [(BUY, "BTC", 1), (BUY, "BTC", 2), (BUY, "BTC", 2), (SPEND, "BRL", -150)],
    5: [(BUY, "ETH", 1), (FEE, "ETH", -0.125)],
    6: [(FEE, "BTC", -0.5)],
    7: [(CONVERT, "USDT", -20), (CONVERT, "SOL", 2)],
    8: [(CONVERT, "ETH", 8), (CONVERT, "USDT", -40)],
    9: [(CONVERT, "USDT", -10), (CONVERT, "USDT", -10), (CONVERT, "SOL", 1)],
    10: [(STAKING_REWARD, "SOL", 0.5)],
    11: [(SAVINGS_REWARDS[0], "USDT", 0.25), (SAVINGS_REWARDS[1], "ETH", 0.125)],
    12: [(AIRDROP, "SOL", 1)],
    13: [(DEPOSIT, "BRL", 500)],
    14: [(DEPOSIT, "BTC", 1)],
    15: [(SUBSCRIPTION, "USDT", -10)],
    16: [(WITHDRAW, "BTC", -1)],
    17: [(operation, "SOL", 1) for operation in REVIEW_EXEMPT_OPERATIONS],
    18: [(DEPOSIT, "BRL", 200), ("Cashback", "USDT", 1)],
    19: [(BUY, "SOL", 1), (SPEND, "USDT", -10), (STAKING_REWARD, "SOL", 0.5, "Earn")],
    20: [(CONVERT, "SOL", 2), (CONVERT, "USDT", 20)],
    21: [(BUY, "SOL", 1, "Earn"), (REVENUE, "BTC", 2), (SOLD, "ETH", -3)],
    22: [
        (BUY, "SOL", 1),
        (SPEND, "USDT", -10),
        (AIRDROP, "ETH", 1),
        (AIRDROP, "BTC", 2),
    ],
}


@pytest.fixture(scope="module")
def valid(spark):
    legs = [(second, *leg) for second, event in EVENTS.items() for leg in event]
    return entries.get_valid_entries(
        make_df(spark, schemas.LEDGER_ENTRIES.ddl, make_ledger_rows(*legs))
    )


def collect_by_event(df, *columns):
    return collect_sorted(
        df.withColumn("n", right("event_id", lit(2)).cast("int")), "n", *columns
    )


def test_entries_to_swaps(valid):
    columns = [
        f"{side}_{field}"
        for side in ("received", "paid", "paid_taxes")
        for field in ("amount", "currency")
    ]
    assert collect_by_event(events.entries_to_swaps(valid), *columns) == [
        (0, 2, "BTC", 100, "BRL", 0.25, "BTC"),
        (1, 80, "USDT", 4, "ETH", 0.5, "USDT"),
        (2, 3, "SOL", 30, "USDT", 0, None),
        (3, 2, "BTC", 100, "BRL", 0, None),
        (7, 2, "SOL", 20, "USDT", 0, None),
        (8, 8, "ETH", 40, "USDT", 0, None),
        (12, 1, "SOL", 0, None, 0, None),
        (19, 1, "SOL", 10, "USDT", 0, None),
        (20, 2, "SOL", -20, "USDT", 0, None),
        (21, 2, "BTC", 3, "ETH", 0, None),
        (22, 2, "BTC", 0, None, 0, None),
    ]


def test_missing_fee_is_not_negative_zero(valid):
    assert "-0.0" not in {
        str(fee)
        for (fee,) in collect_sorted(
            events.entries_to_swaps(valid), "paid_taxes_amount"
        )
    }


def test_one_sided_swaps_are_flagged_incomplete(valid):
    incomplete_df = events.incomplete_swaps(events.summarize_events(valid))
    assert collect_by_event(incomplete_df, "account", "reason") == [
        (5, "Spot", "no_paid_side"),
        (21, "Earn", "no_paid_side"),
    ]


def test_entries_to_earnings_and_deposits(valid):
    assert collect_by_event(
        events.entries_to_earnings(valid), "currency", "source", "overwritten"
    ) == [
        (10, "SOL", "binance_staking", 0),
        (11, "ETH", "binance_simple_earn", 1),
        (19, "SOL", "binance_staking", 0),
    ]
    assert collect_by_event(events.entries_to_deposits(valid), "value_brl") == [
        (13, 500),
        (18, 200),
    ]


def test_routes_entries_to_buckets(valid):
    routed_df = valid.sparkSession.createDataFrame(
        routing.route_entries(valid).toArrow()
    )
    buckets = routing.split_buckets(routed_df)
    assert {
        name: {n for (n,) in collect_by_event(df)} for name, df in buckets.items()
    } == {
        "default_swaps": {0, 1, 2, 3, 5, 19, 21, 22},
        "converts": {7, 8, 20},
        "earn": {10, 11, 19},
        "airdrops": {12, 22},
        "brl_deposits": {13, 18},
        "earn_subscription": {15},
        "withdraws": {16},
        "manual_input_swaps": {4, 6},
        "manual_input_needed_converts": {9},
        "remaining_records": {14, 17},
    }
    assert collect_by_event(routed_df.filter("bucket IS NULL"), "operation") == [
        (18, "Cashback")
    ]


def test_review_queue_deduplicates_swap_legs_and_excludes_inspected_events(
    spark, valid
):
    inspected_keys = [(1, event_id(6)), (1, event_id(6)), (2, event_id(4))]
    queue_df = routing.review_queue(
        routing.review_cases(valid),
        make_df(spark, schemas.INSPECTED_KEYS.ddl, inspected_keys),
    )
    assert [n for (n,) in collect_by_event(queue_df)] == [4, 4, 4, 9, 9, 9, 14]


def test_coverage_checks_fail_on_unrouted_or_missing_event(valid):
    routed_df = routing.route_entries(valid)
    routing.verify_coverage(routed_df)
    routing.verify_line_count(valid.count(), routed_df, invalid=valid.limit(0))
    is_other_event = col("event_id") != event_id(14)
    with pytest.raises(routing.CoverageError, match=event_id(14)):
        routing.verify_coverage(
            routed_df.withColumn("bucket", when(is_other_event, col("bucket")))
        )
    with pytest.raises(routing.CoverageError, match="accounted for"):
        routing.verify_line_count(
            valid.count(), routed_df.filter(is_other_event), invalid=valid.limit(0)
        )


def test_deduplicate_overlapping_exports_is_idempotent(odd):
    valid_df = entries.get_valid_entries(odd.ledger_entries)
    first_pass_df = entries.deduplicate_overlapping_exports(valid_df)
    second_pass_df = entries.deduplicate_overlapping_exports(
        first_pass_df.drop("dropped_copies")
    )
    assert first_pass_df.count() < valid_df.count()
    assert collect_sorted(second_pass_df, "line_id", "dropped_copies") == [
        (line_id, 0) for (line_id,) in collect_sorted(first_pass_df, "line_id")
    ]
