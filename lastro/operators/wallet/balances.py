"""Coin balances: amounts received minus amounts and fees paid, summed exactly at 8 decimals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from lastro.functions.amounts import exact_sum, negate_amount
from lastro.functions.periods import Period
from lastro.markets import BRL
from lastro.operators.exchanges.events import select_swaps_by_priority
from lastro.schemas import EVENT_KEY, SWAP_COLUMNS

HOLDING_KEY = ("user_id", "coin")

RECEIVED = "received"
PAID = "paid"
FEE = "swap_fees"

_UNKNOWN_EXCHANGE = "unknown"


def filter_swaps_as_of(swaps: DataFrame, as_of: date) -> DataFrame:
    """Return swaps dated on or before `as_of`, excluding those with a null date."""
    return swaps.filter(col("swap_date") <= as_of)


def explode_swap_movements(swaps: DataFrame, *extra_movements: Column) -> DataFrame:
    """Explode each swap into one row per movement, with its `coin`, `role` and signed `change`."""
    movements = array(
        _movement_struct(RECEIVED, "received_currency", "received_amount"),
        _movement_struct(PAID, "paid_currency", "-paid_amount"),
        _movement_struct(FEE, "paid_taxes_currency", "-paid_taxes_amount"),
        *extra_movements,
    )
    return swaps.select("*", inline(movements)).filter("coin IS NOT NULL")


def get_recorded_movements(
    summaries: DataFrame, stored_swaps: DataFrame | None = None
) -> DataFrame:
    """Return the movements recorded in the swap, earning and deposit tables after loading events.

    Each row in `stored_swaps` is included unless a new swap with the same event key replaces it.
    """
    records = select_swaps_by_priority(summaries, keep=["reward", "deposit"])
    if stored_swaps is not None:
        swap_struct = struct(*(name for name in SWAP_COLUMNS if name not in EVENT_KEY))
        joined = records.join(
            stored_swaps.select(*EVENT_KEY, swap_struct.alias("stored")),
            list(EVENT_KEY),
            "full",
        )
        swap = when(col("candidates") > 0, swap_struct).otherwise(col("stored"))
        records = joined.withColumn("swap", swap).select(
            "user_id", "swap.*", "reward", "deposit"
        )
    earned = _movement_struct("earned", "reward.coin", "reward.amount")
    deposited = _movement_struct(
        "deposited", f"IF(deposit IS NULL, NULL, '{BRL}')", "deposit"
    )
    return explode_swap_movements(records, earned, deposited).select(
        *HOLDING_KEY, "role", "change"
    )


def _movement_struct(role: str, coin_expr: str, change_expr: str) -> Column:
    return expr(
        f"struct('{role}' AS role, {coin_expr} AS coin, {change_expr} AS change)"
    )


def get_coin_movements(swaps: DataFrame) -> DataFrame:
    """Return swap movements in all currencies except BRL."""
    return explode_swap_movements(swaps).filter(col("coin") != BRL)


def sum_changes_where(condition: Column) -> Column:
    """Return an aggregate expression for the exact sum of `change` where `condition` holds."""
    return exact_sum(when(condition, col("change")))


def get_held_coins(swaps: DataFrame, as_of: date) -> DataFrame:
    """Return each user's coins with a positive `quantity`, including the airdropped quantity."""
    has_no_payment = (col("paid_amount") == 0) & col("paid_currency").isNull()
    is_airdrop = (col("role") == RECEIVED) & has_no_payment
    per_coin = get_coin_movements(filter_swaps_as_of(swaps, as_of)).groupBy(
        *HOLDING_KEY
    )
    balances = per_coin.agg(
        exact_sum("change").alias("quantity"),
        sum_changes_where(is_airdrop).alias("airdrop_quantity"),
    )
    return balances.filter(col("quantity") > 0)


def compute_balance_breakdown(
    recorded_movements: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Compute each user's balance per currency, broken down by inflow and outflow type.

    Withdrawals go to the user's own wallet, so only their fees are added to `recorded_movements`.
    """
    fees = withdrawals.select(
        "user_id", "currency_tax", lit("withdrawal_fees"), -col("tax")
    )
    movements = recorded_movements.union(fees).withColumnRenamed("coin", "currency")
    role = col("role")
    aggregates = {
        **{
            name: sum_changes_where(role == name)
            for name in (RECEIVED, "earned", "deposited")
        },
        **{
            name: negate_amount(sum_changes_where(role == name))
            for name in (PAID, FEE, "withdrawal_fees")
        },
        "balance": exact_sum("change"),
    }
    agg_exprs = (amount.alias(name) for name, amount in aggregates.items())
    return movements.groupBy("user_id", "currency").agg(*agg_exprs)


def compute_holdings_by_exchange(swaps: DataFrame, period: Period) -> DataFrame:
    """Compute a period's opening and closing balances, acquisitions and disposals per exchange."""
    is_before_period = col("swap_date") < period.first_day
    is_receipt = col("role") == RECEIVED
    is_brl_purchase = ~is_before_period & is_receipt & (col("paid_currency") == BRL)
    aggregates = {
        "quantity_old": sum_changes_where(is_before_period),
        "acquired": sum_changes_where(~is_before_period & is_receipt),
        "disposed": negate_amount(sum_changes_where(~is_before_period & ~is_receipt)),
        "quantity_current": exact_sum("change"),
        "brl_paid": exact_sum(when(is_brl_purchase, col("paid_amount"))),
    }
    exchange = coalesce("exchange_name", lit(_UNKNOWN_EXCHANGE)).alias("exchange_name")
    return (
        get_coin_movements(filter_swaps_as_of(swaps, period.last_day))
        .groupBy("user_id", exchange, "coin")
        .agg(*(amount.alias(name) for name, amount in aggregates.items()))
        .filter("quantity_old != 0 OR acquired != 0 OR disposed != 0")
    )
