"""Every kind of record as movements of assets, in one shape, with running balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, inline, lit, struct

from lastro.functions.amounts import FixedPointAmount
from lastro.markets import BRL
from lastro.operators.keyed import lookup, union_all
from lastro.operators.sizing import WorkloadEstimate
from lastro.operators.timeline import compute_running_totals

_ACCOUNT_KEY = ("user_id", "asset")


def build_movements(
    trades: DataFrame,
    incomes: DataFrame,
    swaps: DataFrame,
    earnings: DataFrame,
    deposits: DataFrame,
    withdraws: DataFrame,
) -> DataFrame:
    """One row for each `leg` of a record that moves a non-zero `amount`, at 8 decimals.

    Income is summed per ticker and day. A withdrawal goes to the user's own wallet, so only its
    fee is a movement.
    """
    cash = lit(BRL)
    paid_out = incomes.groupBy("user_id", "income_date", "ticker").agg(
        F.sum("amount").alias("sum")
    )
    sources = [
        _explode_legs(
            trades,
            ("trade", "trade_seq", "trade_date"),
            shares=(col("ticker"), "quantity"),
            cash=(cash, "-price * quantity"),
            fee=(cash, "-taxes"),
        ),
        _explode_legs(
            paid_out, ("income", "ticker", "income_date"), cash=(cash, "sum")
        ),
        _explode_legs(
            swaps,
            ("swap", "event_id", "swap_date"),
            received=(col("received_currency"), "received_amount"),
            paid=(col("paid_currency"), "-paid_amount"),
            fee=(col("paid_taxes_currency"), "-paid_taxes_amount"),
        ),
        _explode_legs(
            earnings,
            ("earning", "event_id", "earning_date"),
            received=(col("currency"), "earning_amount"),
        ),
        _explode_legs(
            deposits, ("deposit", "event_id", "deposit_date"), cash=(cash, "value_brl")
        ),
        _explode_legs(
            withdraws,
            ("withdrawal", "event_id", "withdraw_date"),
            fee=(col("currency_tax"), "-tax"),
        ),
    ]
    rounded = union_all(sources).withColumn(
        "amount", FixedPointAmount.of("amount").value
    )
    return rounded.filter("asset IS NOT NULL AND amount != 0")


def with_day_end_balances(moved: DataFrame) -> DataFrame:
    """Add the user's exact balance in the asset after that day. Undated movements come first.

    Movements are shuffled once, into a window over their account. A job that runs now finds the
    accounts that are too large for a task. Those are summed per day, and the sums joined back.
    """
    tasks, large = WorkloadEstimate.of(
        moved, _ACCOUNT_KEY, ["user_id", "record_id", "entry_date", "leg"]
    )
    if large is None:
        return _with_window_balance(moved, tasks)
    few, many = (
        lookup(moved, broadcast(large), _ACCOUNT_KEY, how) for how in ("anti", "semi")
    )
    days = compute_running_totals(
        many,
        _ACCOUNT_KEY,
        "entry_date",
        FixedPointAmount.of("amount"),
        "day_end_balance",
    )
    return _with_window_balance(few, tasks).unionByName(
        lookup(many, days, [*_ACCOUNT_KEY, "entry_date"])
    )


def _with_window_balance(moved: DataFrame, tasks: int) -> DataFrame:
    whole, ticks, decimals = FixedPointAmount.of("amount")
    through_day = Window.partitionBy(*_ACCOUNT_KEY).orderBy("entry_date")
    balance = FixedPointAmount(
        F.sum(whole).over(through_day), F.sum(ticks).over(through_day), decimals
    )
    return moved.repartition(tasks, *_ACCOUNT_KEY).withColumn(
        "day_end_balance", balance.value
    )


def _explode_legs(
    records: DataFrame, known_by: tuple[str, str, str], **legs: tuple[Column, str]
) -> DataFrame:
    """`known_by` is the source's name and its id and date columns; a leg is (asset, amount SQL)."""
    source, record_id, day = known_by
    each = (
        struct(
            lit(leg).alias("leg"), asset.alias("asset"), expr(amount).alias("amount")
        )
        for leg, (asset, amount) in legs.items()
    )
    return records.select(
        "user_id",
        lit(source).alias("source"),
        col(record_id).cast("string").alias("record_id"),
        col(day).alias("entry_date"),
        inline(array(*each)),
    )
