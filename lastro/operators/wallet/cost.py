"""Coin cost basis: average cost at swap-date market prices, or carryover basis in BRL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    max_by,
    split,
    struct,
    trunc,
    try_divide,
    when,
)

from lastro.functions.amounts import FixedPointAmount, zero_if_null, total
from lastro.markets import BRL, USDT
from lastro.operators.average_cost import with_average_cost
from lastro.operators.keyed import lookup, union_all
from lastro.operators.ordered import OrderedGroups
from lastro.operators.quotes.prices import get_coin_prices, get_dollar_rates
from lastro.operators.running import with_floored_holding
from lastro.operators.timeline import lookup_as_of
from lastro.operators.transfers import compute_closing_values
from lastro.operators.wallet.balances import HOLDING_KEY

_SWAP_ORDER = ("swap_date", "event_id")
_LEG_ORDER = (*_SWAP_ORDER, "is_receipt")
_SIDES = ("paid", "received")


def compute_average_costs(swaps: DataFrame, quotations: DataFrame) -> DataFrame:
    """Compute each user's final `quantity` and average USD cost per coin, ignoring fees.

    Each swap is treated as a sale of the paid coin and a purchase of the received coin at the
    swap's USD value. Swaps without a date or a USD value are skipped.
    """
    valued_swaps = _with_dollar_value(swaps.dropna(subset=["swap_date"]), quotations)
    legs = _explode_coin_legs(valued_swaps.dropna(subset=["worth"]))
    rounded_units = FixedPointAmount.of("units").value.alias("rounded_units")
    legs = legs.select(*HOLDING_KEY, *_LEG_ORDER, "units", rounded_units, "worth")
    average_costs = with_average_cost(
        OrderedGroups.by_row_count(
            legs, HOLDING_KEY, _LEG_ORDER, sized_by=_explode_coin_legs(swaps)
        ),
        units=col("rounded_units"),
        is_purchase=col("is_receipt") & (col("units") > 0),
        cost=col("worth"),
        fee=lit(0.0),
        last_only=True,
    )
    column_renames = {"current_quantity": "quantity", "avg_price": "mean_price_usd"}
    return average_costs.select(*HOLDING_KEY, *column_renames).withColumnsRenamed(
        column_renames
    )


def compute_carryover_basis(
    swaps: DataFrame, owner_keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Compute each coin's `quantity`, cost basis in BRL and realized gain in BRL.

    Spending a fraction of a holding carries the same fraction of its cost basis over to the coin
    received, so the original BRL cost propagates through chains of swaps without market prices.
    Disposals are capped at the quantity held. Fees are ignored, as are swaps with a null date or
    a negative amount.
    """
    holding_keys = [*owner_keys, "coin"]
    legs, cost_accounts = _propagate_cost_basis(
        swaps, owner_keys, sold_under=col("coin")
    )
    per_coin = legs.groupBy(*holding_keys).agg(
        max_by("held_after", "movement_no").alias("quantity"),
        total(when(_is_sale(), col("received_amount"))).alias("proceeds"),
    )
    kind = col("kind")
    costs = cost_accounts.groupBy(*owner_keys, col("label").alias("coin")).agg(
        total(when(kind == "held", col("value"))).alias("cost_brl"),
        total(when(kind == "sold", col("value"))).alias("cost_of_sales"),
    )
    realized_gain = (col("proceeds") - col("cost_of_sales")).alias("realized_brl")
    return per_coin.join(costs, holding_keys).select(
        *holding_keys, "quantity", "cost_brl", realized_gain
    )


def compute_monthly_coin_gains(swaps: DataFrame) -> DataFrame:
    """Count coin-to-BRL `sales` and compute their realized `gain` per user and `month_start`."""
    month = trunc("swap_date", "month")
    legs, cost_accounts = _propagate_cost_basis(
        swaps, ["user_id"], sold_under=month.cast("string")
    )
    per_month = legs.filter(_is_sale()).groupBy("user_id", month.alias("month_start"))
    sales = per_month.agg(
        count("*").alias("sales"), F.sum("received_amount").alias("proceeds")
    )
    costs = cost_accounts.filter("kind = 'sold'").withColumn(
        "month_start", col("label").try_cast("date")
    )
    return sales.join(costs, ["user_id", "month_start"]).selectExpr(
        "user_id", "month_start", "sales", "proceeds - value AS gain"
    )


def _propagate_cost_basis(
    swaps: DataFrame, owner_keys: Sequence[str], sold_under: Column
) -> tuple[DataFrame, DataFrame]:
    """Return valid swap legs with running holdings, and each cost account's closing BRL `value`.

    An account's `kind` is either 'held', labelled by coin, or 'sold', labelled by `sold_under`.
    """
    valid_swaps = swaps.filter(
        "swap_date IS NOT NULL AND paid_amount >= 0 AND received_amount >= 0"
    )
    leg_groups = OrderedGroups.by_row_count(
        _explode_coin_legs(valid_swaps), [*owner_keys, "coin"], _LEG_ORDER
    )
    legs = with_floored_holding(leg_groups, FixedPointAmount.of("units")).rows
    transfers = _build_cost_transfers(legs, owner_keys, sold_under)
    cost_accounts = compute_closing_values(
        OrderedGroups.by_row_count(transfers, owner_keys, _SWAP_ORDER, valid_swaps)
    )
    name_parts = split("pot", ":", 2)
    return legs, cost_accounts.select(
        *owner_keys, name_parts[0].alias("kind"), name_parts[1].alias("label"), "value"
    )


def _is_sale() -> Column:
    return ~col("is_receipt") & (col("received_currency") == BRL)


def _explode_coin_legs(swaps: DataFrame) -> DataFrame:
    """Explode each swap into its non-BRL paid and received legs, with `coin` and signed `units`."""

    def build_leg(is_receipt: bool, coin_column: str, units: Column) -> Column:
        receipt_flag = lit(is_receipt).alias("is_receipt")
        return struct(
            receipt_flag, col(coin_column).alias("coin"), units.alias("units")
        )

    legs = array(
        build_leg(False, "paid_currency", -col("paid_amount")),
        build_leg(True, "received_currency", col("received_amount")),
    )
    return swaps.select("*", inline(legs)).filter(col("coin") != BRL)


def _with_dollar_value(swaps: DataFrame, quotations: DataFrame) -> DataFrame:
    """Add `worth`: the paid leg's USD value on the swap date, falling back to the received leg."""
    brl_prices = get_dollar_rates(quotations).select(
        lit(BRL).alias("coin"),
        "quote_date",
        (1 / col("quote_value")).alias("quote_value"),
    )
    prices = union_all(
        [get_coin_prices(quotations).filter(col("coin") != BRL), brl_prices]
    )
    currencies = array(*(f"{side}_currency" for side in _SIDES))
    lookup_keys = swaps.select(explode(currencies).alias("coin"), "swap_date")
    swap_date_prices = lookup_as_of(
        lookup_keys, prices, ["coin"], "swap_date", "quote_date"
    )

    candidate_values = [when(col("paid_amount") == 0, 0.0)]
    for side in _SIDES:
        currency_column = f"{side}_currency"
        price_column = f"{side}_price"
        side_prices = swap_date_prices.select("coin", "swap_date", "quote_value")
        swaps = lookup(
            swaps,
            side_prices.toDF(currency_column, "swap_date", price_column),
            [currency_column, "swap_date"],
        )
        price_usd = when(col(currency_column) == USDT, 1.0).otherwise(col(price_column))
        candidate_values.append(col(f"{side}_amount") * price_usd)
    return swaps.withColumn("worth", coalesce(*candidate_values))


def _build_cost_transfers(
    legs: DataFrame, owner_keys: Sequence[str], sold_under: Column
) -> DataFrame:
    """Build one cost transfer per swap, between accounts named `held:<coin>` and `sold:<label>`."""
    paid_currency = col("paid_currency")
    is_payment = ~col("is_receipt")
    paid_ratio = try_divide(FixedPointAmount.of("paid_amount").value, "held_before")
    fraction = when(col("held_after") > 0, paid_ratio).when(col("held_before") > 0, 1.0)
    target = when(col("received_currency") == BRL, concat(lit("sold:"), sold_under))
    return legs.filter(
        is_payment | paid_currency.isNull() | (paid_currency == BRL)
    ).select(
        *owner_keys,
        *_SWAP_ORDER,
        concat(lit("held:"), "coin").alias("source"),
        target.otherwise(concat(lit("held:"), "received_currency")).alias("target"),
        zero_if_null(when(is_payment, fraction)).alias("fraction"),
        zero_if_null(when(paid_currency == BRL, col("paid_amount"))).alias("deposit"),
    )
