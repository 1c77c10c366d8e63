"""Wallet and reward valuation. Unpriced coins are included in counts but contribute no value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
    year,
)

from lastro.functions.amounts import FixedPointAmount, exact_sum, negate_amount, total
from lastro.functions.periods import month_end, month_number
from lastro.markets import BRL, BTC, USD
from lastro.operators.exchanges import entries as ledger
from lastro.operators.keyed import lookup, union_all, with_group_totals
from lastro.operators.quotes import prices
from lastro.operators.quotes.prices import dollar_price
from lastro.operators.timeline import (
    asof_join,
    compute_holdings_per_period,
    generate_periods_since_first,
    lookup_as_of,
)
from lastro.operators.wallet import balances
from lastro.operators.wallet.balances import HOLDING_KEY, RECEIVED
from lastro.session import checkpointed


def compute_coin_values(
    swaps: DataFrame, quotations: DataFrame, as_of: date
) -> DataFrame:
    """Return each user's coin holdings with their latest `price_usd` and `value_usd`."""
    holdings = _with_latest_price(
        balances.get_held_coins(swaps, as_of), quotations, as_of
    )
    return holdings.withColumn("value_usd", col("quantity") * col("price_usd"))


def compute_coin_weights(
    swaps: DataFrame, quotations: DataFrame, as_of: date
) -> DataFrame:
    """Extend `compute_coin_values` with each coin's wallet weight, with and without airdrops."""
    purchased_quantity = greatest(col("quantity") - col("airdrop_quantity"), lit(0.0))
    value = col("value_usd")
    purchased_value = purchased_quantity * col("price_usd")
    coins = compute_coin_values(swaps, quotations, as_of)
    totals = with_group_totals(
        coins, ["user_id"], wallet=F.sum(value), bought=F.sum(purchased_value)
    )
    return totals.select(
        *coins.columns,
        try_divide(value, "wallet").alias("share"),
        try_divide(purchased_value, "bought").alias("share_without_airdrops"),
    )


def compute_peak_values(
    swaps: DataFrame, quotations: DataFrame, as_of: date
) -> DataFrame:
    """Compute each wallet's value at the latest prices and at each coin's all-time high."""
    per_coin = prices.get_coin_prices(quotations, as_of).groupBy("coin")
    price_stats = per_coin.agg(
        prices.latest_value(), F.max("quote_value").alias("highest")
    )
    coins = lookup(balances.get_held_coins(swaps, as_of), price_stats, ["coin"])
    return coins.groupBy("user_id").agg(
        count("*").alias("coins"),
        count_if(dollar_price().isNull()).alias("unpriced_coins"),
        total(col("quantity") * dollar_price()).alias("current_value_usd"),
        total(col("quantity") * dollar_price("highest")).alias("peak_value_usd"),
    )


def compute_wallet_profits(
    swaps: DataFrame, quotations: DataFrame, as_of: date
) -> DataFrame:
    """Compute each wallet's market value and its profit over the net BRL invested."""
    is_receipt = col("role") == RECEIVED
    movements = balances.explode_swap_movements(
        balances.filter_swaps_as_of(swaps, as_of)
    )
    per_currency = movements.groupBy(*HOLDING_KEY).agg(
        exact_sum("change").alias("quantity"),
        balances.sum_changes_where(is_receipt).alias("received"),
        negate_amount(balances.sum_changes_where(~is_receipt)).alias("spent"),
    )
    is_cash = col("coin") == BRL
    quantity = col("quantity")
    per_user = _with_latest_price(per_currency, quotations, as_of).groupBy("user_id")
    wallets = per_user.agg(
        total(when(is_cash, col("spent"))).alias("brl_spent"),
        total(when(is_cash, col("received"))).alias("brl_received"),
        total(when(~is_cash & (quantity > 0), quantity * col("price_usd"))).alias(
            "value_usd"
        ),
    )
    usd_brl_rate = prices.latest_dollar_rate(quotations, as_of)
    return (
        wallets.withColumn("value_brl", col("value_usd") * usd_brl_rate)
        .withColumn(
            "profit_brl", col("value_brl") + col("brl_received") - col("brl_spent")
        )
        .withColumn("profit_pct", try_divide(100 * col("profit_brl"), "brl_spent"))
    )


def compute_monthly_coin_holdings(swaps: DataFrame, as_of: date) -> DataFrame:
    """Compute the month-end `quantity` held per user, coin and `month` index."""
    movements = balances.get_coin_movements(balances.filter_swaps_as_of(swaps, as_of))
    movements_with_month = movements.withColumn("month", month_number("swap_date"))
    return compute_holdings_per_period(
        movements_with_month,
        HOLDING_KEY,
        "month",
        FixedPointAmount.of("change"),
        month_number(as_of),
    )


def compute_monthly_wallet_values(
    swaps: DataFrame, quotations: DataFrame, as_of: date
) -> DataFrame:
    """Compute each wallet's value in USD and BTC at every month end since the user's first swap."""
    month_end_prices = prices.get_month_end_prices(
        prices.get_coin_prices(quotations, as_of), ["coin"], as_of
    )
    coins = lookup(
        compute_monthly_coin_holdings(swaps, as_of), month_end_prices, ["coin", "month"]
    )
    swaps_with_month = balances.filter_swaps_as_of(swaps, as_of).withColumn(
        "month", month_number("swap_date")
    )
    month_spine = generate_periods_since_first(
        swaps_with_month, ["user_id"], "month", month_number(as_of)
    )
    per_month = union_all([coins, month_spine]).groupBy("user_id", "month")
    wallets = per_month.agg(
        count("coin").alias("coins"),
        (count("coin") - count(dollar_price())).alias("unpriced_coins"),
        total(col("quantity") * dollar_price()).alias("value_usd"),
    )
    # Safe to broadcast: there is only one row per month.
    btc_prices = broadcast(month_end_prices.filter(col("coin") == BTC).drop("coin"))
    return wallets.join(btc_prices, "month", "left").select(
        "user_id",
        month_end("month", as_of).alias("month_end"),
        "coins",
        "unpriced_coins",
        "value_usd",
        (col("value_usd") / col("quote_value")).alias("value_btc"),
    )


def compute_reward_values(entries: DataFrame, quotations: DataFrame) -> DataFrame:
    """Aggregate rewards per user, year and coin, valued in BRL as of the date each was received."""
    rewards = entries.filter(ledger.operation_is(*ledger.REWARD_OPERATIONS))
    rewards = checkpointed(rewards.select(*HOLDING_KEY, "event_date", "coin_change"))
    lookup_keys = rewards.select(lit(USD).alias("asset"), "event_date")
    rates = lookup_as_of(
        lookup_keys,
        prices.get_dollar_rates(quotations),
        ["asset"],
        "event_date",
        "quote_date",
    )
    # Safe to broadcast: there is only one row per day.
    usd_brl_rates = broadcast(
        rates.select("event_date", col("quote_value").alias("dollar"))
    )
    priced_rewards = asof_join(
        rewards,
        prices.get_coin_prices(quotations),
        ["coin"],
        "event_date",
        "quote_date",
    )

    price_brl = when(col("coin") == BRL, 1.0).otherwise(dollar_price() * col("dollar"))
    return (
        priced_rewards.join(usd_brl_rates, "event_date", "left")
        .groupBy("user_id", year("event_date").alias("tax_year"), "coin")
        .agg(
            count("*").alias("rewards"),
            count_if(price_brl.isNull()).alias("unpriced_rewards"),
            F.sum("coin_change").alias("quantity"),
            F.sum(col("coin_change") * price_brl).alias("value_brl"),
        )
    )


def _with_latest_price(
    coins: DataFrame, quotations: DataFrame, as_of: date
) -> DataFrame:
    latest_prices = prices.get_latest_prices(
        prices.get_coin_prices(quotations, as_of), "coin"
    )
    return lookup(coins, latest_prices, ["coin"]).select(
        *coins.columns, dollar_price().alias("price_usd")
    )
