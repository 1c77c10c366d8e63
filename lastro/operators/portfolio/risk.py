"""Value at risk (VaR) by historical simulation: apply past returns to current holdings."""

from __future__ import annotations

import math
from datetime import date
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    datediff,
    lag,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    xxhash64,
)

from lastro.markets import CRYPTO, STOCKS, USD, USDT
from lastro.operators import kernels
from lastro.operators.keyed import lookup, union_all
from lastro.operators.portfolio.value import valued_positions
from lastro.operators.quotes import prices
from lastro.operators.sizing import estimate_task_count
from lastro.operators.timeline import fill_forward
from lastro.operators.wallet.valuation import compute_coin_values
from lastro.session import checkpointed

# Approximate limit on the daily loss values (8 bytes each) held by the task for one block of users.
MAX_BLOCK_LOSSES = 16_000_000

_ASSET_KEY = ("asset_class", "asset")


def compute_value_at_risk(
    trades: DataFrame,
    swaps: DataFrame,
    quotations: DataFrame,
    as_of: date,
    horizon_days: int = 30,
    tail_denominator: int = 20,
) -> DataFrame:
    """Compute the combined VaR of each user's priced stock and crypto holdings over the horizon.

    A scenario is a past day on which at least one holding had a price `horizon_days` earlier. The
    tail is the worst 1 / `tail_denominator` of scenarios, rounded up. `value_at_risk` is its
    minimum loss and `expected_shortfall` is its mean. Gains are negative losses.

    Users are hash-partitioned into blocks. Each asset's loss history is shuffled as one array, once
    per block that holds it. A user's daily losses are summed within one task and never shuffled.
    """
    holdings = checkpointed(_compute_holding_values(trades, swaps, quotations, as_of))
    num_price_partitions, num_blocks = _estimate_task_counts(
        holdings, quotations, as_of
    )
    block_id = pmod(xxhash64("user_id"), lit(num_blocks)).cast("int").alias("block")
    holders_by_block = holdings.groupBy(*_ASSET_KEY, block_id).agg(
        collect_list(struct("user_id", "value_brl")).alias("holders")
    )
    losses = (
        holders_by_block.join(
            _compute_horizon_losses(
                quotations, as_of, horizon_days, num_price_partitions
            ),
            list(_ASSET_KEY),
        )
        .repartitionById(num_blocks, "block")
        .select("falls", "holders.user_id", "holders.value_brl")
        .mapInArrow(kernels.weighted_sums, "owner BIGINT, sums ARRAY<DOUBLE>")
        .toDF("user_id", "losses")
    )

    num_scenarios = size("losses").cast("long")
    tail_size = ceil(num_scenarios / tail_denominator).cast("int")
    tail_losses = losses.select(
        "user_id",
        num_scenarios.alias("scenarios"),
        F.slice(sort_array("losses", asc=False), 1, tail_size).alias("tail"),
    )
    risk_metrics = tail_losses.select(
        "user_id",
        "scenarios",
        array_min("tail").alias("value_at_risk"),
        (aggregate("tail", lit(0.0), add) / size("tail")).alias("expected_shortfall"),
        array_max("tail").alias("worst_loss"),
    )
    portfolio_values = holdings.groupBy("user_id").agg(
        F.sum("value_brl").alias("value_brl")
    )
    return portfolio_values.join(risk_metrics, "user_id")


def _compute_holding_values(
    trades: DataFrame, swaps: DataFrame, quotations: DataFrame, as_of: date
) -> DataFrame:
    value_brl = col("value_usd") * prices.latest_dollar_rate(quotations, as_of)
    positions = valued_positions(trades, quotations, as_of)
    holding_dfs = [
        positions.select("user_id", lit(STOCKS), "ticker", "market_value"),
        compute_coin_values(swaps, quotations, as_of).select(
            "user_id", lit(CRYPTO), "coin", value_brl
        ),
    ]
    return union_all(
        df.toDF("user_id", *_ASSET_KEY, "value_brl") for df in holding_dfs
    ).dropna()


def _estimate_task_counts(
    holdings: DataFrame, quotations: DataFrame, as_of: date
) -> tuple[int, int]:
    """Estimate the number of partitions for daily prices and of blocks for user losses."""
    history_days = (datediff(lit(as_of), F.min("quote_date")) + 1).alias("days")
    per_asset = (
        prices.get_market_prices(quotations, as_of).groupBy("asset").agg(history_days)
    )
    per_holding = lookup(holdings.replace(USDT, USD, "asset"), per_asset, ["asset"])
    per_user = per_holding.groupBy("user_id").agg(F.max("days").alias("losses"))
    totals = (
        union_all([per_asset, per_user]).agg(F.sum("days"), F.sum("losses")).first()
    )
    spark, (num_prices, num_losses) = holdings.sparkSession, (
        total or 0 for total in totals
    )
    num_blocks = max(
        math.ceil(num_losses / MAX_BLOCK_LOSSES), spark.sparkContext.defaultParallelism
    )
    return estimate_task_count(spark, num_prices), num_blocks


def _compute_horizon_losses(
    quotations: DataFrame, as_of: date, horizon_days: int, num_partitions: int
) -> DataFrame:
    """Collect each asset's relative BRL losses over the horizon, one per day back from `as_of`."""
    lagged_price = lag("price", horizon_days).over(
        Window.partitionBy(*_ASSET_KEY).orderBy("day")
    )
    daily_prices = _get_daily_prices(quotations, as_of).repartition(
        num_partitions, *_ASSET_KEY
    )
    losses = daily_prices.withColumn(
        "fall", 1 - try_divide("price", lagged_price)
    ).filter("fall IS NOT NULL")
    newest_first = sort_array(collect_list(struct("day", "fall")), asc=False)
    return losses.groupBy(*_ASSET_KEY).agg(newest_first["fall"].alias("falls"))


def _get_daily_prices(quotations: DataFrame, as_of: date) -> DataFrame:
    """Return each asset's BRL `price` per epoch `day`, forward-filled from its first price."""

    def forward_fill_daily(quotes: DataFrame, key: str) -> DataFrame:
        daily_quotes = quotes.select(
            key, unix_date("quote_date").alias("day"), "quote_value"
        )
        return fill_forward(daily_quotes, [key], "day", unix_date(lit(as_of)))

    usd_rates = forward_fill_daily(prices.get_dollar_rates(quotations, as_of), "asset")
    usd_rates = usd_rates.select("day", col("quote_value").alias("dollar"))
    share_prices = forward_fill_daily(
        prices.get_share_prices(quotations, as_of), "ticker"
    )
    coin_prices = forward_fill_daily(
        prices.get_coin_prices(quotations, as_of).filter(col("coin") != USDT), "coin"
    )
    # USD rates have only one row per day, so they are safe to broadcast.
    coin_prices = coin_prices.join(broadcast(usd_rates), "day")
    price_dfs = [
        share_prices.select(lit(STOCKS), "ticker", "day", "quote_value"),
        coin_prices.select(
            lit(CRYPTO), "coin", "day", col("quote_value") * col("dollar")
        ),
        usd_rates.select(lit(CRYPTO), lit(USDT), "day", "dollar"),
    ]
    return union_all(df.toDF(*_ASSET_KEY, "day", "price") for df in price_dfs)
