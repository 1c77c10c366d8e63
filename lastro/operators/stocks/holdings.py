"""Share holdings and data quality checks for missing or incorrectly entered trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    datediff,
    lit,
    struct,
    when,
)

from lastro.functions.amounts import SHARE_DECIMALS, FixedPointAmount, exact_sum
from lastro.markets import SHARE_SYMBOL_SUFFIX
from lastro.operators.ordered import OrderedGroups
from lastro.operators.quotes.prices import get_share_prices
from lastro.operators.running import with_holding, with_unrounded_holding
from lastro.operators.stocks.cost_basis import TRADE_ORDER, build_position_histories
from lastro.operators.timeline import asof_join
from lastro.schemas import POSITION_KEY


def traded_shares() -> FixedPointAmount:
    return FixedPointAmount.of("quantity", SHARE_DECIMALS)


def net_quantity() -> Column:
    """Return an aggregate expression for the exact sum of trade quantities."""
    return exact_sum("quantity", SHARE_DECIMALS).alias("quantity")


def cash_paid() -> Column:
    """Return a trade's cash outflow including fees, which is negative for a sale."""
    return col("price") * col("quantity") + col("taxes")


def get_open_holdings(trades: DataFrame) -> DataFrame:
    """Return positions with a positive net `quantity`."""
    return trades.groupBy(*POSITION_KEY).agg(net_quantity()).filter(col("quantity") > 0)


def get_held_tickers(trades: DataFrame) -> DataFrame:
    """Return each held ticker with its price symbol, holder count and total quantity."""
    per_ticker = get_open_holdings(trades).groupBy("ticker")
    return per_ticker.agg(
        concat("ticker", lit(SHARE_SYMBOL_SUFFIX)).alias("symbol"),
        count("*").alias("holders"),
        exact_sum("quantity", SHARE_DECIMALS).alias("total_quantity"),
    )


def compute_running_holdings(trades: DataFrame) -> DataFrame:
    """Compute the `current_quantity` after each trade, matching the cost basis calculation."""
    holdings = with_unrounded_holding(
        _build_quantity_histories(trades), col("quantity")
    ).rows
    current_quantity = col("held_after").alias("current_quantity")
    return holdings.select(
        "trade_seq", *POSITION_KEY, "trade_date", "quantity", current_quantity
    )


def find_oversold_periods(trades: DataFrame) -> DataFrame:
    """Return one row per run of consecutive trades that each leave the holding negative."""
    is_short = col("held_after") < 0
    was_short = col("held_before") < 0
    period_start = when(is_short & ~was_short, struct(*TRADE_ORDER))
    holdings = with_holding(_build_quantity_histories(trades), traded_shares())
    labelled = holdings.running_max(spell=period_start).rows
    oversold_periods = labelled.filter(is_short | was_short).groupBy(
        col("spell.trade_seq").alias("start_trade_seq"),
        *POSITION_KEY,
        col("spell.trade_date").alias("start_date"),
    )
    return oversold_periods.agg(
        F.min(when(~is_short, col("trade_date"))).alias("covered_date"),
        count_if(is_short).alias("trades"),
        F.min("held_after").alias("lowest_quantity"),
    )


def find_off_market_trades(
    trades: DataFrame,
    quotations: DataFrame,
    max_ratio: float = 2.0,
    max_age_days: int = 7,
) -> DataFrame:
    """Find trades priced above or below a recent quote by more than a factor of `max_ratio`."""
    with_quotes = asof_join(
        trades, get_share_prices(quotations), ["ticker"], "trade_date", "quote_date"
    )
    price = col("price")
    market_price = col("quote_value")
    is_recent = datediff("trade_date", "quote_date") <= max_age_days
    is_outlier = (price > market_price * max_ratio) | (price < market_price / max_ratio)
    return with_quotes.filter(is_recent & is_outlier).select(
        "trade_seq",
        *POSITION_KEY,
        "trade_date",
        "price",
        "quote_date",
        "quote_value",
        (price / market_price).alias("price_ratio"),
    )


def _build_quantity_histories(trades: DataFrame) -> OrderedGroups:
    return build_position_histories(
        trades.select(*POSITION_KEY, *TRADE_ORDER, "quantity")
    )
