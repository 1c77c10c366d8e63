"""Queries on the quotations table, which has at most one row per series and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, when

from lastro.functions.periods import month_number
from lastro.markets import BRL, INTERBANK_RATE, PERCENT, USD, USDT
from lastro.operators.timeline import fill_forward
from lastro.schemas import QUOTE_KEY


def get_usable_quotes(quotations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return positive quotes, through `as_of` if given. Providers send 0 for a missing price."""
    usable = quotations.filter(col("quote_value") > 0).select(*QUOTE_KEY, "quote_value")
    return usable.filter(col("quote_date") <= as_of) if as_of else usable


def get_market_prices(quotations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return usable quotes, excluding interest rates."""
    return get_usable_quotes(quotations, as_of).filter(col("currency") != PERCENT)


def get_share_prices(quotations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return usable BRL quotes keyed by `ticker`."""
    return _get_quotes_in_currency(BRL, quotations, as_of).withColumnRenamed(
        "asset", "ticker"
    )


def get_coin_prices(quotations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return usable USDT quotes keyed by `coin`."""
    return _get_quotes_in_currency(USDT, quotations, as_of).withColumnRenamed(
        "asset", "coin"
    )


def is_series(asset: str, currency: str) -> Column:
    return (col("asset") == asset) & (col("currency") == currency)


def dollar_price(quote: Column | str = "quote_value") -> Column:
    """Return a `coin`'s USD price from its USDT quote. USDT itself is priced at 1."""
    return coalesce(when(col("coin") == USDT, 1.0), quote)


def get_dollar_rates(quotations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return usable USD/BRL exchange rates."""
    return get_usable_quotes(quotations, as_of).filter(is_series(USD, BRL))


def latest_dollar_rate(quotations: DataFrame, as_of: date) -> Column:
    """Return the latest USD/BRL rate through `as_of` as a scalar subquery, null if none exists."""
    return get_dollar_rates(quotations, as_of).agg(latest_value()).scalar()


def get_interbank_factors(quotations: DataFrame, as_of: date) -> DataFrame:
    """Return the monthly growth `factor` for each interbank rate through `as_of`."""
    rates = quotations.filter(
        is_series(INTERBANK_RATE, PERCENT) & (col("quote_date") <= as_of)
    )
    return rates.select("asset", "quote_date", growth_factor().alias("factor")).dropna()


def growth_factor() -> Column:
    """Convert a percentage interest rate to a growth factor."""
    return 1 + col("quote_value") / 100


def latest_value() -> Column:
    """Return an aggregate expression for the latest `quote_value` in a series."""
    return max_by("quote_value", "quote_date").alias("quote_value")


def get_latest_prices(prices: DataFrame, key: str) -> DataFrame:
    """Return the latest `quote_value` for each ticker or coin."""
    return prices.groupBy(key).agg(latest_value())


def get_monthly_closes(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last `quote_value` per series and `month` number, for months with a quote."""
    return prices.groupBy(*keys, month_number("quote_date").alias("month")).agg(
        latest_value()
    )


def get_month_end_prices(
    prices: DataFrame, keys: Sequence[str], as_of: date
) -> DataFrame:
    """Return monthly closes of prices up to `as_of`, forward-filling months without a quote."""
    return fill_forward(
        get_monthly_closes(prices, keys), keys, "month", month_number(as_of)
    )


def _get_quotes_in_currency(
    currency: str, quotations: DataFrame, as_of: date | None
) -> DataFrame:
    return (
        get_usable_quotes(quotations, as_of)
        .filter(col("currency") == currency)
        .drop("currency")
    )
