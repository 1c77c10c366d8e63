"""Compute each user's net worth and allocation by asset class."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag, lit, try_divide, when

from lastro.functions.amounts import zero_if_null
from lastro.functions.money import mixed_money
from lastro.functions.parsing import month_of, present
from lastro.functions.periods import month_end, month_number
from lastro.markets import CRYPTO, STOCKS
from lastro.operators.keyed import (
    keep_last_per_key,
    lookup,
    union_all,
    with_group_totals,
)
from lastro.operators.portfolio.performance import monthly_holdings
from lastro.operators.portfolio.value import market_values
from lastro.operators.quotes.prices import (
    get_dollar_rates,
    latest_dollar_rate,
    get_month_end_prices,
    get_share_prices,
)
from lastro.operators.timeline import fill_forward
from lastro.operators.validation import ValidationResult, Field, validate
from lastro.operators.wallet.valuation import (
    compute_monthly_wallet_values,
    compute_coin_values,
)
from lastro.schemas import ALLOCATIONS
from lastro.session import checkpointed


def validate_allocation_sheet(sheet: DataFrame) -> ValidationResult:
    """Parse the last balance per user, month and asset class, rejecting rows missing any of these.

    Empty amounts become null. Unparseable amounts become 0 and are flagged in `amount_defaulted`.
    """
    month_field = Field("year_month", "month_text", month_of)
    valid, rejected = validate(
        sheet, [month_field, Field("macroallocation", "macroallocation")]
    )
    has_amount = present(col("amount_text")).isNotNull()
    amount = mixed_money(col("amount_text"))
    balances = valid.select(
        "line_id",
        *ALLOCATIONS.key,
        when(has_amount, zero_if_null(amount)).alias("amount"),
        (has_amount & amount.isNull()).alias("amount_defaulted"),
    )
    return ValidationResult(
        keep_last_per_key(balances, ALLOCATIONS.key, ["line_id"]), rejected
    )


def compute_monthly_weights(allocations: DataFrame) -> DataFrame:
    """Compute each asset class's weight per user and month, with its previously recorded weight."""
    rows = allocations.select("user_id", "year_month", "macroallocation", "amount")
    with_totals = with_group_totals(
        rows, ["user_id", "year_month"], month_total=F.sum("amount")
    )
    month_window = Window.partitionBy("user_id", "macroallocation").orderBy(
        "year_month"
    )
    return with_totals.withColumn(
        "share", try_divide("amount", "month_total")
    ).withColumns(
        {
            "previous_month": lag("year_month").over(month_window),
            "previous_share": lag("share").over(month_window),
        }
    )


def is_manually_tracked() -> Column:
    """Return whether an asset class is valued only from the recorded allocations."""
    return ~col("macroallocation").isin(STOCKS, CRYPTO)


def compute_net_worth(
    trades: DataFrame,
    swaps: DataFrame,
    allocations: DataFrame,
    quotations: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute each user's net worth in BRL by asset class.

    Stocks and crypto are marked to market; other classes use the latest recorded month's balances.
    """
    stocks = market_values(trades, quotations, as_of)
    wallets = compute_coin_values(swaps, quotations, as_of).groupBy("user_id")
    crypto = wallets.agg(F.sum("value_usd").alias("value_usd"))
    recorded = allocations.filter(col("year_month") <= as_of)
    with_latest_month = with_group_totals(
        recorded, ["user_id"], latest_month=F.max("year_month")
    )
    manual_balances = with_latest_month.filter(
        (col("year_month") == col("latest_month")) & is_manually_tracked()
    )

    value_brl = col("value_usd") * latest_dollar_rate(quotations, as_of)
    asset_class_dfs = [
        stocks.select("user_id", lit(STOCKS), "market_value"),
        crypto.select("user_id", lit(CRYPTO), value_brl),
        manual_balances.select("user_id", "macroallocation", "amount"),
    ]
    return _union_with_weights(asset_class_dfs, ["user_id"])


def compute_monthly_net_worth(
    trades: DataFrame,
    swaps: DataFrame,
    allocations: DataFrame,
    quotations: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute net worth at every month end, as in `compute_net_worth`.

    Manually tracked balances are forward-filled until the next recorded month.
    """
    closing_prices = get_month_end_prices(
        get_share_prices(quotations, as_of), ["ticker"], as_of
    )
    positions = lookup(
        monthly_holdings(trades, as_of), closing_prices, ["ticker", "month"], "inner"
    )
    stocks = positions.groupBy("user_id", "month").agg(
        expr("sum(quantity * quote_value) AS value")
    )

    usd_rates = get_month_end_prices(
        get_dollar_rates(quotations, as_of), ["asset"], as_of
    )
    usd_rates = usd_rates.select(
        month_end("month", as_of).alias("month_end"), "quote_value"
    )
    # The exchange rates are safe to broadcast: one row per month.
    wallets = compute_monthly_wallet_values(swaps, quotations, as_of).join(
        broadcast(usd_rates), "month_end"
    )

    recorded = allocations.filter(col("year_month") <= as_of)
    per_month = recorded.groupBy("user_id", month_number("year_month").alias("month"))
    latest = per_month.agg(F.max("year_month").alias("year_month"))
    effective_months = fill_forward(latest, ["user_id"], "month", month_number(as_of))
    manual_balances = recorded.filter(is_manually_tracked()).join(
        effective_months, ["user_id", "year_month"]
    )

    asset_class_dfs = [
        stocks.select("user_id", month_end("month", as_of), lit(STOCKS), "value"),
        wallets.select(
            "user_id", "month_end", lit(CRYPTO), expr("value_usd * quote_value")
        ),
        manual_balances.select(
            "user_id", month_end("month", as_of), "macroallocation", "amount"
        ),
    ]
    return _union_with_weights(asset_class_dfs, ["user_id", "month_end"])


def _union_with_weights(dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Union (keys, asset class, value) rows, keep positive values and add their weights per key."""
    unioned = union_all(df.toDF(*keys, "macroallocation", "value_brl") for df in dfs)
    positive_balances = checkpointed(unioned.filter(col("value_brl") > 0))
    with_totals = with_group_totals(
        positive_balances, keys, total_brl=F.sum("value_brl")
    )
    return with_totals.withColumn("share", col("value_brl") / col("total_brl"))
