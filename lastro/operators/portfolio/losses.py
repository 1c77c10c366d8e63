"""Taxable gains after offsetting losses carried forward from earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from lastro.functions.amounts import zero_if_null
from lastro.markets import CRYPTO, STOCKS
from lastro.operators.keyed import union_all
from lastro.operators.stocks.cost_basis import compute_report_cost_basis
from lastro.operators.stocks.reports import compute_monthly_profit
from lastro.operators.wallet.cost import compute_monthly_coin_gains


def compute_monthly_gains(trades: DataFrame, swaps: DataFrame) -> DataFrame:
    """Compute `sales` and `gain` per user and asset class for each month with a sale."""
    stock_gains = (
        compute_monthly_profit(compute_report_cost_basis(trades))
        .filter("sales > 0")
        .withColumnRenamed("profit", "gain")
    )
    return union_all(
        df.select(
            "user_id",
            lit(asset_class).alias("asset_class"),
            "month_start",
            "sales",
            "gain",
        )
        for asset_class, df in {
            STOCKS: stock_gains,
            CRYPTO: compute_monthly_coin_gains(swaps),
        }.items()
    )


def with_loss_carryforward(gains: DataFrame) -> DataFrame:
    """Add `loss_before`, `taxable_gain` and `loss_after` per user and asset class.

    The loss carryforward equals the drawdown of cumulative gains from their running maximum,
    so two window functions replace the month-by-month recurrence.
    """
    portfolio_window = Window.partitionBy("user_id", "asset_class").orderBy(
        "month_start"
    )
    prior_gains = zero_if_null(
        F.sum("gain").over(portfolio_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    carried_loss = F.max("earlier").over(portfolio_window) - col("earlier")
    zero = lit(0.0)
    return gains.withColumn("earlier", prior_gains).select(
        *gains.columns,
        carried_loss.alias("loss_before"),
        greatest(col("gain") - carried_loss, zero).alias("taxable_gain"),
        greatest(carried_loss - col("gain"), zero).alias("loss_after"),
    )
