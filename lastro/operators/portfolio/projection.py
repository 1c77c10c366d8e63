"""Long-term projections of stock and crypto portfolios from historical returns and cash flows.

All parameters are estimated from month-end values in BRL. A few years of data give a noisy
estimate of an asset's mean return, so each is shrunk toward its asset class mean according to its
sampling variance (the empirical Bayes estimate for a normal mean). Cash flows have two components:
contributions are a fixed amount, while withdrawals are a fraction of the portfolio value.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log,
    months_between,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from lastro.functions.amounts import FixedPointAmount, zero_if_null, total
from lastro.functions.periods import month_number, projection_dates
from lastro.markets import CRYPTO, STOCKS, USDT
from lastro.operators.keyed import lookup, union_all
from lastro.operators.portfolio.value import trades_through
from lastro.operators.quotes import prices
from lastro.operators.timeline import fill_forward, compute_running_totals
from lastro.operators.wallet.balances import get_coin_movements, filter_swaps_as_of
from lastro.session import checkpointed

# Weight of the population withdrawal rate, in equivalent months of a user's own history.
_PRIOR_MONTHS = 6

# Standard normal quantile for an 80% interval (10% in each tail).
_INTERVAL_Z_SCORE = 1.2816

_ASSET_KEY = ("asset_class", "asset")
_PORTFOLIO_KEY = ("user_id", "asset_class")


def project_portfolios(
    trades: DataFrame, swaps: DataFrame, quotations: DataFrame, as_of: date
) -> DataFrame:
    """Project the value per user and asset class at year end and 3, 5 and 10 years after `as_of`.

    `projected_brl` compounds monthly at the value-weighted `annual_return` of the user's past
    holdings, deducting the `monthly_withdrawal_rate` and adding `monthly_saving_brl`. `low_brl`
    and `high_brl` set both the mean return and the mean contribution over the horizon to their
    10th and 90th percentiles, respectively. Projected values are floored at 0.

    Cash flows are estimated from the full history, and every portfolio with any activity is
    included. Unpriced holdings contribute no value and are counted in `unpriced_holdings`.
    """
    market_data = checkpointed(
        _with_drift_and_volatility(_get_monthly_prices(quotations, as_of))
    )
    holdings = lookup(
        _compute_monthly_holdings(trades, swaps, as_of),
        market_data,
        [*_ASSET_KEY, "month"],
    )
    portfolios = _with_withdrawal_rate(
        checkpointed(_summarize_portfolios(holdings, as_of))
    )
    targets = portfolios.withColumn("target_date", explode(projection_dates(as_of)))
    targets = targets.withColumn("months", months_between("target_date", lit(as_of)))

    drift = col("drift")
    contribution = col("monthly_saving_brl")
    drift_margin = _margin_of_error("volatility", "market_months")
    contribution_margin = _margin_of_error("flow_deviation", "habit_months")
    return targets.select(
        *_PORTFOLIO_KEY,
        "target_date",
        "current_brl",
        "unpriced_holdings",
        contribution,
        "monthly_withdrawal_rate",
        expm1(12 * drift).alias("annual_return"),
        _future_value(drift - drift_margin, contribution - contribution_margin).alias(
            "low_brl"
        ),
        _future_value(drift, contribution).alias("projected_brl"),
        _future_value(drift + drift_margin, contribution + contribution_margin).alias(
            "high_brl"
        ),
    )


def _margin_of_error(stddev_col: str, sample_size_col: str) -> Column:
    """Return the half-width of the prediction interval for the mean over the projected months."""
    variance_factor = try_divide(lit(1), "months") + try_divide(lit(1), sample_size_col)
    return zero_if_null(_INTERVAL_Z_SCORE * col(stddev_col) * sqrt(variance_factor))


def _future_value(drift: Column, contribution: Column) -> Column:
    """Return the value after `months`, given a monthly log return and month-end contributions."""
    monthly_factor = exp(drift) * (1 - col("monthly_withdrawal_rate"))
    growth = F.pow(monthly_factor, "months")
    annuity_factor = when(
        F.abs(monthly_factor - 1) > 1e-9, (growth - 1) / (monthly_factor - 1)
    )
    value = col("current_brl") * growth + contribution * annuity_factor.otherwise(
        col("months")
    )
    return greatest(value, lit(0.0))


def _get_monthly_prices(quotations: DataFrame, as_of: date) -> DataFrame:
    """Return each asset's forward-filled month-end BRL `price`; `is_fresh` flags quoted months."""
    usd_rates = prices.get_month_end_prices(
        prices.get_dollar_rates(quotations, as_of), ["asset"], as_of
    )
    usd_rates = usd_rates.select("month", col("quote_value").alias("dollar"))
    share_prices = prices.get_monthly_closes(
        prices.get_share_prices(quotations, as_of), ["ticker"]
    )
    coin_prices = prices.get_monthly_closes(
        prices.get_coin_prices(quotations, as_of), ["coin"]
    )
    # USD rates have only one row per month, so they are safe to broadcast.
    coin_prices = coin_prices.filter(col("coin") != USDT).join(
        broadcast(usd_rates), "month"
    )
    closes = [
        share_prices.select(lit(STOCKS), "ticker", "month", "quote_value"),
        coin_prices.select(
            lit(CRYPTO), "coin", "month", col("quote_value") * col("dollar")
        ),
        usd_rates.select(lit(CRYPTO), lit(USDT), "month", "dollar"),
    ]
    quoted = union_all(df.toDF(*_ASSET_KEY, "month", "price") for df in closes)
    filled = fill_forward(
        quoted.withColumn("quoted_in", col("month")),
        _ASSET_KEY,
        "month",
        month_number(as_of),
    )
    return filled.select(
        *quoted.columns, (col("month") == col("quoted_in")).alias("is_fresh")
    )


def _with_drift_and_volatility(monthly_prices: DataFrame) -> DataFrame:
    """Add the `drift` and `volatility` of each asset's monthly log return to its prices."""
    asset_window = Window.partitionBy(*_ASSET_KEY).orderBy("month")
    log_return = log("price") - log(lag("price").over(asset_window))
    elapsed_months = col("month") - lag("month").over(asset_window)
    asset_stats = (
        monthly_prices.filter("is_fresh")
        .withColumns({"move": log_return, "elapsed": elapsed_months})
        .groupBy(*_ASSET_KEY)
        .agg(
            (F.sum("move") / F.sum("elapsed")).alias("own_drift"),
            var_samp(col("move") / sqrt("elapsed")).alias("variance"),
            F.sum("elapsed").alias("months"),
        )
    )
    asset_drift = col("own_drift")
    sampling_variance = col("variance") / col("months")
    with_class_stats = _with_class_totals(
        asset_stats,
        class_drift=F.sum(asset_drift * col("months")) / F.sum("months"),
        class_variance=avg("variance"),
        true_spread=var_samp(when(sampling_variance.isNotNull(), asset_drift))
        - avg(sampling_variance),
        market_months=F.max("months"),
    )
    prior_variance = col("true_spread")
    asset_weight = when(
        prior_variance > 0, prior_variance / (prior_variance + sampling_variance)
    )
    estimates = with_class_stats.select(
        *_ASSET_KEY,
        (
            zero_if_null("class_drift")
            + zero_if_null(asset_weight * (asset_drift - col("class_drift")))
        ).alias("drift"),
        zero_if_null(sqrt(coalesce("variance", "class_variance"))).alias("volatility"),
        "market_months",
    )
    return monthly_prices.drop("is_fresh").join(estimates, list(_ASSET_KEY))


def _compute_monthly_holdings(
    trades: DataFrame, swaps: DataFrame, as_of: date
) -> DataFrame:
    """Compute the closing `quantity` and net units `added` per user, asset and month."""
    movements = [
        trades_through(trades, as_of).select(
            "user_id", lit(STOCKS), "ticker", month_number("trade_date"), "quantity"
        ),
        get_coin_movements(filter_swaps_as_of(swaps, as_of)).select(
            "user_id", lit(CRYPTO), "coin", month_number("swap_date"), "change"
        ),
    ]
    holding_key = ["user_id", *_ASSET_KEY]
    month = col("month")
    quantity = col("quantity")
    all_movements = union_all(
        df.toDF(*holding_key, "month", "units") for df in movements
    )
    previous_quantity = lag(quantity, default=0.0).over(
        Window.partitionBy(*holding_key).orderBy(month)
    )
    changes = (
        compute_running_totals(
            all_movements,
            holding_key,
            "month",
            FixedPointAmount.of("units"),
            "quantity",
        )
        .withColumn("quantity", greatest(quantity, lit(0.0)))
        .withColumns({"added": quantity - previous_quantity, "moved_in": month})
    )
    has_activity = month == col("moved_in")
    return (
        fill_forward(changes, holding_key, "month", month_number(as_of))
        .filter(has_activity | (quantity > 0))
        .select(
            *holding_key,
            month,
            quantity,
            zero_if_null(when(has_activity, col("added"))).alias("added"),
        )
    )


def _summarize_portfolios(holdings: DataFrame, as_of: date) -> DataFrame:
    """Aggregate current value, cash flows and value-weighted return stats per user and asset class.

    Cash flows use market prices because user-entered prices often contain typos. Holdings within
    a portfolio are assumed to be perfectly correlated.
    """
    value = col("quantity") * col("price")
    weighted_cols = ("drift", "volatility")
    monthly_totals = holdings.groupBy(*_PORTFOLIO_KEY, "month").agg(
        total(value).alias("worth"),
        total(col("added") * col("price")).alias("flow"),
        count_if(col("price").isNull() & (col("quantity") > 0)).alias("unpriced"),
        count("price").alias("priced"),
        F.max("market_months").alias("market_months"),
        *(F.sum(value * col(name)).alias(name) for name in weighted_cols),
    )
    portfolio_value = col("worth")
    flow = col("flow")
    months_ago = month_number(as_of) - col("month")
    # Exclude months before any holding had a price, as their cash flows cannot be valued.
    observed_months = F.max(when(col("priced") > 0, months_ago).otherwise(0)) + 1
    # Every history starts with a purchase, so also count the inactive month before it.
    contribution_months = observed_months + 1
    inflows, outflows = (F.sum(greatest(amount, lit(0.0))) for amount in (flow, -flow))
    flow_variance = F.sum(flow * flow) / observed_months - F.pow(
        F.sum(flow) / observed_months, 2
    )
    return monthly_totals.groupBy(*_PORTFOLIO_KEY).agg(
        total(when(months_ago == 0, portfolio_value)).alias("current_brl"),
        F.sum(when(months_ago == 0, col("unpriced")).otherwise(0)).alias(
            "unpriced_holdings"
        ),
        (inflows / contribution_months).alias("monthly_saving_brl"),
        when(
            F.sum(portfolio_value - flow) > 0, outflows / F.sum(portfolio_value - flow)
        ).alias("own_rate"),
        sqrt(greatest(flow_variance, lit(0.0))).alias("flow_deviation"),
        observed_months.alias("habit_months"),
        F.max("market_months").alias("market_months"),
        *(
            zero_if_null(try_divide(F.sum(name), F.sum(portfolio_value))).alias(name)
            for name in weighted_cols
        ),
    )


def _with_withdrawal_rate(portfolios: DataFrame) -> DataFrame:
    """Add each user's withdrawal rate, shrunk toward the class mean because withdrawals are rare."""
    with_class_stats = _with_class_totals(
        portfolios, crowd_rate=zero_if_null(avg("own_rate"))
    )
    population_rate = col("crowd_rate")
    sample_size = col("habit_months") - 1
    adjustment = zero_if_null(
        (col("own_rate") - population_rate)
        * sample_size
        / (sample_size + _PRIOR_MONTHS)
    )
    return with_class_stats.withColumn(
        "monthly_withdrawal_rate", least(population_rate + adjustment, lit(1.0))
    )


def _with_class_totals(df: DataFrame, **aggregations: Column) -> DataFrame:
    """Add asset class aggregates to each row. With only two classes, they are safe to broadcast."""
    class_totals = df.groupBy("asset_class").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return df.join(broadcast(class_totals), "asset_class")
