"""Prediction intervals for the next price in each series, used for anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    lag,
    least,
    lit,
    log,
    percentile,
    sqrt,
    when,
)

from lastro.operators.quotes.prices import get_market_prices
from lastro.operators.quotes.series import series_date_window
from lastro.schemas import SERIES_KEY

MIN_TRAINING_QUOTES = 30


def backtest_ranges(
    quotations: DataFrame,
    test_start: date,
    coverage: float = 0.9,
    max_log_half_width: float = 20.0,
) -> DataFrame:
    """Return each price from `test_start` onward with an interval predicted from the previous one.

    Log prices are modeled as a random walk, so returns scale with the square root of elapsed days.
    Each series uses the `coverage` quantile of its absolute daily-scaled log returns before
    `test_start`. This order statistic is distribution-free and robust to outliers. A series has
    one row per day, so the exact quantile is cheap. `max_log_half_width` keeps the bounds finite
    and positive after a very long gap in a volatile series.
    """
    value = col("quote_value")
    previous_value = col("previous_value")
    lagged_prices = get_market_prices(quotations).withColumns(
        {
            "previous_value": lag(value).over(series_date_window()),
            "spread": sqrt(
                datediff("quote_date", lag("quote_date").over(series_date_window()))
            ),
        }
    )
    is_training = col("quote_date") < test_start
    abs_daily_return = when(
        is_training, F.abs(log(value) - log(previous_value)) / col("spread")
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    fitted = lagged_prices.withColumns(
        {
            "training_quotes": count_if(is_training).over(series_window),
            "daily_reach": percentile(abs_daily_return, coverage).over(series_window),
        }
    )

    interval_factor = exp(
        least(col("daily_reach") * col("spread"), lit(max_log_half_width))
    )
    lower_bound = previous_value / interval_factor
    upper_bound = previous_value * interval_factor
    return fitted.filter(
        ~is_training & (col("training_quotes") >= MIN_TRAINING_QUOTES)
    ).select(
        *SERIES_KEY,
        "quote_date",
        previous_value,
        value,
        lower_bound.alias("low_value"),
        upper_bound.alias("high_value"),
        (~value.between(lower_bound, upper_bound)).alias("outside"),
    )


def summarize_backtest(intervals: DataFrame) -> DataFrame:
    """Return one row with the quote count, out-of-interval rate and median log interval width."""
    return intervals.agg(
        count("*").alias("quotes"),
        avg(col("outside").cast("double")).alias("share_outside"),
        approx_percentile(log(col("high_value") / col("low_value")), 0.5).alias(
            "median_log_width"
        ),
    )
