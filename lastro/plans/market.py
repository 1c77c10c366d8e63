"""Market analytics based on the price table and aggregate user activity."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.markets import BRL
from lastro.operators import activity
from lastro.operators.exchanges.entries import get_valid_entries
from lastro.operators.quotes import conversion, forecast, series
from lastro.plans.defaults import AS_OF, TEST_START
from lastro.session import checkpointed
from lastro.sources.inputs import Inputs
from lastro.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def latest_quotes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest price in each series and its change from the previous price."""
    return series.latest_quotes(Inputs(spark, data_dir).quotations, as_of)


def quote_gaps(spark: SparkSession, data_dir: str, *, as_of: date = AS_OF) -> DataFrame:
    """Find gaps and stale price series, which incremental loads from the latest date do not fix."""
    return series.find_gaps(Inputs(spark, data_dir).quotations, as_of)


def compounded_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound monthly interest rates into cumulative and year-to-date growth indices."""
    return series.compute_compounded_rates(Inputs(spark, data_dir).quotations)


def convert_currency(
    spark: SparkSession, data_dir: str, *, target: str = BRL
) -> DataFrame:
    """Convert each stored price to `target` using a single cross rate as of its quote date."""
    return conversion.convert_prices(Inputs(spark, data_dir).quotations, target)


def cross_rate_paths(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, target: str = BRL
) -> DataFrame:
    """Convert each asset's latest price to `target`, chaining cross rates as needed."""
    return conversion.find_cross_rate_paths(
        Inputs(spark, data_dir).quotations, as_of, target
    )


def trend_projection(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Project each price series' linear trend to year end and 3, 5 and 10 years ahead."""
    return series.project_trends(Inputs(spark, data_dir).quotations, as_of)


def quote_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start: date = TEST_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest 90% prediction intervals on held-out prices, and log and save the overall score."""
    intervals = checkpointed(
        forecast.backtest_ranges(Inputs(spark, data_dir).quotations, test_start)
    )
    score_dataset = Warehouse(spark, output_dir).dataset("quote_forecast_score")
    log.info(
        "Price ranges: %s",
        score_dataset.replace(forecast.summarize_backtest(intervals)).first(),
    )
    return intervals


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trade size quantiles per year, by ticker and across all tickers."""
    return activity.compute_trade_size_quantiles(Inputs(spark, data_dir).stock_trades)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active users per coin and month, with totals."""
    return activity.active_users(
        get_valid_entries(Inputs(spark, data_dir).ledger_entries)
    )
