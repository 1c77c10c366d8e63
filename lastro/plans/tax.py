"""Reports for the yearly income-tax return."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.functions.periods import Period
from lastro.jobs.trades import preview_income_table
from lastro.operators.portfolio import losses
from lastro.operators.portfolio.declaration import build_declaration_lines
from lastro.operators.stocks import reports
from lastro.operators.stocks.cost_basis import compute_report_cost_basis
from lastro.operators.wallet.balances import compute_holdings_by_exchange
from lastro.plans.defaults import AS_OF, FIRST_DAY, LAST_DAY, TAX_YEAR
from lastro.schemas import POSITION_KEY
from lastro.session import checkpointed
from lastro.sources.inputs import Inputs
from lastro.sources.warehouse import Warehouse


def positions_at_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return each position's opening and closing amount invested, quantity and net cash flow."""
    trades = Inputs(spark, data_dir).trades_through(last_day)
    return reports.compute_positions_at_cutoffs(trades, Period(first_day, last_day))


def tax_holdings_report(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return labelled opening and closing balances of stock positions changed in the period."""
    trades = Inputs(spark, data_dir).trades_through(last_day)
    return reports.build_tax_holdings_report(trades, Period(first_day, last_day))


def yearly_stock_report(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    by_load_order: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return closing position at cost, fees and realised profit per ticker, and export to CSV."""
    trades = Inputs(spark, data_dir).trades_through(last_day)
    report = checkpointed(
        reports.build_period_report(trades, Period(first_day, last_day), by_load_order)
    )
    export = Warehouse(spark, output_dir).export("yearly_stock_report")
    export.replace(report.sortWithinPartitions(*POSITION_KEY))
    return report


def multi_year_stock_report(
    spark: SparkSession, data_dir: str, *, last_year: int = AS_OF.year
) -> DataFrame:
    """Return a statement per position for each year in which it was traded or held."""
    return reports.build_yearly_statements(
        compute_report_cost_basis(Inputs(spark, data_dir).stock_trades), last_year
    )


def monthly_realized_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, fees and realised profit per user and month, with the year-to-date total."""
    return reports.compute_monthly_profit(
        compute_report_cost_basis(Inputs(spark, data_dir).stock_trades)
    )


def tax_loss_carryforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly taxable stock and crypto gains, carrying losses forward per asset class."""
    inputs = Inputs(spark, data_dir)
    gains = losses.compute_monthly_gains(inputs.stock_trades, inputs.crypto_swaps)
    return losses.with_loss_carryforward(gains)


def yearly_income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dividends and other income per user, year, ticker and type, with year-end quantity."""
    inputs = Inputs(spark, data_dir)
    income = reports.compute_yearly_income(preview_income_table(inputs))
    return reports.with_year_end_quantity(income, inputs.stock_trades)


def crypto_tax_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the period's opening and closing coin positions per exchange account."""
    return compute_holdings_by_exchange(
        Inputs(spark, data_dir).crypto_swaps, Period(first_day, last_day)
    )


def annual_tax_declaration(
    spark: SparkSession, data_dir: str, *, tax_year: int = TAX_YEAR
) -> DataFrame:
    """Build each user's tax return lines.

    Covers opening and closing stock, coin and account balances, plus gains and income.
    """
    inputs = Inputs(spark, data_dir)
    trades = inputs.trades_through(Period.year(tax_year).last_day)
    income = preview_income_table(inputs)
    return build_declaration_lines(
        trades, income, inputs.crypto_swaps, inputs.allocations, tax_year
    )
