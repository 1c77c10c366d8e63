"""Crypto wallet tables for the dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.operators.exchanges import entries, events
from lastro.operators.exchanges.withdrawals import check_withdrawals
from lastro.operators.wallet import balances, cost, valuation
from lastro.plans.defaults import AS_OF
from lastro.sources import layouts
from lastro.sources.inputs import Inputs
from lastro.sources.uploads import parse_uploads


def coin_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's balance per currency, including ledger entries not yet loaded."""
    inputs = Inputs(spark, data_dir)
    summaries = events.summarize_events(
        entries.get_valid_entries(inputs.ledger_entries)
    )
    movements = balances.get_recorded_movements(summaries, inputs.crypto_swaps)
    withdrawals = check_withdrawals(
        parse_uploads(inputs.export_files, layouts.WITHDRAWALS)
    )
    return balances.compute_balance_breakdown(movements, withdrawals.accepted)


def coin_allocation_shares(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each held coin's price, value and weight in the wallet, with and without airdrops."""
    inputs = Inputs(spark, data_dir)
    return valuation.compute_coin_weights(inputs.crypto_swaps, inputs.quotations, as_of)


def coin_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's average dollar cost, valuing every swap at its trade-date prices."""
    inputs = Inputs(spark, data_dir)
    return cost.compute_average_costs(inputs.crypto_swaps, inputs.quotations)


def swap_cost_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's BRL cost basis and realised gain, carrying basis over across swaps."""
    return cost.compute_carryover_basis(Inputs(spark, data_dir).crypto_swaps)


def wallet_profit(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each wallet's market value and its profit relative to the BRL invested."""
    inputs = Inputs(spark, data_dir)
    return valuation.compute_wallet_profits(
        inputs.crypto_swaps, inputs.quotations, as_of
    )


def wallet_value_series(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each wallet's monthly value in dollars and in BTC."""
    inputs = Inputs(spark, data_dir)
    return valuation.compute_monthly_wallet_values(
        inputs.crypto_swaps, inputs.quotations, as_of
    )


def peak_value_estimate(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each user's wallet value with every coin at its highest recorded price."""
    inputs = Inputs(spark, data_dir)
    return valuation.compute_peak_values(inputs.crypto_swaps, inputs.quotations, as_of)


def earnings_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staking and savings rewards per user, year and coin, in BRL at reward-date prices."""
    inputs = Inputs(spark, data_dir)
    rewards = entries.get_valid_entries(
        inputs.ledger_entries, *entries.REWARD_OPERATIONS
    )
    return valuation.compute_reward_values(rewards, inputs.quotations)
