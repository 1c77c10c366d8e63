"""Test solver, sketch and model results that cannot be expressed in SQL."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, when

from lastro import schemas
from lastro.operators import activity
from lastro.operators.exchanges.entries import get_valid_entries
from lastro.operators.portfolio.forecast import (
    compute_forecast_errors,
    forecast_net_worth,
)
from lastro.operators.portfolio.projection import project_portfolios
from lastro.operators.quotes.conversion import find_cross_rate_paths
from lastro.operators.quotes.forecast import backtest_ranges, summarize_backtest
from lastro.sources.inputs import Inputs
from tests.builders import make_df, quotations, make_swaps_df, trades, collect_sorted

AS_OF = date(2025, 7, 31)
TEST_START = date(2025, 1, 1)


@pytest.fixture(params=["sample", "odd"])
def inputs(request):
    return request.getfixturevalue(request.param)


def test_trade_size_quantiles_are_within_rank_tolerance(inputs):
    sizes = defaultdict(list)
    for trade in inputs.stock_trades.filter("quantity != 0").collect():
        for ticker in (trade.ticker, None):
            sizes[trade.trade_date.year, ticker].append(
                abs(trade.price * trade.quantity)
            )
    groups = activity.compute_trade_size_quantiles(
        inputs.stock_trades.repartition(5)
    ).collect()
    assert {(g.trade_year, g.ticker): g.trades for g in groups} == {
        k: len(v) for k, v in sizes.items()
    }
    for group in groups:
        sorted_sizes = sorted(sizes[group.trade_year, group.ticker])
        tolerance = 0.005 * len(sorted_sizes) + 1
        for name, quantile in activity.TRADE_SIZE_QUANTILES.items():
            min_rank = bisect_left(sorted_sizes, group[name]) + 1
            max_rank = bisect_right(sorted_sizes, group[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_sizes)
                <= max_rank + tolerance
            )


def test_active_user_count_is_exact_at_low_cardinality(inputs):
    valid_df = get_valid_entries(inputs.ledger_entries)
    user_ids_by_group = defaultdict(list)
    for entry in valid_df.collect():
        for coin in (entry.coin, None):
            for month in (entry.event_date.replace(day=1), None):
                user_ids_by_group[coin, month].append(entry.user_id)
    actual = {row[:2]: row[2:] for row in activity.active_users(valid_df).collect()}
    assert actual == {
        key: (len(ids), len(set(ids))) for key, ids in user_ids_by_group.items()
    }


def test_active_user_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    entries_df = spark.range(300_000).selectExpr(
        "id user_id", "'BTC' coin", "DATE '2024-01-05' event_date"
    )
    (estimate,) = set(collect_sorted(activity.active_users(entries_df), "active_users"))
    assert estimate[0] == pytest.approx(300_000, rel=0.03)
    duplicated_df = entries_df.union(entries_df.filter("user_id % 7 = 0")).repartition(
        3
    )
    assert set(
        collect_sorted(activity.active_users(duplicated_df), "active_users")
    ) == {estimate}


def test_resolves_every_hop_of_long_cross_rate_chain(spark):
    chain = [("2024-01-01", f"C{n}", f"C{n - 1}" if n else "BRL", 2) for n in range(12)]
    paths_df = find_cross_rate_paths(quotations(spark, *chain), AS_OF).filter(
        "asset != 'USDT'"
    )
    assert collect_sorted(paths_df, "hops", "value_brl") == [
        (n, 2**n) for n in range(1, 13)
    ]


def test_net_worth_forecast_beats_naive_baseline(sample):
    errors = compute_forecast_errors(
        forecast_net_worth(sample.allocations, TEST_START)
    ).first()
    assert errors.months_tested >= 200
    assert errors.model_error <= 0.9 * errors.repeat_error


def test_net_worth_forecast_has_no_lookahead(inputs):
    def collect_forecasts(allocations_df):
        return collect_sorted(
            forecast_net_worth(allocations_df, TEST_START).drop("actual_total")
        )

    expected = collect_forecasts(inputs.allocations)
    assert expected and all(math.isfinite(row[-1]) for row in expected)
    train_df = inputs.allocations.filter(col("year_month") < TEST_START)
    assert collect_forecasts(train_df.repartition(3)) == expected


def test_forecast_requires_six_non_null_months_per_user(spark):
    eligible_rows = [
        (1, date(2024, month, 1), "Cash", 100 + 2 * month)
        for month in (1, 2, 4, 7, 9, 10)
    ]
    ineligible_rows = [
        (2, date(2024, month, 1), "Cash", 5 if month < 6 else None)
        for month in range(1, 9)
    ]
    forecasts_df = forecast_net_worth(
        make_df(spark, schemas.ALLOCATIONS.ddl, eligible_rows + ineligible_rows),
        TEST_START,
    )
    expected = [(1, pytest.approx(100 + 2 * month)) for month in range(13, 25)]
    assert collect_sorted(forecasts_df, "user_id", "forecast_total") == expected


def test_prediction_intervals_are_narrow_with_90_percent_coverage(sample):
    intervals_df = backtest_ranges(sample.quotations, TEST_START)
    metrics = summarize_backtest(intervals_df).first()
    abs_log_returns = [
        abs(math.log(row.quote_value / row.previous_value))
        for row in intervals_df.collect()
    ]
    assert metrics.quotes >= 1000 and 0.05 <= metrics.share_outside <= 0.15
    assert metrics.median_log_width <= 8 * median(abs_log_returns)


def test_prediction_interval_ignores_same_day_and_future_prices(inputs):
    def collect_intervals(prices_df):
        first_day_df = backtest_ranges(prices_df, TEST_START).filter(
            col("quote_date") == TEST_START
        )
        return collect_sorted(
            first_day_df, "asset", "currency", "low_value", "high_value"
        )

    factor = when(col("quote_date") >= TEST_START, 50).otherwise(1)
    expected = collect_intervals(inputs.quotations)
    assert expected and all(0 < low <= high < math.inf for _, _, low, high in expected)
    perturbed_df = inputs.quotations.withColumn(
        "quote_value", col("quote_value") * factor
    )
    assert collect_intervals(perturbed_df) == expected


def test_projection_is_exact_for_constant_contributions_and_returns(spark):
    monthly_prices = [
        (f"{2023 + n // 12}-{n % 12 + 1:02d}-15", 10 * 1.01**n) for n in range(24)
    ]
    projections_df = project_portfolios(
        trades(
            spark, *((day, "AAA", 100 / price, 0, 0) for day, price in monthly_prices)
        ),
        make_swaps_df(spark, ("2024-01-01", 5, "BRL", 1, "UNQUOTED")),
        quotations(
            spark, *((day, "AAA", "BRL", price) for day, price in monthly_prices)
        ),
        date(2024, 12, 31),
    )
    balances = [0.0]
    # Contributions are averaged over the 24 months plus the preceding month with no activity.
    for contribution in [100] * 24 + [2400 / 25] * 120:
        balances.append(balances[-1] * 1.01 + contribution)
    targets = {
        date(2024 + years, 12, 31): balances[24 + 12 * years] for years in (0, 3, 5, 10)
    }
    actual = collect_sorted(
        projections_df,
        "asset_class",
        "unpriced_holdings",
        "target_date",
        "projected_brl",
    )
    assert actual == [
        *(("Crypto", 1, day, 0) for day in targets),
        *(
            ("Stocks", 0, day, pytest.approx(value, rel=1e-6))
            for day, value in targets.items()
        ),
    ]


def test_projection_includes_old_cash_flows_and_liquidated_portfolios(spark):
    def get_monthly_saving(*later_trades):
        trades_df = trades(spark, ("2020-01-15", "AAA", 1, 0, 0), *later_trades)
        prices_df = quotations(spark, ("2020-01-01", "AAA", "BRL", 10))
        return (
            project_portfolios(trades_df, make_swaps_df(spark), prices_df, AS_OF)
            .first()
            .monthly_saving_brl
        )

    after_sell, after_buy = (
        get_monthly_saving(("2022-01-15", "AAA", quantity, 0, 0))
        for quantity in (-1, 2)
    )
    assert (after_sell, after_buy) == pytest.approx((10 / 68, 30 / 68))


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    """Return (January projection, actual year-end value) pairs, keyed by year."""
    sample = Inputs(spark, sample_dir)

    def project_to_year_end(as_of):
        df = project_portfolios(
            sample.stock_trades, sample.crypto_swaps, sample.quotations, as_of
        )
        return {
            row[:2]: row
            for row in df.filter(f"target_date = '{as_of.year}-12-31'").collect()
        }

    def pair_with_actuals(year):
        projections = project_to_year_end(date(year, 1, 31))
        actuals = project_to_year_end(date(year, 12, 31))
        return [
            (row, actuals[k].current_brl)
            for k, row in projections.items()
            if actuals[k].current_brl
        ]

    return {year: pair_with_actuals(year) for year in (2023, 2024)}


@pytest.mark.parametrize(
    ("year", "asset_class", "error_ratio"),
    # The point estimate beats the no-change baseline in two cases, ties in one and is worse in one.
    [
        (2023, "Stocks", 0.95),
        (2023, "Crypto", 1.25),
        (2024, "Stocks", 1.05),
        (2024, "Crypto", 0.8),
    ],
)
def test_holdout_error_and_coverage_by_asset_class_and_year(
    held_out, year, asset_class, error_ratio
):
    pairs = [
        (row, actual)
        for row, actual in held_out[year]
        if row.asset_class == asset_class
    ]
    projection_error = median(
        abs(row.projected_brl - actual) / actual for row, actual in pairs
    )
    baseline_error = median(
        abs(row.current_brl - actual) / actual for row, actual in pairs
    )
    assert projection_error < error_ratio * baseline_error
    assert (
        0.7 < mean(row.low_brl <= actual <= row.high_brl for row, actual in pairs) < 0.9
    )


def test_2024_projection_beats_naive_baseline_for_combined_asset_classes(held_out):
    pairs = held_out[2024]
    assert all(
        0 <= row.low_brl <= row.projected_brl <= row.high_brl for row, _ in pairs
    )
    projection_error = median(
        abs(row.projected_brl - actual) / actual for row, actual in pairs
    )
    baseline_error = median(
        abs(row.current_brl - actual) / actual for row, actual in pairs
    )
    assert projection_error < 0.8 * baseline_error
    assert (
        0.7 < mean(row.low_brl <= actual <= row.high_brl for row, actual in pairs) < 0.9
    )
