"""Tests for optimizations aimed at large groups and tables, forced here on small datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, count, when

from lastro import schemas
from lastro.jobs import ledger, quotes, trades
from lastro.operators.keyed import with_group_totals
from lastro.operators.ordered import MAX_GROUP_ROWS_SETTING, with_global_row_number
from lastro.plans.catalog import PLANS
from lastro.plans.defaults import AS_OF
from lastro.plans.sql import load_equivalent_sql
from lastro.sources import payloads
from tests.builders import collect_sorted
from tests.comparison import assert_same_table, get_physical_plan, run_duckdb


def test_group_totals_use_skew_join_for_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(90_000, numPartitions=8).withColumn("key", skewed_key)
    totals_df = with_group_totals(df, ["key"], size=count("*"))
    assert max(totals_df.toArrow()["size"].to_pylist()) == 30_000
    assert "skew=true" in get_physical_plan(totals_df)


def test_rows_are_numbered_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(1000).select((col("id") * 37 % 1000).alias("place"))
    assert collect_sorted(with_global_row_number(df, "place", "n")) == [
        (i, i + 1) for i in range(1000)
    ]


@pytest.mark.parametrize(
    "name",
    """ledger_swaps ledger_converts ledger_airdrops ledger_earnings ledger_fiat_deposits
    ledger_subscriptions ledger_withdraw_rows unresolved_swaps unresolved_converts unified_swaps
    split_fill_resolution""".split(),
)
def test_operation_filters_are_pushed_down(spark, odd_dir, plans_run, name):
    plans_run.append(get_physical_plan(PLANS[name](spark, odd_dir)))
    scans = re.findall(
        r"ledger_entries\.parquet.*PushedFilters: (.*)", "\n".join(plans_run)
    )
    assert scans and all(
        re.search(r"(In|EqualTo)\(operation", filters) for filters in scans
    )


@pytest.mark.parametrize("job", ["validate", "audit", "load"])
def test_job_scans_raw_ledger_once(odd, warehouse, plans_run, job):
    extra_args = (odd.export_files, odd.inspected_keys) if job == "load" else ()
    getattr(ledger, f"{job}_ledger")(odd.ledger_entries, *extra_args, warehouse)
    assert "".join(plans_run).count("ledger_entries.parquet") == 1


def test_price_load_filters_payloads_by_series_and_parses_once(
    odd, warehouse, plans_run
):
    series_df = odd.quote_series.filter("series_id = 1")
    quotes.load_series(series_df, odd.quote_payloads, warehouse, AS_OF)
    (load_plan,) = (plan for plan in plans_run if "quote_payloads.parquet" in plan)
    assert load_plan.count("quote_payloads.parquet") == 1
    assert load_plan.rindex("parseJson") < load_plan.index("LeftSemi")
    assert set(collect_sorted(warehouse.quarantine("payloads").read(), "symbol")) == {
        ("BTCUSDT",)
    }
    parse_plan = get_physical_plan(payloads.readable_quotes(odd.quote_payloads))
    assert sum("parseJson" in line for line in parse_plan.splitlines()) == 1


def test_small_incremental_load_does_not_shuffle_base_table(
    odd, warehouse, request, configure
):
    trades.bootstrap_trades(odd.stock_trades, warehouse)
    trades.load_trade_sheet(odd.trade_sheet.filter("user_id = 1"), warehouse)
    base_version = warehouse.table(schemas.TRADES).versions.in_force()[0].name
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = request.getfixturevalue("plans_run")
    trades.load_trade_sheet(odd.trade_sheet.filter("user_id = 2"), warehouse)

    # A partial aggregate or semi join must reduce each scan of the base version before any shuffle.
    plan_prefixes = [
        plan[: scan.start()]
        for plan in plans
        for scan in re.finditer(base_version, plan)
    ]
    pattern = r"Exchange|partial_max|BroadcastHashJoin.*LeftSemi"
    assert plan_prefixes and "Exchange" not in {
        re.findall(pattern, prefix)[-1] for prefix in plan_prefixes
    }


def test_reconciliation_does_not_sort_before_shuffle(spark, odd_dir, configure):
    configure(MAX_GROUP_ROWS_SETTING, 64)
    result_df = PLANS["ledger_reconciliation"](spark, odd_dir)
    plan = get_physical_plan(result_df)
    assert "Sort" not in plan[plan.rindex("Exchange") :]
    expected = run_duckdb(load_equivalent_sql("ledger_reconciliation"), odd_dir)
    assert_same_table(result_df.toArrow(), expected)


def test_unified_swaps_partition_count_scales_with_entry_count(
    books, configure, plans_run
):
    configure(MAX_GROUP_ROWS_SETTING, 10)
    books.fill(legs=[(second, "Airdrop Assets", "SOL", 1) for second in range(130)])
    assert books.run(PLANS["unified_swaps"], "candidates") == [(1,)] * 130
    (plan,) = (plan for plan in plans_run if "SortAggregate" in plan)
    assert re.search(r"Exchange hashpartitioning\(user_id\S+ event_id\S+ 13\)", plan)
    assert "Sort" not in plan[plan.rindex("Exchange") :]
