"""Incremental date and position summaries match a full recompute and avoid history scans."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lastro import schemas
from lastro.jobs import quotes, summaries, trades
from lastro.operators.stocks.cost_basis import STATE_COLUMNS
from lastro.plans.defaults import AS_OF
from lastro.schemas import TableSpec
from lastro.sources import tables
from lastro.sources.summaries import SummaryTable
from lastro.sources.tables import Table
from tests import builders
from tests.builders import make_df, collect_sorted

ITEMS = TableSpec(
    "items", "box INT NOT NULL, item INT NOT NULL, n BIGINT", ("box", "item")
)
TOTALS = TableSpec("totals", "box INT NOT NULL, n BIGINT", ("box",))


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(spark, ITEMS.ddl, rows)


@pytest.fixture
def totals(warehouse, items) -> SummaryTable:
    summary = SummaryTable(
        warehouse.table(ITEMS),
        warehouse.table(TOTALS),
        describe=lambda df: df.drop("item"),
        combine=lambda df: df.groupBy("box").agg(F.sum("n").alias("n")),
    )
    assert summary.read().isEmpty() and not summary.refresh().version
    summary.refresh(added=summary.source.append(items((1, 1, 5), (1, 2, 6), (2, 1, 7))))
    return summary


def find_table_scans(spec: TableSpec, plans: list[str]) -> list[str]:
    return re.findall(
        rf"FileScan parquet \[(.*?)\].*/tables/{spec.name}/", "\n".join(plans)
    )


def test_incremental_refresh_does_not_scan_base_layer(totals, items, plans_run):
    base_layer_name = totals.source.versions.in_force()[0].name
    load = totals.source.upsert(items((1, 3, 1), (3, 1, 2)))
    for _ in range(2):
        assert collect_sorted(totals.refresh(added=load).read()) == [
            (1, 12),
            (2, 7),
            (3, 2),
        ]
    assert base_layer_name not in "".join(plans_run)


def test_summary_reflects_out_of_band_source_writes(totals, items):
    totals.source.upsert(items((1, 1, 100), (2, 1, 0)), delete_where=col("n") == 0)
    load = totals.source.append(items((3, 1, 2)))
    assert (
        collect_sorted(totals.read()) == [(1, 106), (3, 2)]
        and totals.table.version == 1
    )
    assert collect_sorted(totals.refresh(added=load).read()) == [(1, 106), (3, 2)]
    totals.source.replace(items((9, 9, 9)))
    assert collect_sorted(totals.refresh().read()) == [(9, 9)]


def test_compacted_and_expired_layers_are_counted_once(totals, items, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LAYERS", 1)
    for item in (3, 4):
        totals.refresh(added=totals.source.upsert(items((2, item, 1))))
    assert collect_sorted(totals.table.read()) == [(1, 11), (2, 9)]

    totals.source.upsert(items((1, 1, 0)))
    for marker in filter(Path.is_file, map(Path, totals.source.versions.superseded())):
        marker.unlink()
    assert collect_sorted(totals.refresh().read()) == [(1, 6), (2, 9)]


def test_summary_is_recomputed_for_different_source_at_same_version(
    totals, items, tmp_path
):
    restored = Table(totals.source.spark, str(tmp_path / "restored"), ITEMS)
    restored.replace(items((4, 1, 1)))
    assert collect_sorted(replace(totals, source=restored).refresh().read()) == [(4, 1)]


def test_trade_loads_resume_from_position_summary(
    spark, warehouse, monkeypatch, request
):
    def make_sheet_df(*rows):
        return make_df(
            spark, schemas.TRADE_SHEET.ddl, [(n, 1, *row) for n, row in enumerate(rows)]
        )

    def raise_interrupted(*_):
        raise InterruptedError

    positions = summaries.get_position_summary(warehouse)
    columns = ("ticker", "trade_seq", *STATE_COLUMNS, "quantity", "highest_seq")
    trades.bootstrap_trades(
        builders.trades(spark, ("2024-01-10", "AAA", 10, 5, 0)), warehouse
    )
    with_duplicates_df = make_sheet_df(
        *[("10/2/2024", "AAA", "5", "8")] * 2, ("10/2/2024", "BBB", "1", "2")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SummaryTable, "_absorb", raise_interrupted)
        trades.load_trade_sheet(with_duplicates_df, warehouse)
    trades.load_trade_sheet(with_duplicates_df, warehouse)
    expected = [("AAA", 3, 6.5, 20, 15, 3), ("BBB", 4, 2, 1, 1, 4)]
    assert collect_sorted(positions.table.read(), *columns) == expected

    plans = request.getfixturevalue("plans_run")
    next_batch_df = make_sheet_df(
        ("1/3/2024", "AAA", "20", "3,5"), ("1/1/2024", "BBB", "3", "6")
    )
    load = trades.load_trade_sheet(next_batch_df, warehouse)
    history_plans = [plan for plan in plans if load.written[0].name not in plan]
    assert not any(
        "avg_price" in scan for scan in find_table_scans(schemas.TRADES, history_plans)
    )
    expected = [("AAA", 5, 5, 40, 35, 5), ("BBB", 4, 2, 1, 4, 6)]
    assert collect_sorted(positions.table.read(), *columns) == expected

    trades.restate_backdated_trades(
        make_sheet_df(("2/1/2024", "BBB", "4", "1")), warehouse
    )
    assert collect_sorted(positions.table.read(), *columns)[1] == ("BBB", 4, 3, 8, 8, 7)
    assert collect_sorted(positions.table.read()) == collect_sorted(
        positions.recomputed()
    )


def test_price_loads_resume_without_reading_prices_or_trades(odd, warehouse, request):
    quotes.bootstrap_prices(odd.quotations, warehouse)
    trades.rebuild_cost_basis(odd.stock_trades, warehouse)
    quotes.load_series(
        odd.quote_series, odd.quote_payloads, warehouse, date(2024, 6, 30)
    )
    summary = summaries.get_series_date_summary(warehouse)
    before = collect_sorted(summary.table.read())
    old_layers = summary.source.versions.in_force()

    plans = request.getfixturevalue("plans_run")
    quotes.load_series(odd.quote_series, odd.quote_payloads, warehouse, AS_OF)
    holdings_df = summaries.read_holdings(odd.stock_trades, warehouse)
    quotes.load_held_tickers(holdings_df, odd.quote_payloads, warehouse, AS_OF)
    assert not any(layer.name in plan for layer in old_layers for plan in plans)
    assert not find_table_scans(
        schemas.TRADES, plans
    ) and "stock_trades" not in "".join(plans)
    assert (
        before
        != collect_sorted(summary.table.read())
        == collect_sorted(summary.recomputed())
    )
