"""Tests for persisted job outputs, idempotency and failure recovery."""

from __future__ import annotations

from datetime import date

import pytest

from lastro import schemas
from lastro.jobs import ledger as ledger_jobs
from lastro.jobs import swaps as swap_jobs
from lastro.jobs import trades as trade_jobs
from lastro.jobs.refresh import run_daily_refresh
from lastro.operators.exchanges import entries, routing
from lastro.operators.exchanges.entries import BUY, SPEND
from lastro.operators.stocks.cost_basis import STATE_COLUMNS
from lastro.plans import ledger, market, quotes, swaps, trades
from lastro.sources.tables import Table
from lastro.sources.warehouse import Warehouse
from tests import builders, odd_rows
from tests.builders import (
    LOAD_TIME,
    event_id,
    make_df,
    make_ledger_rows,
    collect_sorted,
    uploads,
)


@pytest.fixture
def run(spark, odd_dir, warehouse):
    """Return a function that runs a plan on the edge-case tables, writing to the test warehouse."""
    write_options = {"output_dir": warehouse.root, "load_time": LOAD_TIME}
    return lambda plan, **options: plan(spark, odd_dir, **write_options, **options)


@pytest.mark.parametrize(
    ("plan", "spec", "quarantines"),
    [
        (trades.incremental_trade_load, schemas.TRADES, ["trade_sheet_rows"]),
        (trades.legacy_csv_load, schemas.LEGACY_TRADES, ["legacy_trades_rows"]),
        (trades.dividend_load, schemas.INCOMES, ["income_sheet_rows"]),
        (
            ledger.withdrawal_load,
            schemas.WITHDRAWS,
            ["withdrawals_rows", "withdrawals_files"],
        ),
        (ledger.ledger_load, schemas.SWAPS, ["invalid_entries", "incomplete_swaps"]),
        (
            swaps.hand_swap_insert,
            schemas.SWAPS,
            ["hand_swaps_rows", "hand_swaps_conflicts"],
        ),
        (swaps.apply_manual_corrections, schemas.SWAPS, ["corrected_swaps_rows"]),
        (quotes.quote_backfill, schemas.PRICES, ["payloads"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_load_sets_processed_at_quarantines_and_is_idempotent(
    run, warehouse, plan, spec, quarantines
):
    table = warehouse.table(spec)
    run(plan)
    written_df = warehouse.spark.read.parquet(
        table.versions.path(table.versions.published()[-1])
    )
    assert set(collect_sorted(written_df, "processed_at")) == {(LOAD_TIME,)}
    assert all(warehouse.quarantine(name).read().count() for name in quarantines)
    first_run_rows = collect_sorted(table.read())
    run(plan)
    assert collect_sorted(table.read()) == first_run_rows


def test_valid_and_invalid_counts_sum_to_input_count(odd, warehouse):
    valid_df, invalid_df = ledger_jobs.validate_ledger(odd.ledger_entries, warehouse)
    reason_counts = ledger_jobs.count_rejection_reasons(invalid_df)
    assert set(reason_counts) == {"bad_time", "no_account", "no_coin", "bad_change"}
    assert valid_df.count() + sum(reason_counts.values()) == odd.ledger_entries.count()


def test_ledger_load_writes_no_tables_when_coverage_check_fails(
    odd, warehouse, monkeypatch
):
    original = routing.review_cases
    monkeypatch.setattr(
        routing, "review_cases", lambda *args: original(*args).filter("user_id != 2")
    )
    with pytest.raises(routing.CoverageError):
        ledger_jobs.load_ledger(
            odd.ledger_entries, odd.export_files, odd.inspected_keys, warehouse
        )
    assert warehouse.written_tables() == []


def test_ledger_load_exports_review_queue(spark, odd_dir, run, warehouse):
    run(ledger.ledger_load)
    queue_df = ledger.review_queue(spark, odd_dir)
    exported_df = warehouse.export("review_queue").read()
    assert collect_sorted(exported_df) == collect_sorted(
        queue_df.selectExpr(*(f"string({c})" for c in queue_df.columns))
    )


def test_quote_load_skips_write_without_new_quotes(run, warehouse):
    assert run(quotes.held_ticker_quote_load).filter("is_new").count()
    version = warehouse.table(schemas.PRICES).version
    assert run(quotes.held_ticker_quote_load).filter("is_new").isEmpty()
    assert warehouse.table(schemas.PRICES).version == version


def test_incremental_quote_load_filters_by_series_id(spark, sample_dir):
    loaded_df = quotes.incremental_quote_load(spark, sample_dir, series_id=3).filter(
        "action != 'kept'"
    )
    assert len(set(collect_sorted(loaded_df, "asset", "currency"))) == 1


def test_refresh_resumed_after_each_stage_failure_matches_clean_run(
    odd, warehouse, monkeypatch
):
    as_of = date(2025, 7, 31)
    baseline_warehouse = Warehouse(odd.spark, load_time=LOAD_TIME)
    expected = collect_sorted(run_daily_refresh(odd, baseline_warehouse, as_of))
    original_write = Table._write
    failure_points = [("refresh_stages", "1"), ("quotations", "2"), ("earnings", "3")]

    def failing_write(table, df, draft):
        if (table.spec.name, draft.label[-1:]) in failure_points:
            failure_points.remove((table.spec.name, draft.label[-1:]))
            raise InterruptedError
        return original_write(table, df, draft)

    monkeypatch.setattr(Table, "_write", failing_write)
    for _ in range(len(failure_points)):
        with pytest.raises(InterruptedError):
            run_daily_refresh(odd, warehouse, as_of)
    for _ in range(2):
        assert collect_sorted(run_daily_refresh(odd, warehouse, as_of)) == expected
    for table in baseline_warehouse.written_tables():
        assert warehouse.table(table.spec).version == table.version
        assert collect_sorted(warehouse.table(table.spec).read()) == collect_sorted(
            table.read()
        )


def test_restatement_then_incremental_load_matches_full_rebuild(spark, warehouse):
    existing_df = builders.trades(
        spark,
        ("2024-01-10", "AAA", 10, 5, 0),
        ("2024-03-10", "AAA", -5, 9, 0),
        ("2024-01-10", "BBB", 1, 1, 0),
    )
    rows = [
        (1, 1, "10/2/2024", "AAA", "10", "7", "-"),
        (2, 1, "10/1/2024", "BBB", "1", "3", "-"),
    ]
    sheet_df = make_df(spark, schemas.TRADE_SHEET.ddl, rows)
    trade_jobs.bootstrap_trades(existing_df, warehouse)
    restated_df = trade_jobs.restate_backdated_trades(sheet_df, warehouse).loaded()
    assert collect_sorted(restated_df, "ticker", *STATE_COLUMNS) == [
        ("AAA", 6, 15),
        ("AAA", 6, 20),
    ]
    trades_df = trade_jobs.load_trade_sheet(sheet_df, warehouse).after()
    assert trades_df.count() == len(set(collect_sorted(trades_df, "trade_seq"))) == 5
    assert collect_sorted(
        trade_jobs.rebuild_cost_basis(trades_df, warehouse)
    ) == collect_sorted(trades_df)


def test_sheet_load_preserves_row_order_with_extreme_line_ids(spark, warehouse):
    trade_jobs.bootstrap_trades(
        builders.trades(spark, ("2024-01-10", "AAA", 1, 5, 0)), warehouse
    )
    rows = [
        (2**63 - 1, 1, "10/1/2024", "AAA", "100"),
        (-(2**63), 1, "10/1/2024", "AAA", "10"),
    ]
    result = trade_jobs.load_trade_sheet(
        make_df(spark, schemas.TRADE_SHEET.ddl, rows), warehouse
    )
    assert collect_sorted(result.after(), "trade_seq", "current_quantity") == [
        (1, 1),
        (2, 11),
        (3, 111),
    ]


def test_proposal_loads_as_correction_and_reviewed_key_clears_queue(spark, warehouse):
    legs = make_ledger_rows(
        (0, BUY, "BTC", 1.2e-7), (0, BUY, "BTC", 0.5), (0, SPEND, "BRL", -12345678.5)
    )
    cases_df = routing.review_cases(
        entries.get_valid_entries(make_df(spark, schemas.LEDGER_ENTRIES.ddl, legs))
    )
    reviewed_table = warehouse.table(schemas.REVIEWED_KEYS)
    assert (
        ledger_jobs.export_review_queue(
            cases_df, reviewed_table.read(), warehouse
        ).count()
        == 3
    )

    proposals_df = ledger_jobs.export_split_fills(
        cases_df, reviewed_table.read(), warehouse
    )
    result = swap_jobs.apply_corrections(
        warehouse.dataset("split_fill_files").read(), warehouse
    )
    assert collect_sorted(result.after(), *schemas.SWAP_COLUMNS) == collect_sorted(
        proposals_df, *schemas.SWAP_COLUMNS
    )

    swap_jobs.append_reviewed_keys(
        uploads(spark, "reviewed_ids", f"id\n{event_id(0)}"), warehouse
    )
    ledger_jobs.export_review_queue(cases_df, reviewed_table.read(), warehouse)
    assert warehouse.export("review_queue").read().isEmpty()


def test_reports_read_job_output_written_to_data_dir(spark, tmp_path):
    data_dir = builders.write_tables(tmp_path, odd_rows.generate_tables(seed=1))
    assert ("NEW",) not in collect_sorted(
        market.latest_quotes(spark, data_dir), "asset"
    )
    quotes.quote_backfill(spark, data_dir, output_dir=data_dir)
    assert ("NEW",) in collect_sorted(market.latest_quotes(spark, data_dir), "asset")
