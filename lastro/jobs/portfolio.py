"""Portfolio-level jobs: monthly balances and the journal."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastro import schemas
from lastro.jobs.trades import preview_income_table
from lastro.operators.exchanges import entries, events
from lastro.operators.exchanges.withdrawals import check_withdrawals
from lastro.operators.keyed import merge_by_key
from lastro.operators.portfolio import journal
from lastro.operators.portfolio.allocation import validate_allocation_sheet
from lastro.schemas import EVENT_KEY, SWAP_COLUMNS
from lastro.session import run_in_parallel, intermediates, saved, unsorted_folders
from lastro.sources import layouts
from lastro.sources.inputs import Inputs
from lastro.sources.tables import LoadResult
from lastro.sources.uploads import parse_uploads
from lastro.sources.warehouse import Warehouse


def bootstrap_allocations(allocations: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the monthly balances table from historical `allocations` if it does not exist."""
    warehouse.table(schemas.BALANCES).start_from(lambda: allocations)


def load_allocation_sheet(sheet: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Upsert manually entered monthly balances. New amounts overwrite stored ones, even if null."""
    balances, rejected = validate_allocation_sheet(sheet)
    result, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.table(schemas.BALANCES).upsert(warehouse.stamp(balances)),
        lambda: warehouse.quarantine("allocation_sheet_rows").replace(rejected),
    )
    return result


def write_journal(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the journal from all records, including pending ledger and income rows."""
    table = warehouse.table(schemas.JOURNAL)
    with intermediates(warehouse.spark):
        with_balances = journal.with_day_end_balances(saved(_build_movements(inputs)))
        with unsorted_folders(warehouse.spark):
            table.replace(with_balances)
    return table.read()


def _build_movements(inputs: Inputs) -> DataFrame:
    operations = (
        *events.SWAP_SOURCE_OPERATIONS,
        *entries.REWARD_OPERATIONS,
        entries.DEPOSIT,
    )
    valid_entries = entries.get_valid_entries(inputs.ledger_entries, *operations)
    summaries = saved(events.summarize_events(valid_entries))
    swap_sources = (inputs.crypto_swaps, events.unified_swaps(summaries))
    return journal.build_movements(
        trades=inputs.stock_trades,
        incomes=preview_income_table(inputs),
        swaps=merge_by_key(
            [swaps.select(*SWAP_COLUMNS) for swaps in swap_sources], EVENT_KEY
        ),
        earnings=events.extract_earnings(summaries),
        deposits=events.extract_fiat_deposits(summaries),
        withdraws=check_withdrawals(
            parse_uploads(inputs.export_files, layouts.WITHDRAWALS)
        ).accepted,
    )
