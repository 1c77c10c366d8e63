"""Jobs that maintain the trade table, including its running cost basis, and the income table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lastro import schemas
from lastro.jobs import summaries
from lastro.jobs.uploads import process_uploads, typed_uploads
from lastro.operators.keyed import merge_by_key
from lastro.operators.stocks import cost_basis, history, new_trades, sheets
from lastro.schemas import TableSpec
from lastro.session import run_in_parallel, intermediates, saved
from lastro.sources import layouts
from lastro.sources.inputs import Inputs
from lastro.sources.summaries import SummaryTable
from lastro.sources.tables import LoadResult, Table
from lastro.sources.uploads import numbered_upload_rows
from lastro.sources.warehouse import Warehouse


def bootstrap_trades(trades: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the trade table from previously loaded `trades` if it does not exist."""
    table = warehouse.table(schemas.TRADES)
    if not table.version:
        _overwrite_with_cost_basis(trades, table)


def rebuild_cost_basis(trades: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the trade table with `trades`, recomputing the cost basis, and return it.

    `trades` may be the table itself. Each row keeps its load timestamp.
    """
    table = warehouse.table(schemas.TRADES)
    _overwrite_with_cost_basis(trades.drop(*cost_basis.STATE_COLUMNS), table)
    summaries.get_position_summary(warehouse).refresh()
    return table.read()


def load_trade_sheet(
    sheet: DataFrame, warehouse: Warehouse, key: Sequence[str] = ()
) -> LoadResult:
    """Incrementally load the sheet's new trades, continuing from each position's latest state.

    A new table can use a custom `key` made of the sheet's parsed columns. Including `line_id`
    preserves identical trades made on the same day.
    """
    parsed, rejected = sheets.check_trade_sheet(sheet)
    if key:
        if not set(schemas.POSITION_KEY) <= set(key) <= set(parsed.columns):
            allowed = f"user_id, ticker and any others of {parsed.columns}"
            raise ValueError(
                f"trades cannot be keyed by {list(key)}; a key has {allowed}"
            )
        warehouse.choose_keys({schemas.TRADES: key})
    load_result, _ = run_in_parallel(
        warehouse.spark,
        lambda: _add_trades(parsed, schemas.TRADES, warehouse),
        lambda: warehouse.quarantine("trade_sheet_rows").replace(rejected),
    )
    return load_result


def load_legacy_trades(
    files: DataFrame, spec: TableSpec, warehouse: Warehouse
) -> LoadResult:
    """Load trades from headerless Brazilian-format files into a trade table, in file order."""

    def write_trades(parsed: DataFrame) -> LoadResult:
        return _add_trades(
            parsed.withColumnRenamed("entry_no", "line_id"), spec, warehouse
        )

    layout = layouts.LEGACY_TRADES
    validate = sheets.check_legacy_trades
    return process_uploads(
        files, layout, validate, write_trades, warehouse, read=numbered_upload_rows
    )


def cleanse_legacy_sheets(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the parsed trades from legacy portfolio sheet exports without storing them."""
    return typed_uploads(
        files, layouts.LEGACY_SHEET, sheets.check_legacy_sheet, warehouse
    )


def consolidate_history(
    existing: DataFrame, sheet: DataFrame, files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the trade table by merging the existing, sheet and uploaded trades.

    Trades are deduplicated across sources and all states are recomputed. `existing` may be the
    table itself. Returns the table with each trade's `origin` and `dropped_copies`, which the
    `trade_origins` dataset records for all trades except existing ones that had no duplicate.
    """
    table = warehouse.table(schemas.TRADES)
    spark = warehouse.spark
    if set(table.spec.key) != set(schemas.TRADE_KEY):
        raise ValueError(
            "This would drop equal trades that the table's own key tells apart"
        )
    sheet_trades, rejected = sheets.check_trade_sheet(sheet)
    legacy_csv_trades, legacy_sheet_trades, _ = run_in_parallel(
        spark,
        lambda: typed_uploads(
            files, layouts.LEGACY_TRADES, sheets.check_legacy_trades, warehouse
        ),
        lambda: cleanse_legacy_sheets(files, warehouse),
        lambda: warehouse.quarantine("trade_sheet_rows").replace(rejected),
    )
    other_sources = {
        "sheet": (warehouse.stamp(sheet_trades), ["line_id"]),
        "legacy_csv": (warehouse.stamp(legacy_csv_trades), schemas.FILE_ORDER),
        "legacy_sheet": (warehouse.stamp(legacy_sheet_trades), schemas.FILE_ORDER),
    }
    defaults = {"origin": history.STORED, "dropped_copies": 0}
    with intermediates(spark):
        merged = history.merge_trade_history(existing, other_sources)
        non_default = merged.filter(
            (col("origin") != history.STORED) | (col("dropped_copies") > 0)
        )
        trades, origins = run_in_parallel(
            spark,
            lambda: rebuild_cost_basis(merged.drop(*defaults), warehouse),
            lambda: warehouse.dataset("trade_origins").replace(
                non_default.select("trade_seq", *defaults)
            ),
        )
    return trades.join(origins, "trade_seq", "left").fillna(defaults)


def restate_backdated_trades(sheet: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Recompute and upsert the positions that have backdated trades in the sheet.

    Their new trades are stored along with the restated ones, so a subsequent `load_trade_sheet`
    adds only the remaining trades. Other positions are left unchanged.
    """
    table = warehouse.table(schemas.TRADES)
    with intermediates(warehouse.spark):
        positions = summaries.get_position_summary(warehouse)
        new_rows = _find_new_trades(sheets.check_trade_sheet(sheet).accepted, positions)
        existing = table.read_matching(new_rows.select(*schemas.POSITION_KEY))
        restated = new_trades.restate_trades(new_rows, existing, table.spec.key)
        load_result = table.upsert(warehouse.stamp(restated))
    positions.refresh()
    return load_result


def write_position_snapshot(
    trades: DataFrame, as_of: date, warehouse: Warehouse
) -> DataFrame:
    """Write and return a snapshot of each position's state, including trades through `as_of`."""
    states = cost_basis.compute_final_states(trades.filter(col("trade_date") <= as_of))
    table = warehouse.table(schemas.POSITION_SNAPSHOT)
    table.replace(warehouse.stamp(states.withColumn("snapshot_date", lit(as_of))))
    return table.read()


def load_income_sheet(sheet: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Upsert the dividend and income sheet into the income table."""
    payments, rejected = sheets.check_income_sheet(sheet)
    load_result, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.table(schemas.INCOMES).upsert(warehouse.stamp(payments)),
        lambda: warehouse.quarantine("income_sheet_rows").replace(rejected),
    )
    return load_result


def preview_income_table(inputs: Inputs) -> DataFrame:
    """Return the income table with the current sheet merged in, without writing it."""
    payments = sheets.check_income_sheet(inputs.income_sheet).accepted
    table = inputs.kept(schemas.INCOMES)
    if not table.version:
        return payments
    return merge_by_key(
        [table.read().select(*payments.columns), payments], schemas.INCOME_KEY
    )


def _overwrite_with_cost_basis(trades: DataFrame, table: Table) -> None:
    with intermediates(table.spark):
        # Materialize so that sampling for the table's key ranges does not recompute the cost basis.
        table.replace(saved(cost_basis.with_cost_basis(trades)))


def _add_trades(
    incoming: DataFrame, spec: TableSpec, warehouse: Warehouse
) -> LoadResult:
    """Add new trades, reading history only for incoming keys and states from the summary."""
    table = warehouse.table(spec)
    positions = summaries.get_position_summary(warehouse, spec)
    with intermediates(warehouse.spark):
        new_rows = _find_new_trades(incoming, positions)
        states = positions.table.read_matching(new_rows.select(*schemas.POSITION_KEY))
        appended = new_trades.build_appended_trades(new_rows, states, table.spec.key)
        load_result = table.upsert(warehouse.stamp(appended))
    positions.refresh(added=load_result)
    return load_result


def _find_new_trades(incoming: DataFrame, positions: SummaryTable) -> DataFrame:
    """Return trades missing from the summary's source table, continuing its sequence numbers."""
    key = positions.source.spec.key

    def lookup_existing() -> tuple[DataFrame, DataFrame]:
        materialized = saved(incoming)
        return materialized, positions.source.read_matching(materialized.select(*key))

    (materialized, existing), last_seq = run_in_parallel(
        incoming.sparkSession,
        lookup_existing,
        lambda: positions.refresh().highest("highest_seq"),
    )
    return new_trades.find_new_trades(materialized, existing, key, last_seq or 0)
