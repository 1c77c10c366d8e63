"""Registry of streams by name, with the landing tables that each one reads."""

from __future__ import annotations

from lastro import schemas
from lastro.jobs.quotes import bootstrap_prices
from lastro.jobs.swaps import bootstrap_swaps
from lastro.sources.inputs import Inputs
from lastro.sources.warehouse import Warehouse
from lastro.streaming import ledger, positions, quotes, records
from lastro.streaming.landing import read_landing, read_raw_landing
from lastro.streaming.runtime import await_streams

# These streams read raw CSV and JSON files; the others read Parquet.
_RAW_STREAMS = {
    "raw_records": (
        records.start_records,
        schemas.EXPORT_FILES,
        schemas.QUOTE_PAYLOADS,
    ),
    "raw_quotes": (quotes.start_quotes, schemas.QUOTE_PAYLOADS),
    "raw_ledger": (ledger.start_ledger_uploads, schemas.EXPORT_FILES),
}
STREAMS = {
    **_RAW_STREAMS,
    "quotes": (quotes.start_quotes, schemas.QUOTE_PAYLOADS),
    "average_cost": (positions.start_average_cost, schemas.STOCK_TRADES),
    "position_values": (
        positions.start_position_values,
        schemas.STOCK_TRADES,
        schemas.QUOTATIONS,
    ),
    "ledger": (ledger.start_ledger, schemas.LEDGER_ENTRIES),
    "daily_earnings": (ledger.start_daily_earnings, schemas.LEDGER_ENTRIES),
    "review_backlog": (
        ledger.start_review_backlog,
        schemas.LEDGER_ENTRIES,
        schemas.INSPECTED_KEYS,
    ),
}


def run_stream(
    name: str,
    landing_dir: str,
    inputs: Inputs,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> None:
    """Run a stream over the files in `<landing_dir>/<table>` and wait for it to terminate.

    Tables shared with the batch jobs are bootstrapped from the inputs, as they are in those jobs.
    """
    start_fn, *landing_specs = STREAMS[name]
    read_fn = read_raw_landing if name in _RAW_STREAMS else read_landing
    source_dfs = [
        read_fn(inputs.spark, f"{landing_dir}/{spec.name}", spec)
        for spec in landing_specs
    ]
    if start_fn is quotes.start_quotes:
        bootstrap_prices(inputs.quotations, warehouse)
        source_dfs.append(inputs.quote_series)
    elif start_fn in (ledger.start_ledger, ledger.start_ledger_uploads):
        bootstrap_swaps(inputs.crypto_swaps, warehouse)
    await_streams(start_fn(*source_dfs, warehouse=warehouse, every=trigger_interval))
