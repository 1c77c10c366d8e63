"""Daily refresh job: load registered price series, then held tickers' prices, then the ledger."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lastro import schemas
from lastro.jobs import ledger, quotes, swaps
from lastro.jobs.summaries import read_holdings
from lastro.operators.keyed import union_all
from lastro.sources.inputs import Inputs
from lastro.sources.tables import LoadResult
from lastro.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _load_registered_series(
    inputs: Inputs, warehouse: Warehouse, as_of: date, label: str
) -> list[LoadResult]:
    quotes.bootstrap_prices(inputs.quotations, warehouse)
    series = inputs.quote_series
    payloads = inputs.quote_payloads
    return [quotes.load_series(series, payloads, warehouse, as_of, label=label)]


def _load_held_tickers(
    inputs: Inputs, warehouse: Warehouse, as_of: date, label: str
) -> list[LoadResult]:
    holdings = read_holdings(inputs.stock_trades, warehouse)
    return [
        quotes.load_held_tickers(
            holdings, inputs.quote_payloads, warehouse, as_of, label=label
        )
    ]


def load_ledger(
    inputs: Inputs, warehouse: Warehouse, label: str = ""
) -> list[LoadResult]:
    """Run the ledger stage, either standalone or as part of the daily refresh."""
    swaps.bootstrap_swaps(inputs.crypto_swaps, warehouse)
    reviewed_keys = warehouse.table(schemas.REVIEWED_KEYS).read_or(
        inputs.inspected_keys
    )
    return ledger.load_ledger(
        inputs.ledger_entries, inputs.export_files, reviewed_keys, warehouse, label
    )


def run_daily_refresh(
    inputs: Inputs, warehouse: Warehouse, as_of: date, run_id: str | None = None
) -> DataFrame:
    """Execute this run's unfinished stages and return the load counts for all stages.

    A run is identified by `run_id`, which defaults to the as-of date. Every write is labeled with
    its run and stage, so a restart skips completed stages. Within an interrupted stage, it skips
    tables already written and reports the counts from those earlier writes.
    """
    run_id = run_id or as_of.isoformat()
    stages: list[Callable[[str], list[LoadResult]]] = [
        lambda label: _load_registered_series(inputs, warehouse, as_of, label),
        lambda label: _load_held_tickers(inputs, warehouse, as_of, label),
        lambda label: load_ledger(inputs, warehouse, label),
    ]
    stage_log = warehouse.table(schemas.REFRESH_STAGES)
    for stage_number, stage in enumerate(stages, start=1):
        label = f"refresh_{run_id}_stage_{stage_number}"
        if stage_log.finished_load(label):
            log.info("Stage %d of run %s is already finished", stage_number, run_id)
            continue
        counts = union_all(result.counts() for result in stage(label))
        stage_counts = counts.withColumns(
            {"run_id": lit(run_id), "stage": lit(stage_number)}
        )
        stage_log.append(warehouse.stamp(stage_counts), label)
    report = (
        stage_log.read().filter(col("run_id") == run_id).drop("run_id", "processed_at")
    )
    return report.orderBy("stage", "table_name")
