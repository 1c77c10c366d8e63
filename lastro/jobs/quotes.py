"""Jobs that maintain the price table."""

from __future__ import annotations

import logging
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from lastro import schemas
from lastro.jobs.summaries import get_series_date_summary
from lastro.operators.quotes import loading
from lastro.operators.stocks.holdings import get_held_tickers
from lastro.session import run_in_parallel, intermediates, saved
from lastro.sources.payloads import (
    EQUITIES,
    check_payloads,
    readable_quotes,
    find_invalid_payloads,
)
from lastro.sources.tables import LoadResult
from lastro.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def bootstrap_prices(quotations: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the price table from historical `quotations` if it does not exist."""
    warehouse.table(schemas.PRICES).start_from(lambda: quotations)


def upsert_prices(
    quotes: DataFrame, warehouse: Warehouse, **options: Any
) -> LoadResult:
    """Run `Table.upsert` on the price table, then refresh each series' latest date."""
    date_summary = get_series_date_summary(warehouse)
    result = date_summary.source.upsert(quotes, **options)
    date_summary.refresh(added=result)
    return result


def quarantine_payloads(payloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine payloads, including their bodies, that yield no quotes or parse only partially."""
    return warehouse.quarantine("payloads").replace(find_invalid_payloads(payloads))


def load_series(
    series: DataFrame,
    payloads: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    start_date: date | None = None,
    label: str = "",
) -> LoadResult:
    """Upsert each series' quotes from its resume date, or from `start_date`, through `as_of`.

    Invalid payloads for these series are quarantined.
    """
    if completed_load := warehouse.table(schemas.PRICES).finished_load(label):
        return completed_load
    with intermediates(warehouse.spark):
        (quotes, invalid_payloads), _ = run_in_parallel(
            warehouse.spark,
            lambda: check_payloads(loading.filter_payloads_by_series(payloads, series)),
            get_series_date_summary(warehouse).refresh,
        )
        result, _ = run_in_parallel(
            warehouse.spark,
            lambda: _load(series, quotes, warehouse, as_of, start_date, label),
            lambda: warehouse.quarantine("payloads").replace(invalid_payloads),
        )
    return result


def load_held_tickers(
    holdings: DataFrame,
    payloads: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    start_date: date | None = None,
    label: str = "",
) -> LoadResult:
    """Upsert BRL prices for every held ticker, whether or not it is registered as a series.

    `holdings` can be trades or any other rows whose quantities sum to each position's holding.
    """
    if completed_load := warehouse.table(schemas.PRICES).finished_load(label):
        return completed_load
    with intermediates(warehouse.spark):
        series, _ = run_in_parallel(
            warehouse.spark,
            lambda: saved(loading.build_held_ticker_series(get_held_tickers(holdings))),
            get_series_date_summary(warehouse).refresh,
        )
        quotes = readable_quotes(
            loading.filter_payloads_by_series(payloads, series), [EQUITIES]
        )
        return _load(series, quotes, warehouse, as_of, start_date, label)


def _load(
    series: DataFrame,
    valid_quotes: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    start_date: date | None,
    label: str,
) -> LoadResult:
    windows = loading.build_fetch_windows(
        series, get_series_date_summary(warehouse).read(), as_of, start_date
    )
    quotes = saved(loading.select_quotes_in_windows(valid_quotes, windows))
    if quotes.isEmpty():
        log.info("No quotes to load through %s", as_of)
        return warehouse.table(schemas.PRICES).skipped_load()
    return upsert_prices(warehouse.stamp(quotes), warehouse, label=label)
