"""Summary tables for incremental loads: latest date per series and latest state per position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lastro import schemas
from lastro.operators.stocks.cost_basis import STATE_COLUMNS, TRADE_ORDER
from lastro.operators.stocks.holdings import net_quantity
from lastro.schemas import POSITION_KEY, SERIES_KEY, TableSpec
from lastro.sources.summaries import SummaryTable
from lastro.sources.warehouse import Warehouse

_POSITION_SPEC_BY_TRADE_SPEC = {
    schemas.TRADES: schemas.POSITIONS,
    schemas.LEGACY_TRADES: schemas.LEGACY_POSITIONS,
}


def get_series_date_summary(warehouse: Warehouse) -> SummaryTable:
    """Return the summary of the latest stored `quote_date` per series, including null prices."""
    return SummaryTable(
        warehouse.table(schemas.PRICES),
        warehouse.table(schemas.SERIES_DATES),
        describe=lambda prices: prices.select(*SERIES_KEY, "quote_date"),
        combine=lambda dates: dates.groupBy(*SERIES_KEY).agg(
            F.max("quote_date").alias("quote_date")
        ),
    )


def get_position_summary(
    warehouse: Warehouse, trades: TableSpec = schemas.TRADES
) -> SummaryTable:
    """Return the summary of each position's latest trade, post-trade state and net `quantity`.

    The net quantity sums the stored rows. The state can differ because it also reflects trades
    overwritten by key. `highest_seq` lets the next load continue the trade sequence numbers.
    """
    source = warehouse.table(trades)
    target = warehouse.table(_POSITION_SPEC_BY_TRADE_SPEC[trades])
    return SummaryTable(source, target, _to_position_rows, _merge_position_summaries)


def read_latest_quote_dates(quotations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read each series' latest date, falling back to `quotations` if there is no price table."""
    summary = get_series_date_summary(warehouse)
    return summary.read() if summary.source.version else quotations


def read_holdings(trades: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read the position summary, falling back to `trades` if there is no trade table.

    In both cases, the quantities sum to each position's holding.
    """
    summary = get_position_summary(warehouse)
    return summary.read() if summary.source.version else trades


def _to_position_rows(trades: DataFrame) -> DataFrame:
    highest_seq = col("trade_seq").alias("highest_seq")
    return trades.select(
        *POSITION_KEY, *TRADE_ORDER, *STATE_COLUMNS, "quantity", highest_seq
    )


def _merge_position_summaries(summaries: DataFrame) -> DataFrame:
    per_position = summaries.groupBy(*POSITION_KEY).agg(
        F.max(struct(*TRADE_ORDER, *STATE_COLUMNS)).alias("last"),
        net_quantity(),
        F.max("highest_seq").alias("highest_seq"),
    )
    return per_position.select(*POSITION_KEY, "last.*", "quantity", "highest_seq")
