"""Streams that update stock positions as trades and prices arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, greatest, max_by
from pyspark.sql.streaming import StreamingQuery

from lastro import schemas
from lastro.operators.keyed import lookup, union_all
from lastro.operators.quotes.prices import latest_value, get_share_prices
from lastro.operators.stocks.cost_basis import STATE_COLUMNS, continue_in_arrival_order
from lastro.operators.stocks.holdings import net_quantity
from lastro.schemas import POSITION_KEY
from lastro.session import checkpointed
from lastro.sources.warehouse import Warehouse
from lastro.streaming.runtime import MicroBatch, start_stream


def start_average_cost(
    trades: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Record each incoming trade with its position's resulting average cost and holding.

    Trades should arrive in `trade_seq` order; a late or duplicate trade flags its position for a
    rebuild. State is stored in a table instead of Spark's group state, so each micro-batch reuses
    the batch jobs' computation, which splits a skewed position across many tasks.
    """
    return [
        start_stream(trades, "average_cost", warehouse, _write_costed_trades, every)
    ]


def find_positions_to_rebuild(warehouse: Warehouse) -> DataFrame:
    """Return the positions whose state was invalidated by a back-dated, late or duplicate trade."""
    return (
        warehouse.table(schemas.LIVE_POSITIONS)
        .read()
        .filter("needs_rebuild")
        .select(*POSITION_KEY)
    )


def _write_costed_trades(batch: MicroBatch) -> None:
    """Write the trades, then derive position state from them, so a failure in between is safe."""
    positions_table = batch.warehouse.table(schemas.LIVE_POSITIONS)
    trades_table = batch.warehouse.table(schemas.ARRIVED_TRADES)
    state_df = checkpointed(
        positions_table.read_matching(batch.rows.select(*POSITION_KEY))
    )
    costed_df = trades_table.append(
        continue_in_arrival_order(batch.rows, state_df), batch.label
    ).loaded()

    new_state_df = costed_df.groupBy(*POSITION_KEY).agg(
        *(max_by(name, "trade_seq").alias(name) for name in STATE_COLUMNS),
        F.max("trade_date").alias("trade_date"),
        bool_or("back_dated").alias("back_dated"),
        F.min("trade_seq").alias("first_seq"),
        F.max("trade_seq").alias("last_seq"),
        (count("*") > count_distinct("trade_seq")).alias("repeats"),
    )
    out_of_order = col("first_seq") <= col("last_trade_seq")
    updates_df = new_state_df.join(
        state_df.drop(*STATE_COLUMNS), list(POSITION_KEY), "left"
    ).withColumns(
        {
            "latest_trade_date": greatest("latest_trade_date", "trade_date"),
            "last_trade_seq": greatest("last_trade_seq", "last_seq"),
            "needs_rebuild": greatest(
                "needs_rebuild", "back_dated", "repeats", out_of_order
            ),
        }
    )
    positions_table.upsert(updates_df, label=batch.label)


def start_position_values(
    trades: DataFrame,
    quotations: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Mark open positions to market at the latest BRL price, however the two streams interleave.

    A single aggregation holds both kinds of state: the quantity per user and ticker, and the
    latest quote per ticker, stored under a null `user_id`.
    """
    events_df = union_all(
        [trades.select(*POSITION_KEY, "quantity"), get_share_prices(quotations)]
    )
    updates_df = events_df.groupBy(*POSITION_KEY).agg(
        net_quantity(), F.max("quote_date").alias("quote_date"), latest_value()
    )
    return [
        start_stream(
            updates_df,
            "position_values",
            warehouse,
            _write_position_values,
            every,
            stateful=True,
        )
    ]


def _write_position_values(batch: MicroBatch) -> None:
    prices_table = batch.warehouse.table(schemas.LIVE_PRICES)
    values_table = batch.warehouse.table(schemas.POSITION_VALUES)
    is_quote = col("user_id").isNull()
    new_prices_df = prices_table.upsert(
        batch.rows.filter(is_quote), label=batch.label
    ).loaded()
    traded_df = batch.rows.filter(~is_quote).select(*POSITION_KEY, "quantity")
    repriced_df = values_table.read_matching(new_prices_df.select("ticker")).select(
        *traded_df.columns
    )
    repriced_only_df = repriced_df.join(traded_df, list(POSITION_KEY), "left_anti")
    changed_df = lookup(
        traded_df.unionByName(repriced_only_df), prices_table.read(), ["ticker"]
    )
    valued_df = changed_df.withColumn(
        "market_value", col("quantity") * col("quote_value")
    )
    values_table.upsert(valued_df, delete_where=col("quantity") <= 0, label=batch.label)
