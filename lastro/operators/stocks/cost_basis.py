"""Average cost and quantity held per position (one user's trades in one ticker)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, struct, when

from lastro.functions.amounts import zero_if_null
from lastro.operators.average_cost import with_average_cost
from lastro.operators.keyed import union_all
from lastro.operators.ordered import OrderedGroups, get_max_group_rows
from lastro.schemas import POSITION_KEY

TRADE_ORDER = ("trade_date", "trade_seq")
STATE_COLUMNS = ("avg_price", "current_quantity")
COST_INPUT_COLUMNS = (*POSITION_KEY, *TRADE_ORDER, "quantity", "price", "taxes")


def build_position_histories(
    trades: DataFrame,
    order_cols: Sequence[str] = TRADE_ORDER,
    states: DataFrame | None = None,
) -> OrderedGroups:
    """Group trades by position, prepending each position's saved state if `states` is given.

    The last of `order_cols` is the load sequence number. Oversized positions are split by the
    leading columns and by ranges of that number. It is unique, so no segment exceeds the row limit.
    """
    *leading_cols, seq_col = order_cols
    seq_bucket = floor(col(seq_col) / get_max_group_rows(trades.sparkSession)).alias(
        "stretch"
    )
    df = trades if states is None else _with_opening_rows(trades, states)
    return OrderedGroups.of(
        df, POSITION_KEY, order_cols, struct(*leading_cols, seq_bucket), sized_by=trades
    )


def with_cost_basis(trades: DataFrame) -> DataFrame:
    """Add `avg_price` and `current_quantity` after each trade, starting every position at 0."""
    return _apply_cost_rule(build_position_histories(trades))


def compute_report_cost_basis(trades: DataFrame) -> DataFrame:
    """Apply `with_cost_basis` to only the columns that reports use."""
    return with_cost_basis(trades.select(*COST_INPUT_COLUMNS))


def continue_cost_basis(
    trades: DataFrame, states: DataFrame, show_start: bool = False
) -> DataFrame:
    """Compute the cost basis incrementally from saved `states`, one per position.

    If `show_start` is set, also add the initial state as `start_avg_price` and `start_quantity`.
    """
    histories = build_position_histories(
        trades, states=states.select(*POSITION_KEY, *STATE_COLUMNS)
    )
    if not show_start:
        return _resume_from_saved_state(histories)
    saved_state = when(
        col("_saved_average").isNotNull(), struct("_saved_average", "quantity")
    )
    start_cols = {
        "start_avg_price": zero_if_null("_saved._saved_average"),
        "start_quantity": zero_if_null("_saved.quantity"),
    }
    return (
        _resume_from_saved_state(histories.running_max(_saved=saved_state))
        .withColumns(start_cols)
        .drop("_saved")
    )


def continue_in_arrival_order(trades: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the cost basis from saved `states` in load order, regardless of trade date.

    `back_dated` flags a trade that arrives after one with a later date. To detect this, `states`
    must include each position's `latest_trade_date`.
    """
    dated_states = states.select(
        *POSITION_KEY, *STATE_COLUMNS, col("latest_trade_date").alias("trade_date")
    )
    histories = build_position_histories(trades, ["trade_seq"], dated_states)
    histories = histories.running_max(back_dated=col("trade_date"))
    return _resume_from_saved_state(
        histories.with_columns(back_dated=col("back_dated") > col("trade_date"))
    )


def compute_final_states(trades: DataFrame) -> DataFrame:
    """Return each position's last trade by date and load order, with the resulting state."""
    histories = build_position_histories(trades.select(*COST_INPUT_COLUMNS))
    return _apply_cost_rule(histories, last_only=True).select(
        *POSITION_KEY, *TRADE_ORDER, *STATE_COLUMNS
    )


def position_at_cost() -> Column:
    return col("avg_price") * col("current_quantity") + 0.0


def _with_opening_rows(trades: DataFrame, states: DataFrame) -> DataFrame:
    """Add each traded position's saved state as a row that sorts before its trades.

    Shuffling the state together with the trades avoids a skewed join on hot positions.
    """
    traded_states = states.join(
        trades.select(*POSITION_KEY).distinct(), list(POSITION_KEY), "left_semi"
    )
    column_mapping = {"avg_price": "_saved_average", "current_quantity": "quantity"}
    return union_all([trades, traded_states.withColumnsRenamed(column_mapping)])


def _resume_from_saved_state(histories: OrderedGroups) -> DataFrame:
    saved_avg = col("_saved_average")
    return (
        _apply_cost_rule(histories, saved_avg)
        .filter(saved_avg.isNull())
        .drop("_saved_average")
    )


def _apply_cost_rule(
    histories: OrderedGroups,
    opening_average: Column | None = None,
    last_only: bool = False,
) -> DataFrame:
    quantity = col("quantity")
    return with_average_cost(
        histories,
        units=quantity,
        is_purchase=quantity > 0,
        cost=col("price") * quantity,
        fee=col("taxes"),
        opening_average=opening_average,
        last_only=last_only,
    )
