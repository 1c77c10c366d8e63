"""Incremental loading of newly entered trades into the stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lastro.operators.keyed import keep_last_per_key, lookup, union_all
from lastro.operators.ordered import with_global_row_number
from lastro.operators.stocks import cost_basis
from lastro.operators.stocks.cost_basis import COST_INPUT_COLUMNS, STATE_COLUMNS
from lastro.schemas import POSITION_KEY
from lastro.session import checkpointed

_MAX_LONG = 2**63 - 1
_TRADE_COLUMNS = (*COST_INPUT_COLUMNS, "line_id")


def find_new_trades(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], last_seq: int
) -> DataFrame:
    """Return incoming trades whose key is not yet stored, with a `trade_seq` after `last_seq`.

    `incoming` is ordered by `line_id`, which is offset, or renumbered if offsetting would overflow
    a long. Skipping stored keys makes the load idempotent.
    """
    new_trades = checkpointed(
        incoming.join(stored.select(*key), list(key), "left_anti")
    )
    min_id, max_id = (
        line_id or 0
        for line_id in new_trades.agg(F.min("line_id"), F.max("line_id")).first()
    )
    if max(last_seq, 0) + (max_id - min_id) < _MAX_LONG:
        numbered = new_trades.withColumn("place", col("line_id") - min_id + 1)
    else:
        numbered = with_global_row_number(new_trades, "line_id", "place")
    return numbered.withColumn("trade_seq", col("place") + last_seq).select(
        *_TRADE_COLUMNS
    )


def build_appended_trades(
    new_trades: DataFrame, states: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build the rows to append, resuming the cost basis from the latest stored `states`."""
    return _deduplicate_trades(cost_basis.continue_cost_basis(new_trades, states), key)


def restate_trades(
    new_trades: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Recompute the cost basis of positions with back-dated trades and return the rows to upsert.

    Only positions with a stored trade dated after a new one are replayed. The result contains their
    new trades and their stored trades dated after the earliest new one.
    """
    first_new = new_trades.groupBy(*POSITION_KEY).agg(
        F.min("trade_date").alias("first_new_date")
    )
    last_stored = stored.groupBy(*POSITION_KEY).agg(
        F.max("trade_date").alias("last_stored_date")
    )
    affected_positions = (
        first_new.join(last_stored, list(POSITION_KEY))
        .filter(col("first_new_date") < col("last_stored_date"))
        .drop("last_stored_date")
    )
    combined = union_all(
        [stored.select(*_TRADE_COLUMNS), new_trades.withColumn("is_new", lit(True))]
    )
    histories = checkpointed(
        lookup(combined, affected_positions, POSITION_KEY, "inner")
    )
    replayed = cost_basis.with_cost_basis(histories)
    is_affected = col("trade_date") > col("first_new_date")
    return _deduplicate_trades(replayed.filter(col("is_new") | is_affected), key)


def _deduplicate_trades(trades: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the last trade per key. Dropped duplicates still count toward the position state."""
    return keep_last_per_key(
        trades.select(*_TRADE_COLUMNS, *STATE_COLUMNS), key, ["trade_seq"]
    )
