"""Earliest-deadline-first block scheduling, using window functions instead of a sequential scan.

A block never waits for a lower-priority one. The higher-priority half of the blocks therefore
occupies the same slots regardless of the other half and of its own internal order: the slots at
which any of its blocks is pending. A running count of releases minus slots identifies them. Each
half then has its own slots and is bisected recursively until one block and one slot remain. The
result is identical to assigning the slots sequentially.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, shiftright

from lastro.llm.frames import with_prefix_sums
from lastro.operators.ordered import SEGMENT, OrderedGroups, get_max_group_rows
from lastro.session import saved

_BISECTIONS_PER_SHUFFLE = 6


def assign_slots_by_priority(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each slot the highest-priority pending block, returning (`urgency`, `slot`) rows.

    `blocks` has a `release` time and an `urgency` rank starting at 0, the highest priority. The
    release times must leave none of the first `n_blocks` slots empty.
    """
    spark = blocks.sparkSession
    slots = spark.range(n_blocks).selectExpr(
        "id AS time", "true AS is_slot", "0L AS urgency"
    )
    # A slot's urgency is that of its assigned block. Each bisection determines one more bit of it.
    events = blocks.selectExpr("release AS time", "false AS is_slot", "urgency").union(
        slots
    )
    bits = range(max(n_blocks - 1, 0).bit_length())[::-1]
    max_rows = get_max_group_rows(spark)
    segmented_bits = [bit for bit in bits if min(4 << bit, 2 * n_blocks) > max_rows]

    order = ["time", "is_slot"]
    if segmented_bits:
        numbered = with_prefix_sums(events, [*order, "urgency"], number=lit(1))
        events = saved(
            numbered.selectExpr(*events.columns, f"number DIV {max_rows} AS {SEGMENT}")
        )
    for bit in segmented_bits:
        groups = OrderedGroups(
            _with_prefix_group(events, bit), ["set"], order, is_split=True
        )
        events = saved(_bisect_groups(groups, bit))
    for bit_batch in batched(bits[len(segmented_bits) :], _BISECTIONS_PER_SHUFFLE):
        events = _with_prefix_group(events, bit_batch[0], "task").repartition("task")
        for bit in bit_batch:
            events = _bisect_groups(
                OrderedGroups(_with_prefix_group(events, bit), ["task", "set"], order),
                bit,
            )
    return events.filter("is_slot").selectExpr("urgency", "time AS slot")


def _with_prefix_group(
    events: DataFrame, bit: int, output_column: str = "set"
) -> DataFrame:
    """Add a group key shared by blocks and slots whose urgency matches in all bits above `bit`."""
    return events.withColumn(output_column, shiftright("urgency", bit + 1))


def _bisect_groups(groups: OrderedGroups, bit: int) -> DataFrame:
    """Assign slots with no pending higher-priority block to each group's lower-priority half."""
    delta = expr(f"IF(is_slot, -1L, 1L - getbit(urgency, {bit}))")
    with_prior_balance = groups.running_sum(balance=delta).with_columns(
        balance=col("balance") - delta
    )
    events = with_prior_balance.running_min(lowest=col("balance")).rows
    updated_urgency = expr(
        f"IF(is_slot AND balance = lowest, urgency + {1 << bit}L, urgency)"
    )
    return events.withColumn("urgency", updated_urgency).drop(
        "set", "balance", "lowest"
    )
