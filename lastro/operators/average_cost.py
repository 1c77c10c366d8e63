"""Running weighted-average cost for both shares and coins.

Every movement updates the holding, which may become negative. A purchase sets the average to
`(old average * old holding + cost + fee) / new holding`, or to 0 if the new holding is not
positive. Any other movement leaves the average unchanged, even when it closes the position.

The holding is a running sum. Given the holding, each movement is an affine function (a "step") of
the previous average, and so is any sequence of movements. Each history is therefore split into
bounded blocks. `aggregate` composes each block into a single step, a prefix scan of those steps
gives each block's opening average, and a second `aggregate` applies the block's steps from there.
Very long histories are split into segments across tasks, which are combined in the same way. No
Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    inline_outer,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from lastro.functions.amounts import zero_if_null
from lastro.operators.keyed import keep_last_per_key
from lastro.operators.ordered import SEGMENT, OrderedGroups
from lastro.operators.running import with_unrounded_holding

# Maximum rows per block array. Per-row cost grows with both block size and block count.
BLOCK_STEPS = 512

# A step maps the average to (average * weight + cost + fee) / divisor.
_STEP_COLUMNS = ("_weight", "_cost", "_fee", "_divisor")
_CHANGES_AVERAGE = "_weight != 1 OR _cost != 0 OR _fee != 0 OR _divisor != 1"


def with_average_cost(
    movements: OrderedGroups,
    units: Column,
    is_purchase: Column,
    cost: Column,
    fee: Column,
    opening_average: Column | None = None,
    last_only: bool = False,
) -> DataFrame:
    """Add `avg_price` and `current_quantity`, the state after each movement.

    Also adds `movement_no`, the 1-based row number within each group. With `last_only`, only each
    group's last movement is returned, and earlier ones that do not change the average are skipped.

    A row with a non-null `opening_average` restores a saved state: its units are the saved
    holding, and the average is set to the saved value regardless of the holding's sign.
    """
    holdings = with_unrounded_holding(movements, units)
    held_before = col("held_before")
    held_after = col("held_after")

    reset_value = when(is_purchase & (held_after <= 0), 0.0)
    if opening_average is not None:
        reset_value = coalesce(opening_average, reset_value)
    updates_average = is_purchase & reset_value.isNull()
    steps = holdings.with_columns(
        _weight=when(updates_average, held_before)
        .when(reset_value.isNull(), 1.0)
        .otherwise(0.0),
        _cost=when(updates_average, cost).otherwise(zero_if_null(reset_value)),
        _fee=when(updates_average, fee).otherwise(0.0),
        _divisor=when(updates_average, held_after).otherwise(1.0),
    )

    start = lit(0.0)
    if steps.is_split:
        steps = steps.with_segment_values(
            _compute_segment_start_averages(steps.cut_groups())
        )
        start = zero_if_null("_start")
    columns = [
        *(name for name in movements.rows.columns if name != SEGMENT),
        "movement_no",
    ]
    with_averages = _apply_steps(steps, start, [*columns, "held_after"], last_only)
    states = with_averages.select(
        *columns, "avg_price", held_after.alias("current_quantity")
    )
    if last_only and steps.is_split:
        return keep_last_per_key(states, steps.keys, ["movement_no"])
    return states


def _apply_steps(
    steps: OrderedGroups, start: Column, columns: list[str], last_only: bool = False
) -> DataFrame:
    """Apply each group's or segment's steps to `start`, returning `columns` and `avg_price`."""
    passthrough_columns = [name for name in columns if name not in steps.parts]
    blocks = _group_steps_into_blocks(steps, start, passthrough_columns, last_only)
    block_window = Window.partitionBy(*steps.parts).orderBy("_block")
    block_step = when(~col("_is_last"), _compose_steps(col("_steps")))
    preceding_steps = collect_list(block_step).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_preceding = blocks.withColumn("_earlier", preceding_steps)
    opening_average = aggregate("_earlier", "_start", _apply_step)
    if last_only:
        closing_average = aggregate("_steps", opening_average, _apply_step)
        final_columns = {
            "_move": element_at("_steps", -1),
            "avg_price": closing_average,
        }
        with_averages = with_preceding.filter("_is_last").withColumns(final_columns)
    else:
        running_averages = aggregate(
            "_steps",
            array(opening_average),
            lambda acc, step: concat(
                acc, array(_apply_step(element_at(acc, -1), step))
            ),
            lambda acc: F.slice(acc, 2, BLOCK_STEPS),
        )
        block_results = with_preceding.withColumns(
            {"_move": col("_steps"), "avg_price": running_averages}
        )
        with_averages = block_results.select(
            *steps.parts, inline_outer(arrays_zip("_move", "avg_price"))
        )
    return with_averages.select(*steps.parts, "_move._row.*", "avg_price").select(
        *columns, "avg_price"
    )


def _group_steps_into_blocks(
    steps: OrderedGroups, start: Column, passthrough_columns: list[str], last_only: bool
) -> DataFrame:
    """Collect consecutive `_steps` into one row per block. The input is already partitioned."""
    df = steps.with_columns(
        _place=row_number().over(steps.window),
        _is_last=lead(lit(1)).over(steps.window).isNull(),
    ).rows
    row_struct = struct(*passthrough_columns)
    if last_only:
        df = df.filter(f"_is_last OR {_CHANGES_AVERAGE}")
        row_struct = when(col("_is_last"), row_struct)
    block_id = expr(f"(_place - 1) DIV {BLOCK_STEPS}").alias("_block")
    return df.groupBy(*steps.parts, block_id).agg(
        _collect_ordered(
            struct("_place", *_STEP_COLUMNS, row_struct.alias("_row"))
        ).alias("_steps"),
        bool_or("_is_last").alias("_is_last"),
        F.first(start).alias("_start"),
    )


def _collect_ordered(step: Column) -> Column:
    """Collect structs into an array sorted by `_place`."""
    return array_sort(
        collect_list(step), lambda left, right: left["_place"] - right["_place"]
    )


def _apply_step(average: Column, step: Column) -> Column:
    """Apply one step. A zero weight discards the previous average, even if it is infinite."""
    weight, cost, fee, divisor = (step[name] for name in _STEP_COLUMNS)
    return (when(weight == 0, 0.0).otherwise(average * weight) + cost + fee) / divisor


def _compose_steps(steps: Column) -> Column:
    """Compose an ordered array of steps into a single equivalent step."""

    def build_step(scale: Column, offset: Column) -> Column:
        values = (scale, offset, lit(0.0), lit(1.0))
        return struct(
            *(value.alias(name) for name, value in zip(_STEP_COLUMNS, values))
        )

    def compose(first: Column, second: Column) -> Column:
        is_reset = (first["_weight"] == 0) | (second["_weight"] == 0)
        scale = first["_weight"] * (second["_weight"] / second["_divisor"])
        return build_step(
            when(is_reset, 0.0).otherwise(scale), _apply_step(first["_cost"], second)
        )

    return aggregate(steps, build_step(lit(1.0), lit(0.0)), compose)


def _compute_segment_start_averages(steps: OrderedGroups) -> DataFrame:
    """Compute each segment's opening average by composing every segment into a single step."""
    blocks = _group_steps_into_blocks(steps, lit(0.0), ["_place"], last_only=True)
    block_step = _compose_steps(col("_steps")).withField(
        "_place", col("_block").cast("int")
    )
    segment_steps = blocks.groupBy(*steps.parts).agg(
        _compose_steps(_collect_ordered(block_step)).alias("_whole")
    )
    segments = OrderedGroups(
        segment_steps.select(*steps.parts, "_whole.*"), steps.keys, [SEGMENT]
    )
    with_next_segment = segments.with_columns(_next=lead(SEGMENT).over(segments.window))
    closing_averages = _apply_steps(with_next_segment, lit(0.0), [*steps.keys, "_next"])
    return closing_averages.withColumnsRenamed(
        {"_next": SEGMENT, "avg_price": "_start"}
    )
