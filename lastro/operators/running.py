"""Exact running holdings over ordered movements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from lastro.functions.amounts import FixedPointAmount
from lastro.operators.ordered import OrderedGroups

# Relative error bound: twice the machine epsilon for doubles.
_ROUNDING_ERROR = 2.0**-51


def with_holding(movements: OrderedGroups, units: FixedPointAmount) -> OrderedGroups:
    """Add `held_before`, `held_after` and a 1-based `movement_no` to each movement."""
    summed, balance = _compute_running_sums(movements, units)
    return summed.with_columns(
        held_before=balance.minus(units).value, held_after=balance.value
    )


def with_unrounded_holding(movements: OrderedGroups, units: Column) -> OrderedGroups:
    """Add the `with_holding` columns without rounding `units`.

    The first eight decimal places are summed exactly, so values such as 0.1 cancel out, and the
    residuals are summed as doubles. A holding within the accumulated floating-point error of the
    units that have a residual is treated as 0, so three thirds also offset 1 exactly.
    """
    fixed_units = FixedPointAmount.of(units)
    row_residual = units - fixed_units.value
    row_error = when(row_residual != 0, F.abs(units) * _ROUNDING_ERROR).otherwise(0.0)
    summed, balance = _compute_running_sums(
        movements, fixed_units, _rest=row_residual, _error=row_error
    )

    def holding(rounded: FixedPointAmount, residual: Column, error: Column) -> Column:
        return when(F.abs(rounded.value + residual) < error, 0.0).otherwise(
            rounded.value + residual
        )

    residual, error = col("_rest"), col("_error")
    return summed.with_columns(
        held_before=holding(
            balance.minus(fixed_units), residual - row_residual, error - row_error
        ),
        held_after=holding(balance, residual, error),
    )


def with_floored_holding(
    movements: OrderedGroups, units: FixedPointAmount
) -> OrderedGroups:
    """Add the `with_holding` columns, flooring the holding at 0 after each movement.

    The floored holding equals the running sum minus its running minimum.
    """
    summed, balance = _compute_running_sums(movements, units)
    balances = summed.with_columns(
        _before=balance.minus(units).sortable(), _after=balance.sortable()
    )
    with_minimums = balances.running_min(_low_before=col("_before")).with_columns(
        _low_after=least("_low_before", "_after")
    )

    def to_amount(name: str) -> FixedPointAmount:
        return FixedPointAmount(
            col(f"{name}.whole"), col(f"{name}.ticks"), units.decimals
        )

    return with_minimums.with_columns(
        held_before=to_amount("_before").minus(to_amount("_low_before")).value,
        held_after=to_amount("_after").minus(to_amount("_low_after")).value,
    )


def _compute_running_sums(
    movements: OrderedGroups, units: FixedPointAmount, **extra_cols: Column
) -> tuple[OrderedGroups, FixedPointAmount]:
    one = lit(1).cast("long")
    summed = movements.running_sum(
        _whole=units.whole, _ticks=units.ticks, movement_no=one, **extra_cols
    )
    return summed, FixedPointAmount(col("_whole"), col("_ticks"), units.decimals)
