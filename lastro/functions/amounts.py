"""Arithmetic on quantities and money.

Reports depend on whether a holding is exactly zero, but a sum of doubles varies with how Spark
partitions the rows. Holdings are therefore rounded and summed in fixed point. Decimals would also
work, but they are slower, and one user's extreme amount would overflow and fail the entire job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, rint, signum, struct

SHARE_DECIMALS = 6
CRYPTO_DECIMALS = 8


class FixedPointAmount(NamedTuple):
    """An amount split into an integer part, `whole`, and `ticks` in units of 10**-decimals.

    Each part can be summed exactly as long as the integer part stays below 2**53. Beyond that,
    accuracy is limited to double precision.
    """

    whole: Column
    ticks: Column
    decimals: int

    @classmethod
    def of(
        cls, amount: Column | str, decimals: int = CRYPTO_DECIMALS
    ) -> FixedPointAmount:
        """Convert a double, rounding half away from zero. Null and NaN propagate to `whole`."""
        value = col(amount) if isinstance(amount, str) else amount
        fraction = value % 1
        ticks = (fraction * 10**decimals + signum(value) * 0.5).try_cast("long")
        return cls(value - fraction, coalesce(ticks, lit(0)), decimals)

    @property
    def value(self) -> Column:
        """The amount as a double. Its sign is exact, and it is never negative zero."""
        return (self.whole * 10**self.decimals + self.ticks) / 10**self.decimals

    def minus(self, other: FixedPointAmount) -> FixedPointAmount:
        return FixedPointAmount(
            self.whole - other.whole, self.ticks - other.ticks, self.decimals
        )

    def sortable(self) -> Column:
        """Return a normalized struct of `whole` and `ticks` for use as an exact sort key."""
        remainder = pmod(self.ticks, lit(10**self.decimals))
        whole = self.whole + rint((self.ticks - remainder) / 10**self.decimals)
        return struct(whole.alias("whole"), remainder.alias("ticks"))


def exact_sum(amount: Column | str, decimals: int = CRYPTO_DECIMALS) -> Column:
    """Return the exact sum of the rounded amounts, or 0 for empty input."""
    whole, ticks, _ = FixedPointAmount.of(amount, decimals)
    return zero_if_null(FixedPointAmount(F.sum(whole), F.sum(ticks), decimals).value)


def total(amount: Column | str) -> Column:
    """Return the floating-point sum, or 0 for empty input."""
    return zero_if_null(F.sum(amount))


def zero_if_null(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(amount, lit(0.0))


def negate_amount(amount: Column) -> Column:
    """Negate the amount. Unlike unary minus, this never produces negative zero."""
    return 0.0 - amount
