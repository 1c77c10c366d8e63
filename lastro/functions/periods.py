"""Calendar periods and consecutive integer month indexes for range operations."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, least, lit, month

PROJECTION_YEARS = (3, 5, 10)


class Period(NamedTuple):
    """A date range, inclusive of both bounds."""

    first_day: date
    last_day: date

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def through(cls, last_day: date) -> Period:
        return cls(date.min, last_day)

    def covers(self, date_col: str) -> Column:
        """Return whether the date in `date_col` falls within the period."""
        return col(date_col).between(
            *(lit(bound.isoformat()).cast("date") for bound in self)
        )


def month_number(day: Column | str | date) -> Column:
    """Return the date's month index: the number of months since January of year 1."""
    column = lit(day) if isinstance(day, date) else day
    return F.year(column) * 12 + month(column) - 13


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month with the given index."""
    return add_months(lit("0001-01-01").cast("date"), month_index)


def month_end(month_index: Column | str, as_of: date) -> Column:
    """Return the last day of the month with the given index, capped at `as_of`."""
    return least(F.last_day(month_start(month_index)), lit(as_of))


def projection_dates(as_of: date) -> Column:
    """Return an array of projection target dates: year end and 3, 5 and 10 years ahead."""
    years_ahead = [add_months(lit(as_of), 12 * years) for years in PROJECTION_YEARS]
    return array(lit(date(as_of.year, 12, 31)), *years_ahead)
